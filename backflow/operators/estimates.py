"""Approximate statistics for very large groups, shuffling small summaries instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.functions.cleaning import MONEY_TYPE
from backflow.functions.scoring import AMOUNT_TIERS
from backflow.functions.sketches import distinct_estimate, distinct_count_sketch
from backflow.functions.times import to_utc_date
from backflow.functions.transactions import is_reversal
from backflow.operators.combine import lookup_join

# KLL quantile sketch size that keeps the normalized rank error below 0.04%.
_QUANTILE_SKETCH_SIZE = 8192

# Quantile sketches are large, so each group is first partially merged in this many partitions.
_QUANTILE_MERGE_PARTITIONS = 32


def estimate_active_entities(transactions: DataFrame) -> DataFrame:
    """Estimate distinct merchants and users per channel by day, week and month.

    HLL sketches are built once per day, then merged for the weekly and monthly rollups.
    """
    id_cols = {"merchants_activos": "merchant_id", "usuarios_activos": "user_id"}
    daily_sketches = transactions.groupBy("channel", "transaction_date").agg(
        F.count("*").alias("total_transactions"),
        *(
            distinct_count_sketch(id_col).alias(name)
            for name, id_col in id_cols.items()
        ),
    )
    day = F.col("transaction_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(daily_sketches.columns, list(period_starts), "period", "period_start")
        .groupBy("channel", "period", "period_start")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ),
        )
    )


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles and count rows above each scoring tier, per currency and channel.

    The sketch stores integer cents, so every estimate is an exact amount that occurs in the data.
    """
    counts = {"total_transactions": F.count("*")} | {
        f"over_{limit}": F.count_if(F.col("amount") > limit)
        for limit, _ in sorted(AMOUNT_TIERS)
    }
    cents = (F.col("amount") * 100).cast("long")
    sketches = (
        transactions.withColumn(
            "part", F.spark_partition_id() % _QUANTILE_MERGE_PARTITIONS
        )
        .groupBy("currency", "channel", "part")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("currency", "channel")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_percentile(percentile: int) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
        return (
            (estimate.cast("decimal(18,0)") / 100)
            .cast(MONEY_TYPE)
            .alias(f"p{percentile}")
        )

    return sketches.select(
        "currency", "channel", *counts, *map(estimate_percentile, percentiles)
    )


def heavy_reversal_merchants(
    transactions: DataFrame, *, min_per_mille: int = 5
) -> DataFrame:
    """Find merchants with at least ``min_per_mille`` thousandths of a channel's reversals.

    Counts are exact, since a counter per merchant and channel is as cheap to shuffle as a sketch.
    """
    # Wrap the channel in an array to make the join null-safe.
    counts = (
        transactions.where(is_reversal())
        .groupBy("channel", "merchant_id")
        .agg(F.count("*").alias("reversas_estimate"))
        .withColumn("_channel", F.array("channel"))
    )
    totals = counts.groupBy("_channel").agg(
        F.sum("reversas_estimate").alias("channel_reversas")
    )
    return (
        lookup_join(counts, totals, ["_channel"])
        .where(
            F.col("reversas_estimate") * 1000
            >= F.col("channel_reversas") * min_per_mille
        )
        .drop("_channel")
    )


def profile_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile text columns per ingestion day: nulls, blanks, max length, estimated cardinality."""

    def build_profile(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.trim(name) == "").alias("blank_count"),
            F.max(F.length(name)).alias("max_length"),
            distinct_estimate(name).alias("distinct_estimate"),
        )

    return (
        raw.groupBy(to_utc_date("_ingestion_date").alias("ingestion_day"))
        .agg(F.array(*map(build_profile, columns)).alias("profiles"))
        .select("ingestion_day", F.inline("profiles"))
    )
