"""The star schema: one fact table, its dimensions, and the reports built on them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backflow.entities import MERCHANTS, TRANSACTIONS, USERS
from backflow.functions.cleaning import TOTAL_TYPE, channel_name, to_country_code
from backflow.functions.scoring import compute_rate
from backflow.functions.transactions import is_approved, reversal_counts, reversal_rate
from backflow.operators.combine import (
    salted_join_by_day,
    lookup_join,
    union_all,
    union_labelled,
)
from backflow.session import create_literal_df

# Inclusive range covered by the date dimension.
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Dimension name -> (foreign key in the fact table, primary key in the dimension).
FOREIGN_KEYS = {
    "dim_merchant": ("merchant_id", "merchant_id"),
    "dim_user": ("user_id", "user_id"),
    "dim_channel": ("channel", "channel_id"),
    "dim_date": ("transaction_date", "full_date"),
}

_SATURDAY = 5


def fact_transactions(
    transactions: DataFrame, kpis: DataFrame, *, match_currency: bool = False
) -> DataFrame:
    """Join each transaction to the reversal rate and risk score of its merchant, channel and day.

    KPIs are computed per currency, so by default the join fans out: a transaction appears once for
    each currency its merchant processed on that channel and day, which inflates fact table sums.
    With ``match_currency`` it appears exactly once. Null join keys never match.
    The output is already partitioned by day, so it can be written without another shuffle.
    """
    date_col = "transaction_date"
    join_keys = [
        "merchant_id",
        "channel",
        date_col,
        *(["currency"] if match_currency else []),
    ]
    measures = ["tasa_reversa", "score_riesgo"]
    count_col = "total_transactions"
    scores = kpis.withColumnRenamed("fecha", date_col).select(
        *join_keys, *measures, count_col
    )
    return salted_join_by_day(
        transactions.select(TRANSACTIONS.columns),
        scores,
        join_keys,
        count_col,
        date_col,
    )


def build_merchant_dimension(merchants: DataFrame) -> DataFrame:
    """Return the curated merchants without lineage columns."""
    return merchants.select(MERCHANTS.columns)


def build_user_dimension(users: DataFrame) -> DataFrame:
    """Return the curated users without lineage columns. Role-based access is applied on read."""
    return users.select(USERS.columns)


def build_channel_dimension(transactions: DataFrame) -> DataFrame:
    """Return the distinct channels, including null, with display names where available."""
    channels = transactions.select(F.col("channel").alias("channel_id")).distinct()
    return channels.withColumn("channel_name", channel_name(F.col("channel_id")))


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from ``start`` to ``end``, using ISO weeks but calendar years."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return offsets.select(
        (F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)).alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("anio"),
        F.quarter(day).alias("trimestre"),
        F.month(day).alias("mes"),
        F.date_format(day, "MMMM").alias("nombre_mes"),
        F.weekofyear(day).alias("semana_anio"),
        F.day(day).alias("dia_mes"),
        F.date_format(day, "EEEE").alias("nombre_dia"),
        (F.weekday(day) >= _SATURDAY).alias("es_fin_semana"),
    )


def build_dimensions(
    transactions: DataFrame, merchants: DataFrame, users: DataFrame
) -> dict[str, DataFrame]:
    """Build all four dimensions from the curated tables, keyed by name."""
    return {
        "dim_channel": build_channel_dimension(transactions),
        "dim_date": build_date_dimension(transactions.sparkSession),
        "dim_merchant": build_merchant_dimension(merchants),
        "dim_user": build_user_dimension(users),
    }


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, sorted by table name."""
    counts = {
        name: df.agg(F.count("*").alias("total_filas")) for name, df in tables.items()
    }
    return union_labelled("vista", counts).orderBy("vista")


def compute_calendar_activity(
    dim_date: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add daily transaction counts to the date dimension, with 0 for days without activity."""
    counts = transactions.groupBy(F.col("transaction_date").alias("full_date")).count()
    return dim_date.join(counts, "full_date", "left").select(
        *dim_date.columns, F.zeroifnull("count").alias("total_transactions")
    )


def check_fact_integrity(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count fact rows with orphaned foreign keys or duplicate transaction ids.

    ``dimensions`` is keyed by the names in :data:`FOREIGN_KEYS`. The fact table is scanned once
    and aggregated to one row per check and key before any join.
    """
    fact_columns = {name: FOREIGN_KEYS[name][0] for name in dimensions}
    fact_columns["fact_grain"] = "transaction_id"
    fact_keys = (
        fact.select(
            *(
                F.col(key).cast("string").alias(name)
                for name, key in fact_columns.items()
            )
        )
        .unpivot([], list(fact_columns), "check_name", "key")
        .groupBy("check_name", "key")
        .agg(F.count("*").alias("fact_rows"))
    )
    dimension_keys = union_all(
        dimension.select(
            F.lit(name).alias("check_name"),
            F.col(FOREIGN_KEYS[name][1]).cast("string").alias("key"),
            F.lit(True).alias("found"),
        )
        for name, dimension in dimensions.items()
    )
    violation_count = (
        F.when(F.col("check_name") == "fact_grain", F.col("fact_rows") - 1)
        .when(F.isnull("found"), F.col("fact_rows"))
        .otherwise(0)
    )
    check_results = fact_keys.join(
        dimension_keys, ["check_name", "key"], "left"
    ).select("check_name", "fact_rows", violation_count.alias("bad_rows"))
    default_results = create_literal_df(
        fact.sparkSession,
        [(name, 0, 0) for name in fact_columns],
        "check_name string, fact_rows bigint, bad_rows bigint",
    )
    return (
        union_all([check_results, default_results])
        .groupBy("check_name")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("bad_rows").alias("bad_rows"),
            F.count_if(F.col("bad_rows") > 0).alias("bad_keys"),
        )
    )


def compute_daily_fact_totals(fact: DataFrame) -> DataFrame:
    """Compute fact table control totals per business date, including duplicate transactions."""
    decimal_score = F.zeroifnull("score_riesgo").cast("decimal(5,2)")
    return fact.groupBy("transaction_date").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.sum("amount").alias("total_amount"),
        F.sum(decimal_score).cast("double").alias("score_sum"),
    )


def build_monthly_rollup(
    fact: DataFrame, dim_date: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Roll up volume and reversals per currency by year, month and merchant category.

    ``depth`` ranges from 0 (currency only) to 3. Amounts are never summed across currencies.
    ``fact`` must have one row per transaction; it is pre-aggregated by merchant and month.
    """
    months = dim_date.select(
        F.col("full_date").alias("transaction_date"), "anio", "mes"
    )
    merchant_months = (
        lookup_join(fact, months, ["transaction_date"], "inner")
        .groupBy("currency", "anio", "mes", "merchant_id")
        .agg(*reversal_counts(), F.sum("amount").alias("total_amount"))
        .join(merchants.select("merchant_id", "category"), "merchant_id", "left")
    )
    levels = ["currency", "anio", "mes", "category"]
    depth = sum(1 - F.grouping(level) for level in levels[1:])
    totals = {
        "total_transactions": F.sum("total_transactions"),
        "total_amount": F.sum("total_amount").cast(TOTAL_TYPE),
        "total_reversas": F.sum("total_reversas"),
        "merchants": F.count_distinct("merchant_id"),
    }
    return (
        merchant_months.groupingSets(
            [levels[: n + 1] for n in range(len(levels))], *levels
        )
        .agg(
            depth.alias("depth"), *(total.alias(name) for name, total in totals.items())
        )
        .select("depth", *levels, *totals, reversal_rate().alias("tasa_reversa"))
    )


def segment_channel_report(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute reversal and approval rates by user segment, country and channel name.

    No PII is required, so ``users`` may be the masked dimension. Transactions are pre-aggregated
    to one row per user and channel, which also avoids a distinct count of users.
    """
    per_user = transactions.groupBy(
        "user_id", channel_name(F.col("channel")).alias("channel_name")
    ).agg(*reversal_counts(), F.count_if(is_approved()).alias("approvals"))
    profiles = users.withColumn("country_iso", to_country_code(F.col("country")))
    return (
        per_user.join(profiles, "user_id", "left")
        .groupBy("segment", "country_iso", "channel_name")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.count("*").alias("active_users"),
            F.sum("total_reversas").alias("total_reversas"),
            F.sum("approvals").alias("approvals"),
        )
        .withColumn("tasa_reversa", reversal_rate())
        .withColumn("tasa_aprobacion", compute_rate("approvals", "total_transactions"))
        .drop("total_reversas", "approvals")
    )
