"""Gold-layer metrics: merchant risk KPIs, anomalies and the channel summary.

All of them aggregate before joining or shuffling to limit skew: even a merchant with most of the
traffic contributes only one row per channel, currency and day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow.functions.columns import all_of
from backflow.functions.scoring import (
    NORMAL,
    mean_amount,
    compute_rate,
    risk_score,
    classify_severity,
)
from backflow.functions.sketches import distinct_estimate
from backflow.functions.times import processing_time
from backflow.functions.transactions import (
    sum_amount_where,
    is_approved,
    reversal_counts,
    reversal_rate,
)

KPI_KEYS = ("merchant_id", "channel", "currency", "fecha")
ADDITIVE_METRICS = (
    "total_transactions",
    "total_amount",
    "monto_aprobado",
    "total_reversas",
)
MERCHANT_ATTRIBUTES = ("merchant_name", "category", "country", "risk_level")


def with_business_date(transactions: DataFrame) -> DataFrame:
    """Rename ``transaction_date`` to its reporting name, ``fecha``."""
    return transactions.withColumnRenamed("transaction_date", "fecha")


def compute_daily_metrics(transactions: DataFrame) -> DataFrame:
    """Compute counts and sums per merchant, channel, currency and day. Reversals are not netted."""
    return (
        with_business_date(transactions)
        .groupBy(*KPI_KEYS)
        .agg(
            *reversal_counts(),
            F.sum("amount").alias("total_amount"),
            sum_amount_where(is_approved()).alias("monto_aprobado"),
        )
    )


def merge_metrics(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two :func:`compute_daily_metrics` results by summing their metrics per KPI group.

    ``existing`` may also contain groups without metric values, which count as zero.
    """
    totals = [
        F.zeroifnull(F.sum(name)).cast(incoming.schema[name].dataType).alias(name)
        for name in ADDITIVE_METRICS
    ]
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*KPI_KEYS)
        .agg(*totals)
    )


def with_avg_amount(metrics: DataFrame) -> DataFrame:
    """Add ``avg_amount``, derived from the total amount and transaction count."""
    avg_amount = mean_amount(F.col("total_amount"), F.col("total_transactions"))
    return metrics.withColumn("avg_amount", avg_amount)


def with_risk_scores(metrics: DataFrame) -> DataFrame:
    """Add average amount, reversal rate and risk score to :func:`compute_daily_metrics` output."""
    with_rates = with_avg_amount(metrics).withColumn("tasa_reversa", reversal_rate())
    return with_rates.withColumn(
        "score_riesgo", risk_score(F.col("tasa_reversa"), F.col("avg_amount"))
    )


def compute_daily_scores(transactions: DataFrame) -> DataFrame:
    """Compute the daily risk KPIs without merchant attributes."""
    return with_risk_scores(compute_daily_metrics(transactions))


def with_merchant_attributes(scores: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add or replace the merchant attributes. Rows for unknown merchants are kept, with nulls."""
    attributes = merchants.select("merchant_id", *MERCHANT_ATTRIBUTES)
    return scores.drop(*MERCHANT_ATTRIBUTES).join(attributes, "merchant_id", "left")


def risk_kpis(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute the reversal rate and risk score per merchant, channel, currency and day."""
    return with_merchant_attributes(compute_daily_scores(transactions), merchants)


def compute_kpi_revisions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the KPI groups that ``incoming`` inserts or updates, with their old and new values."""
    before = existing.select(
        *(F.col(name).alias(f"old_{name}") for name in existing.columns)
    )
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(f"old_{key}")) for key in KPI_KEYS
    )
    totals = {
        name: (F.col(name) + F.zeroifnull(f"old_{name}")).cast(
            incoming.schema[name].dataType
        )
        for name in ADDITIVE_METRICS
    }
    after = with_risk_scores(
        incoming.join(before, join_condition, "left").withColumns(totals)
    )
    return after.withColumnRenamed(
        "old_total_transactions", "old_transactions"
    ).withColumn(
        "change_type",
        F.when(F.isnull("old_transactions"), "insert").otherwise("update"),
    )


def diff_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two KPI snapshots, returning inserts, deletes and updates to counts or sums."""
    group_key = F.struct(*KPI_KEYS).alias("group")
    old_kpis = before.select(
        group_key,
        F.struct(*ADDITIVE_METRICS).alias("old"),
        F.col("score_riesgo").alias("old_score_riesgo"),
    )
    metric_cols = [*ADDITIVE_METRICS, "tasa_reversa", "score_riesgo"]
    change_type = F.when(F.isnull("old"), "insert").when(
        F.isnull("total_transactions"), "delete"
    )
    return (
        old_kpis.join(after.select(group_key, *metric_cols), "group", "full")
        .where(~F.col("old").eqNullSafe(F.struct(*ADDITIVE_METRICS)))
        .select(
            "group.*",
            change_type.otherwise("update").alias("change_type"),
            F.col("old.total_transactions").alias("old_transactions"),
            F.col("old.total_amount").alias("old_amount"),
            "old_score_riesgo",
            *metric_cols,
        )
    )


def anomalies(
    kpis: DataFrame, *, min_transactions: int = 1, now: datetime | None = None
) -> DataFrame:
    """Return KPI rows with an abnormal reversal rate, adding ``severidad`` and ``detected_at``.

    There is no volume threshold by default, so a group consisting of a single reversal is
    critical. Raise ``min_transactions`` to exclude low-volume days.
    """
    classified = kpis.withColumns(
        {
            "severidad": classify_severity(F.col("tasa_reversa")),
            "detected_at": processing_time(now),
        }
    )
    meets_min_volume = F.col("total_transactions") >= min_transactions
    return classified.where((F.col("severidad") != NORMAL) & meets_min_volume)


def channel_summary(
    transactions: DataFrame, *, also_by: Sequence[str] = (), exact: bool = False
) -> DataFrame:
    """Summarize volume, rates, and active merchants and users per channel and day.

    Amounts are summed across currencies without conversion unless ``also_by`` includes
    ``currency``. Distinct merchant and user counts are approximate unless ``exact`` is set, which
    shuffles all ids and is not supported on streaming DataFrames.
    """
    count_active = F.count_distinct if exact else distinct_estimate
    totals = (
        with_business_date(transactions)
        .groupBy("channel", "fecha", *also_by)
        .agg(
            *reversal_counts(),
            F.count_if(is_approved()).alias("total_aprobadas"),
            F.sum("amount").alias("total_amount"),
            count_active("merchant_id").alias("merchants_activos"),
            count_active("user_id").alias("usuarios_activos"),
        )
    )
    return with_avg_amount(totals).withColumns(
        {
            "tasa_reversa": reversal_rate(),
            "tasa_aprobacion": compute_rate("total_aprobadas", "total_transactions"),
        }
    )
