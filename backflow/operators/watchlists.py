"""Multi-day views of reversal risk for analyst review.

Every window here runs over daily or monthly aggregates, so its size is bounded by the date range
rather than by a merchant's transaction volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backflow.functions.cleaning import to_country_code, trim_lower
from backflow.functions.scoring import (
    NORMAL,
    RATE_SCALE,
    SEVERITY_THRESHOLDS,
    compute_rate,
    classify_severity,
)
from backflow.functions.transactions import is_reversal, reversal_counts, reversal_rate
from backflow.operators.combine import lookup_join, prefilter_by_keys, union_all
from backflow.operators.risk import KPI_KEYS, with_business_date
from backflow.operators.running import RangePartitions
from backflow.vocabulary import CONFIRMED


def compute_rolling_risk(
    transactions: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute each merchant's reversal rate over trailing calendar-day windows, per active day.

    There is one set of columns per window length; ``severidad`` is based on the first.
    """
    daily_counts = (
        with_business_date(transactions)
        .groupBy("merchant_id", "fecha")
        .agg(*reversal_counts())
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy("_day")
    rolling_sums, output_cols = {}, []
    for days in window_days:
        rolling_window = merchant_window.rangeBetween(1 - days, 0)
        total_col = f"transactions_{days}d"
        reversals_col = f"reversas_{days}d"
        rolling_sums[total_col] = F.sum("total_transactions").over(rolling_window)
        rolling_sums[reversals_col] = F.sum("total_reversas").over(rolling_window)
        output_cols += [
            total_col,
            reversals_col,
            compute_rate(reversals_col, total_col).alias(f"tasa_{days}d"),
        ]
    return (
        daily_counts.withColumn("_day", F.unix_date("fecha"))
        .withColumns(rolling_sums)
        .select("merchant_id", "fecha", *output_cols)
        .withColumn("severidad", classify_severity(F.col(f"tasa_{window_days[0]}d")))
    )


def anomaly_streaks(anomalies: DataFrame) -> DataFrame:
    """Group anomalies on consecutive days into incidents per merchant and channel."""
    date_window = Window.partitionBy("merchant_id", "channel").orderBy("fecha")
    # Gaps and islands: date minus dense rank is constant across consecutive days.
    streak_id = F.unix_date("fecha") - F.dense_rank().over(date_window)
    return (
        anomalies.withColumn("_streak", streak_id)
        .groupBy("merchant_id", "channel", "_streak")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            (F.datediff(F.max("fecha"), F.min("fecha")) + 1).alias("days"),
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("total_reversas").alias("total_reversas"),
            F.max("tasa_reversa").alias("peak_tasa"),
        )
        .withColumn("peak_severidad", classify_severity(F.col("peak_tasa")))
        .drop("_streak")
    )


def severity_backtest(
    scores: DataFrame,
    *,
    horizon_days: int = 7,
    min_volumes: Sequence[int] = (1, 2, 5, 20),
) -> DataFrame:
    """Backtest how well each severity predicts a merchant's future reversals, by volume bucket.

    KPI rows are grouped by severity and by the highest threshold in ``min_volumes`` they meet.
    ``followed_rows`` counts rows whose merchant has transactions in the next ``horizon_days``, and
    ``later_tasa`` is their mean reversal rate over that horizon. Rows are weighted equally,
    regardless of merchant size. If that mean is no higher than the mean after normal days, the
    anomalies in that volume bucket are noise.
    """
    horizon_window = (
        Window.partitionBy("merchant_id").orderBy("_day").rangeBetween(1, horizon_days)
    )
    horizon_cols = {
        "later_transactions": "total_transactions",
        "later_reversas": "total_reversas",
    }
    volume_buckets = (
        F.when(F.col("total_transactions") >= n, n)
        for n in sorted(min_volumes, reverse=True)
    )
    # Sum rates as scaled integers so the mean is deterministic regardless of row order.
    scale = 10**RATE_SCALE
    scaled_rate = F.round(
        compute_rate("later_reversas", "later_transactions") * scale
    ).cast("long")
    return (
        scores.withColumn("_day", F.unix_date("fecha"))
        .withColumns(
            {
                name: F.sum(count).over(horizon_window)
                for name, count in horizon_cols.items()
            }
        )
        .groupBy(
            classify_severity(F.col("tasa_reversa")).alias("severidad"),
            F.coalesce(*volume_buckets).alias("min_transactions"),
        )
        .agg(
            F.count("*").alias("kpi_rows"),
            F.count(scaled_rate).alias("followed_rows"),
            F.sum(scaled_rate).alias("_points"),
        )
        .withColumn("_possible", F.nullifzero("followed_rows") * scale)
        .withColumn("later_tasa", compute_rate("_points", "_possible"))
        .drop("_points", "_possible")
    )


def compute_fraud_recall(
    scores: DataFrame, cases: DataFrame, min_volumes: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Compute precision and recall against confirmed fraud per severity and volume threshold.

    A merchant-day is flagged if any of its KPI rows meets both thresholds, and confirmed if any of
    its ``cases`` is confirmed. Cases on days without transactions are ignored. All threshold
    combinations are evaluated in a single pass.
    """
    day_keys = ["merchant_id", "fecha"]
    confirmed_days = (
        cases.where(trim_lower(F.col("verdict")) == CONFIRMED).groupBy(day_keys).count()
    )
    is_confirmed = F.isnotnull("count")
    max_volume_by_severity = [
        F.max(
            F.when(F.col("tasa_reversa") >= threshold, F.col("total_transactions"))
        ).alias(severity)
        for threshold, severity in SEVERITY_THRESHOLDS
    ]

    def count_days(severity: str, volume: int) -> Column:
        is_flagged = F.col(severity) >= volume
        return F.struct(
            F.lit(severity).alias("min_severidad"),
            F.lit(volume).alias("min_transactions"),
            F.count_if(is_flagged).alias("flagged_days"),
            F.count_if(is_confirmed).alias("confirmed_days"),
            F.count_if(is_flagged & is_confirmed).alias("caught_days"),
        )

    def compute_hit_ratio(denominator_col: str) -> Column:
        return F.when(
            F.col(denominator_col) > 0, compute_rate("caught_days", denominator_col)
        )

    counts = [
        count_days(severity, volume)
        for _, severity in reversed(SEVERITY_THRESHOLDS)
        for volume in min_volumes
    ]
    return (
        scores.groupBy(day_keys)
        .agg(*max_volume_by_severity)
        .join(confirmed_days, day_keys, "left")
        .agg(F.array(*counts).alias("rows"))
        .select(F.inline("rows"))
        .withColumn("case_precision", compute_hit_ratio("flagged_days"))
        .withColumn("case_recall", compute_hit_ratio("confirmed_days"))
    )


def detect_severity_changes(
    prior_counts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return a row each time an ingestion batch in ``transactions`` changes a KPI group's severity.

    ``prior_counts`` holds the existing counts and may have multiple rows per group. A new group is
    normal until its first reversal, so most groups can be filtered out before sorting.
    """
    incoming = with_business_date(transactions)
    with_reversals = incoming.where(is_reversal()), prior_counts.where(
        F.col("total_reversas") > 0
    )
    reversal_keys = union_all(df.select(*KPI_KEYS) for df in with_reversals)
    prior_counts = prefilter_by_keys(prior_counts, reversal_keys, KPI_KEYS)
    batch_counts = (
        prefilter_by_keys(incoming, reversal_keys, KPI_KEYS)
        .groupBy(*KPI_KEYS, F.col("_ingestion_date").alias("alerted_at"))
        .agg(*reversal_counts())
    )
    count_cols = {
        "transactions_before": "total_transactions",
        "reversas_before": "total_reversas",
    }
    prev_rate = compute_rate("reversas_before", "transactions_before")
    prev_severity = F.when(
        F.col("transactions_before") > 0, classify_severity(prev_rate)
    ).otherwise(NORMAL)
    # Prior counts have a null timestamp, so they sort first within their group.
    timeline = union_all(
        [prior_counts.select(*KPI_KEYS, *count_cols.values()), batch_counts]
    )
    return (
        RangePartitions.of(timeline, KPI_KEYS, "alerted_at")
        .with_sums(count_cols)
        .rows()
        .withColumns(
            {
                total: F.col(before) + F.col(total)
                for before, total in count_cols.items()
            }
        )
        .withColumn("tasa_reversa", reversal_rate())
        .withColumns(
            {
                "severidad": classify_severity(F.col("tasa_reversa")),
                "previous_severidad": prev_severity,
            }
        )
        .where(
            F.isnotnull("alerted_at")
            & (F.col("severidad") != F.col("previous_severidad"))
        )
        .drop(*count_cols)
    )


def top_risk_merchants(
    transactions: DataFrame,
    merchants: DataFrame,
    *,
    top_n: int = 10,
    min_transactions: int = 20,
) -> DataFrame:
    """Return the ``top_n`` merchants by reversal rate per month and country.

    Only merchants with at least ``min_transactions`` and one reversal in the month are ranked.
    Spark also applies the rank limit before the shuffle, so no single task sorts a large country.
    """
    month_start = F.trunc("transaction_date", "month").alias("month_start")
    eligible = (
        transactions.groupBy("merchant_id", month_start)
        .agg(*reversal_counts())
        .where(
            (F.col("total_transactions") >= min_transactions)
            & (F.col("total_reversas") > 0)
        )
        .withColumn("tasa_reversa", reversal_rate())
    )
    merchant_lookup = merchants.select(
        "merchant_id",
        "merchant_name",
        to_country_code(F.col("country")).alias("country_iso"),
    )
    rank_window = Window.partitionBy("month_start", "country_iso").orderBy(
        F.desc("tasa_reversa"), F.desc("total_transactions"), "merchant_id"
    )
    return (
        eligible.join(merchant_lookup, "merchant_id", "left")
        .select(
            "month_start",
            "country_iso",
            F.row_number().over(rank_window).alias("place"),
            "merchant_id",
            "merchant_name",
            "total_transactions",
            "total_reversas",
            "tasa_reversa",
        )
        .where(F.col("place") <= top_n)
    )


def detect_peer_outliers(
    transactions: DataFrame, merchants: DataFrame, *, z_threshold: float = 3.0
) -> DataFrame:
    """Test each known merchant's reversal rate against that of the rest of its category.

    The binomial z-score accounts for volume: 2 reversals in 5 is weaker evidence than 200 in 500.
    """
    counts = transactions.groupBy("merchant_id").agg(*reversal_counts())
    merchant_totals = merchants.select("merchant_id", "category").join(
        counts, "merchant_id"
    )
    # Wrap the category in an array to make the join key null-safe.
    merchant_totals = merchant_totals.withColumn("_peers", F.array("category"))
    category_totals = merchant_totals.groupBy("_peers").agg(
        F.sum("total_transactions").alias("_transactions"),
        F.sum("total_reversas").alias("_reversals"),
    )
    total, reversals, base_rate = map(
        F.col, ("total_transactions", "total_reversas", "peer_rate")
    )
    peer_rate = F.try_divide(
        F.col("_reversals") - reversals, F.col("_transactions") - total
    )
    z_score = F.try_divide(
        reversals - total * base_rate, F.sqrt(total * base_rate * (1 - base_rate))
    )
    return (
        lookup_join(merchant_totals, category_totals, ["_peers"])
        .select(
            "merchant_id", "category", total, reversals, peer_rate.alias("peer_rate")
        )
        .withColumn("z_score", F.round(z_score, 4))
        .withColumn(
            "is_outlier", F.coalesce(F.col("z_score") >= z_threshold, F.lit(False))
        )
    )


def user_reversal_risk(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each user's reversal rate, severity and count of distinct merchants with reversals."""
    totals = transactions.groupBy("user_id").agg(
        *reversal_counts(),
        F.count_distinct(F.when(is_reversal(), F.col("merchant_id"))).alias(
            "merchants_reversed"
        ),
        F.max(F.when(is_reversal(), F.col("transaction_date"))).alias("last_reversal"),
    )
    return (
        users.select("user_id", "segment")
        .join(totals, "user_id", "right")
        .withColumn("tasa_reversa", reversal_rate())
        .withColumn("severidad", classify_severity(F.col("tasa_reversa")))
    )
