"""Detect days on which a merchant deviates from its baseline, regardless of its reversal rate.

Each day is compared with the merchant's other days on three signals, each giving a z-score:

* volume, relative to the merchant's baseline share of that day's total, so that market-wide effects
  such as weekends and sales are not flagged;
* log amounts, centered on their currency's mean, so that currencies are comparable;
* channel mix, using a likelihood-ratio test against the merchant's baseline mix.

Baselines for merchants with little history are smoothed toward those of their category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backflow.models.features import smoothed_mean
from backflow.operators.combine import lookup_join
from backflow.operators.risk import with_business_date
from backflow.session import materialize
from backflow.vocabulary import CHANNELS

_CHANNEL_COLUMNS = (*CHANNELS, "other_channel")

# Prior weights for the category baseline (in transactions) and the Poisson variance (in days).
_PRIOR_TRANSACTIONS = 5
_PRIOR_DAYS = 10

# Variance floor for log amounts, so that a merchant with one fixed price can still be scored.
_MIN_VARIANCE = 0.01

# Amounts are heavy-tailed, partly due to misparsed number formats. The daily mean is modeled with
# Student's t, using this many degrees of freedom plus one per transaction.
_TAIL_DEGREES_OF_FREEDOM = 3


def score_daily_outliers(
    transactions: DataFrame, merchants: DataFrame, *, threshold: float = 4.5
) -> DataFrame:
    """Score every merchant day with transactions, and rank each merchant's days by that score.

    ``outlier_score`` is the Euclidean norm of the three z-scores, and ``main_signal`` names the one
    with the largest magnitude. Fewer than 1 in 5,000 days reach the default ``threshold`` by chance.
    """
    merchant_days = materialize(
        _aggregate_merchant_days(transactions, merchants), "merchant-days"
    )
    signals = {
        "volume": F.col("volume_z"),
        "amount": _amount_zscore(),
        "channel": _channel_zscore(),
    }
    scored = _with_volume_zscore(
        _with_category_baselines(merchant_days), merchant_days
    ).withColumns({f"{name}_z": z for name, z in signals.items()})
    abs_zscores = {name: F.abs(f"{name}_z") for name in signals}
    main_signal_cases = (
        F.when(z == F.greatest(*abs_zscores.values()), name)
        for name, z in abs_zscores.items()
    )
    rank_window = Window.partitionBy("merchant_id").orderBy(
        F.desc("outlier_score"), "fecha"
    )
    return scored.withColumn(
        "outlier_score", F.sqrt(sum(z * z for z in abs_zscores.values()))
    ).select(
        "merchant_id",
        "merchant_name",
        "category",
        "fecha",
        F.col("count").alias("total_transactions"),
        "expected_transactions",
        *(f"{name}_z" for name in signals),
        "outlier_score",
        F.coalesce(*main_signal_cases).alias("main_signal"),
        F.row_number().over(rank_window).alias("merchant_rank"),
        (F.col("outlier_score") >= threshold).alias("is_outlier"),
    )


def _aggregate_merchant_days(
    transactions: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate transactions by merchant and day.

    Computes counts by channel, and the sum and sum of squares of currency-centered log amounts.
    """
    channel = F.when(F.col("channel").isin(*CHANNELS), F.col("channel")).otherwise(
        _CHANNEL_COLUMNS[-1]
    )
    log_amount = F.log("amount")
    # Wrap currency and category in arrays to make the join keys null-safe.
    daily_by_currency = materialize(
        with_business_date(transactions)
        .groupBy("merchant_id", "fecha", F.array("currency").alias("currency"))
        .agg(
            F.count("*").alias("count"),
            F.sum(log_amount).alias("logs"),
            F.sum(log_amount * log_amount).alias("squares"),
            *(F.count_if(channel == name).alias(name) for name in _CHANNEL_COLUMNS),
        ),
        "merchant-cells",
    )
    currency_means = daily_by_currency.groupBy("currency").agg(
        (F.sum("logs") / F.sum("count")).alias("mean")
    )
    count = F.col("count")
    log_sum = F.col("logs")
    mean = F.col("mean")
    return (
        lookup_join(daily_by_currency, currency_means, ["currency"])
        .groupBy("merchant_id", "fecha")
        .agg(
            F.sum(log_sum - count * mean).alias("logs"),
            F.sum(F.col("squares") - 2 * mean * log_sum + count * mean * mean).alias(
                "squares"
            ),
            *(F.sum(name).alias(name) for name in ("count", *_CHANNEL_COLUMNS)),
        )
        .join(
            merchants.select("merchant_id", "merchant_name", "category"),
            "merchant_id",
            "left",
        )
        .withColumn("peers", F.array("category"))
    )


def _with_category_baselines(merchant_days: DataFrame) -> DataFrame:
    total = F.sum("count")
    mean = F.sum("logs") / total
    baselines = merchant_days.groupBy("peers").agg(
        mean.alias("peer_mean"),
        (F.sum("squares") / total - mean * mean).alias("peer_variance"),
        *(
            ((F.sum(name) + 1) / (total + len(_CHANNEL_COLUMNS))).alias(f"peer_{name}")
            for name in _CHANNEL_COLUMNS
        ),
    )
    return lookup_join(merchant_days, baselines, ["peers"])


def _leave_one_out_sum(value: Column) -> Column:
    """Sum ``value`` over the merchant's other days, so that a day cannot bias its own baseline."""
    return F.sum(value).over(Window.partitionBy("merchant_id")) - value


def _with_volume_zscore(df: DataFrame, merchant_days: DataFrame) -> DataFrame:
    (grand_total,) = merchant_days.agg(F.zeroifnull(F.sum("count"))).first()
    daily_totals = merchant_days.groupBy("fecha").agg(F.sum("count").alias("market"))
    count, expected, residual = map(
        F.col, ("count", "expected_transactions", "surprise")
    )
    poisson_rate = F.try_divide(
        _leave_one_out_sum(count), grand_total - F.col("market")
    ) * F.col("market")
    # Only days with transactions are scored, which inflates the mean for low-volume merchants.
    # Use the zero-truncated Poisson mean to account for this.
    truncated_mean = F.try_divide(poisson_rate, -F.expm1(-poisson_rate))
    dispersion = smoothed_mean(
        _leave_one_out_sum(residual**2), _leave_one_out_sum(F.lit(1)), 1.0, _PRIOR_DAYS
    )
    # The Anscombe transform stabilizes the variance of a Poisson count at 1, regardless of its mean.
    return (
        lookup_join(df, daily_totals, ["fecha"])
        .withColumn("expected_transactions", F.coalesce(truncated_mean, count))
        .withColumn("surprise", 2 * (F.sqrt(count + 3 / 8) - F.sqrt(expected + 3 / 8)))
        .withColumn("volume_z", residual / F.sqrt(F.greatest(dispersion, F.lit(1.0))))
    )


def _amount_zscore() -> Column:
    count = F.col("count")
    baseline_count, log_sum, sum_squares = (
        _leave_one_out_sum(F.col(name)) for name in ("count", "logs", "squares")
    )
    mean = smoothed_mean(log_sum, baseline_count, F.col("peer_mean"), 1)
    centered_sum_squares = sum_squares - F.zeroifnull(
        F.try_divide(log_sum * log_sum, baseline_count)
    )
    variance = smoothed_mean(
        centered_sum_squares,
        baseline_count,
        F.col("peer_variance"),
        _PRIOR_TRANSACTIONS,
    )
    std_error = F.sqrt(
        F.greatest(variance, F.lit(_MIN_VARIANCE))
        * (1 / count + 1 / (baseline_count + 1))
    )
    t_stat = (F.col("logs") / count - mean) / std_error
    dof = count + _TAIL_DEGREES_OF_FREEDOM
    # Wallace's approximation converts the t-statistic to a z-score with the same tail probability.
    return F.signum(t_stat) * F.sqrt((dof - 0.5) * F.log1p(t_stat**2 / dof))


def _channel_zscore() -> Column:
    count = F.col("count")
    baseline_count = _leave_one_out_sum(count)

    def g_test_term(channel: str) -> Column:
        observed = F.col(channel)
        expected_share = smoothed_mean(
            _leave_one_out_sum(observed),
            baseline_count,
            F.col(f"peer_{channel}"),
            _PRIOR_TRANSACTIONS,
        )
        return F.when(
            observed > 0, 2 * observed * F.log(observed / count / expected_share)
        ).otherwise(0.0)

    # The Wilson-Hilferty transform converts the chi-squared statistic to a z-score. Clip it at 0,
    # since a mix that is closer to the baseline than expected by chance is not an outlier.
    dof = len(_CHANNEL_COLUMNS) - 1
    variance = 2 / (9 * dof)
    z = (
        F.cbrt(sum(map(g_test_term, _CHANNEL_COLUMNS)) / dof) - (1 - variance)
    ) / variance**0.5
    return F.greatest(z, F.lit(0.0))
