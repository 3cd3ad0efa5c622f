"""Forecast daily transactions per channel, as a baseline for detecting missing or inflated loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backflow.operators.risk import with_business_date
from backflow.operators.star import build_date_dimension
from backflow.vocabulary import CHANNELS

# A day is an outlier (e.g. a sale or an outage) if it deviates from its weekday's median by more
# than this fraction of the median plus this many Poisson standard deviations.
_INLIER_RELATIVE_TOLERANCE = 0.25
_INLIER_MAX_DEVIATIONS = 3


def forecast_volume(
    transactions: DataFrame,
    train_from: date,
    train_to: date,
    *,
    horizon_days: int = 14,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return forecast and actual transaction counts per channel for the days after ``train_to``.

    The model multiplies weekday seasonality by a linear trend, fitted on the training days with
    outliers excluded. Transactions are first counted by channel and day, with gaps filled with 0.
    """
    forecast_end = train_to + timedelta(days=horizon_days)
    date_spine = build_date_dimension(
        transactions.sparkSession, train_from, forecast_end
    ).select(
        F.col("full_date").alias("fecha"),
        F.explode(F.lit(list(channels))).alias("channel"),
    )
    daily_counts = with_business_date(transactions).groupBy("channel", "fecha").count()
    series = date_spine.join(daily_counts, ["channel", "fecha"], "left").fillna(
        {"count": 0}
    )

    is_training = F.col("fecha") <= train_to
    day_offset = F.datediff("fecha", F.lit(train_to))
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("channel", F.weekday("fecha"))
    count, median = F.col("count"), F.col("typical")
    tolerance = _INLIER_RELATIVE_TOLERANCE * median + _INLIER_MAX_DEVIATIONS * F.sqrt(
        median + 1
    )

    def when_training_inlier(value: Column) -> Column:
        return F.when(is_training & (F.abs(count - median) <= tolerance), value)

    level = when_training_inlier(F.try_divide(count, median))
    trend = (
        F.regr_intercept(level, day_offset).over(channel_window)
        + F.regr_slope(level, day_offset).over(channel_window) * day_offset
    )
    seasonality = F.try_divide(
        F.sum(when_training_inlier(count)).over(weekday_window),
        F.sum(when_training_inlier(F.col("trend"))).over(weekday_window),
    )
    return (
        series.withColumn(
            "typical", F.median(F.when(is_training, count)).over(weekday_window)
        )
        .withColumn("trend", F.greatest(F.coalesce(trend, F.lit(1.0)), F.lit(0.0)))
        .withColumn("forecast_transactions", F.zeroifnull(seasonality * F.col("trend")))
        .where(~is_training)
        .select(
            "channel",
            "fecha",
            count.alias("actual_transactions"),
            "forecast_transactions",
        )
    )
