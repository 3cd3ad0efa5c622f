"""ML models, each trained on one split of the archive and applied to the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from backflow.models.merchant_clusters import cluster_merchants
from backflow.models.merchant_day_outliers import score_daily_outliers
from backflow.models.merchant_risk_level import predict_risk_levels
from backflow.models.reversal_propensity import backtest
from backflow.models.volume_forecast import forecast_volume
from backflow.session import materialize
from backflow.sources.archive import Archive


def reversal_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Train on payments before ``cutoff`` and predict reversal probability for the rest."""
    return backtest(
        materialize(Archive(spark, data_dir).transactions(), "transactions"), cutoff
    )


def merchant_risk_level_model(
    spark: SparkSession, data_dir: str, established_before: date = date(2024, 4, 1)
) -> DataFrame:
    """Train on established merchants and predict risk levels for new and unrated ones."""
    archive = Archive(spark, data_dir)
    return predict_risk_levels(
        archive.transactions(), archive.merchants(), established_before
    )


def merchant_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants into five peer groups by reversal rate, approval rate and channel mix."""
    return cluster_merchants(Archive(spark, data_dir).transactions())


def channel_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2024, 11, 1),
    train_to: date = date(2025, 1, 10),
) -> DataFrame:
    """Forecast daily transactions per channel for the two weeks after the training window."""
    return forecast_volume(
        Archive(spark, data_dir).transactions(), train_from, train_to
    )


def merchant_day_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each merchant's days by an outlier score based on volume, amounts and channel mix."""
    archive = Archive(spark, data_dir)
    return score_daily_outliers(archive.transactions(), archive.merchants())
