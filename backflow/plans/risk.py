"""Gold tables and additional reversal risk reports by merchant, user and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backflow import tables
from backflow.operators import estimates, risk, watchlists
from backflow.sources.archive import Archive
from backflow.sources.warehouse import Warehouse
from backflow.streaming.gold import refresh_anomalies


def _build_kpi_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    kpis_df = risk.risk_kpis(archive.transactions(), archive.merchants())
    warehouse.table(tables.RISK_KPIS).replace(kpis_df)
    return warehouse


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reversal rate and risk score per merchant, channel, currency and day."""
    return _build_kpi_warehouse(spark, data_dir).read(tables.RISK_KPIS)


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag merchant-days with anomalous reversal rates as possible fraud and assign a severity."""
    warehouse = _build_kpi_warehouse(spark, data_dir)
    refresh_anomalies(warehouse)
    return warehouse.read(tables.ANOMALIES)


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily volume, rates and estimated active merchants and users per channel."""
    summary_df = risk.channel_summary(Archive(spark, data_dir).transactions())
    return Warehouse.scratch(spark).store(tables.CHANNEL_SUMMARY, summary_df)


def merchant_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily counts, sums and average amount used by the risk KPIs."""
    return risk.with_avg_amount(
        risk.compute_daily_metrics(Archive(spark, data_dir).transactions())
    )


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics with reversal rate and risk score, without merchant attributes."""
    return risk.compute_daily_scores(Archive(spark, data_dir).transactions())


def merchant_rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7- and 30-day reversal rates per merchant to smooth daily noise."""
    return watchlists.compute_rolling_risk(Archive(spark, data_dir).transactions())


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous days into incidents per merchant and channel."""
    scores_df = risk.compute_daily_scores(Archive(spark, data_dir).transactions())
    return watchlists.anomaly_streaks(risk.anomalies(scores_df))


def severity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest severity against next-week reversal rate to find at what volume it is predictive."""
    return watchlists.severity_backtest(
        risk.compute_daily_scores(Archive(spark, data_dir).transactions())
    )


def severity_fraud_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure precision and recall of flagged merchant-days against confirmed fraud cases."""
    archive = Archive(spark, data_dir)
    scores_df = risk.compute_daily_scores(archive.transactions())
    return watchlists.compute_fraud_recall(scores_df, archive.table("fraud_cases"))


def top_risk_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly watchlist of the top ten merchants by reversal rate per country."""
    archive = Archive(spark, data_dir)
    return watchlists.top_risk_merchants(archive.transactions(), archive.merchants())


def merchant_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's reversal rate with its category peers, adjusting for volume."""
    archive = Archive(spark, data_dir)
    return watchlists.detect_peer_outliers(archive.transactions(), archive.merchants())


def user_reversal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reversal rate and severity per user to find users reversing across many merchants."""
    archive = Archive(spark, data_dir)
    return watchlists.user_reversal_risk(archive.transactions(), archive.users())


def active_entities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct merchant and user counts per channel by day, week and month."""
    return estimates.estimate_active_entities(Archive(spark, data_dir).transactions())


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles to check whether the risk score tiers suit each currency."""
    return estimates.estimate_amount_quantiles(Archive(spark, data_dir).transactions())


def heavy_reversal_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that account for at least 0.5% of a channel's reversals."""
    return estimates.heavy_reversal_merchants(Archive(spark, data_dir).transactions())
