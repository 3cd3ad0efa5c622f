"""Pipeline run reports and operations dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backflow.jobs.dashboard import run_dashboard
from backflow.operators import observability
from backflow.session import new_scratch_database_name
from backflow.sources.archive import Archive
from backflow.sources.replay import DEFAULT_NUM_DELIVERIES, in_deliveries
from backflow.sources.warehouse import Warehouse
from backflow.tables import EVENT_LOG


def volume_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows written per layer."""
    return observability.volume_by_layer(Archive(spark, data_dir).event_log())


def rejected_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows dropped by quality rules per target table, largest first."""
    return observability.rejected_by_table(Archive(spark, data_dir).event_log())


def daily_ingestion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows written per day and table, newest day first."""
    return observability.daily_ingestion_trend(Archive(spark, data_dir).event_log())


def etl_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the health score: the percentage of rows written, not dropped, across all flows."""
    return observability.compute_health_score(Archive(spark, data_dir).event_log())


def flow_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duration, outcome and row counts per run to find failed, stalled and slow runs."""
    return observability.summarize_runs(Archive(spark, data_dir).event_log())


def flow_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per flow and cause, most frequent first, to prioritize fixes."""
    return observability.count_failure_causes(Archive(spark, data_dir).event_log())


def flow_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each flow's last completion and whether it has failed since, to find stale tables."""
    return observability.freshness(Archive(spark, data_dir).event_log())


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type, log level and maturity level."""
    return observability.event_counts(Archive(spark, data_dir).event_log())


def flow_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard dataset of all events with a flow status, newest first."""
    return observability.build_status_feed(Archive(spark, data_dir).event_log())


def rows_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows written and the minute of each status event for the dashboard bar chart."""
    return observability.rows_by_minute(Archive(spark, data_dir).event_log())


def log_levels_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct log levels per flow status for a dashboard pie chart."""
    return observability.log_levels_by_status(Archive(spark, data_dir).event_log())


def row_reports_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status events that report a row count, per message, for a dashboard pie chart."""
    return observability.row_reports_by_message(Archive(spark, data_dir).event_log())


def latest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status event timestamps to the second, newest first, for the dashboard counter."""
    return observability.latest_activity(Archive(spark, data_dir).event_log())


def message_status_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed message and flow status pairs for the dashboard heat map."""
    return observability.message_status_pairs(Archive(spark, data_dir).event_log())


def dashboard_refresh(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Refresh the seven dashboard datasets after each event batch and return their final totals."""
    events_df = Archive(spark, data_dir).event_log()
    warehouse = Warehouse.scratch(spark)
    database = new_scratch_database_name()
    for batch_id, batch_df in enumerate(in_deliveries(events_df, "sequence", runs)):
        warehouse.table(EVENT_LOG).append(batch_df, batch_id)
        totals_df = run_dashboard(warehouse, database)
    return totals_df
