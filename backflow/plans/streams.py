"""Streaming queries that replay the archive through the incremental flows in arrival order.

Each query splits its input into ``runs`` deliveries. After each delivery, the flows resume from
their checkpoints, process the new data and stop. The result is independent of the number of runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from backflow import tables
from backflow.entities import TRANSACTIONS
from backflow.jobs.maintenance import import_bronze
from backflow.operators import audits, quarantine
from backflow.sources.archive import Archive
from backflow.sources.replay import DEFAULT_NUM_DELIVERIES, in_deliveries
from backflow.sources.warehouse import Warehouse
from backflow.streaming import gold, monitors, silver
from backflow.streaming.runner import RowCounts

_update_silver_transactions = partial(silver.update_silver, entity=TRANSACTIONS)


def _replay_transactions(
    archive: Archive,
    warehouse: Warehouse,
    runs: int,
    *flows: Callable[[Warehouse], RowCounts],
) -> None:
    raw_df = archive.raw(TRANSACTIONS)
    for batch_id, delivery_df in enumerate(
        in_deliveries(raw_df, "_ingestion_date", runs)
    ):
        warehouse.bronze(TRANSACTIONS.name).adopt(delivery_df, batch_id)
        for flow in flows:
            flow(warehouse)


def stream_dedup(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Stream transactions into the silver table, deduplicating across all runs."""
    warehouse = Warehouse.scratch(spark)
    _replay_transactions(
        Archive(spark, data_dir), warehouse, runs, _update_silver_transactions
    )
    return warehouse.read(tables.SILVER_TRANSACTIONS)


def stream_dedup_bounded_state(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Deduplicate within a one-hour window using bounded state, and count output rows per ID."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dedup_flow = partial(silver.deduplicate_within_window, entity=TRANSACTIONS)
    _replay_transactions(archive, warehouse, runs, dedup_flow)
    deduplicated_df = warehouse.read(silver.get_deduplicated_table_spec(TRANSACTIONS))
    return audits.audit_deduplication(
        archive.raw(TRANSACTIONS), deduplicated_df, TRANSACTIONS
    )


def stream_quarantine(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Incrementally update a single quarantine table from the three bronze streams."""
    warehouse = Warehouse.scratch(spark)
    deliveries = {
        name: in_deliveries(raw_df, "_ingestion_date", runs)
        for name, raw_df in Archive(spark, data_dir).raw_tables().items()
    }
    for run in range(runs):
        import_bronze(
            warehouse, {name: dfs[run] for name, dfs in deliveries.items()}, run
        )
        silver.update_quarantine(warehouse)
    return quarantine.with_record_location(warehouse.read(tables.QUARANTINE))


def stream_risk_kpis(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Incrementally update the risk KPIs. Late-arriving transactions update their event dates."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(tables.SILVER_MERCHANTS).replace(archive.merchants())
    _replay_transactions(
        archive, warehouse, runs, _update_silver_transactions, gold.update_risk_kpis
    )
    return warehouse.read(tables.RISK_KPIS)


def stream_channel_summary(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Incrementally update the daily channel summary, including its approximate metrics."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _replay_transactions(
        archive,
        warehouse,
        runs,
        _update_silver_transactions,
        gold.update_channel_summary,
    )
    return warehouse.read(tables.CHANNEL_SUMMARY)


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Emit an alert whenever a load changes a merchant-day's severity, including back to normal."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _replay_transactions(
        archive, warehouse, runs, _update_silver_transactions, monitors.emit_alerts
    )
    return warehouse.read(tables.ANOMALY_ALERTS)


def stream_reversal_matching(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Match reversals to their payments when both arrive within a week, in either order."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _replay_transactions(
        archive, warehouse, runs, _update_silver_transactions, monitors.pair_reversals
    )
    return warehouse.read(tables.REVERSAL_PAIRS)


def stream_flow_health(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Stream the event log into hourly totals of written rows, dropped rows and failures per flow."""
    events_df = Archive(spark, data_dir).event_log()
    warehouse = Warehouse.scratch(spark)
    for batch_id, delivery_df in enumerate(in_deliveries(events_df, "sequence", runs)):
        warehouse.table(tables.EVENT_LOG).append(delivery_df, batch_id)
        gold.update_flow_health(warehouse)
    return warehouse.read(tables.FLOW_HEALTH)
