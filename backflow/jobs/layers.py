"""Medallion pipeline: landing files to bronze, silver and quarantine, gold, and the star schema."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from backflow.entities import ENTITIES
from backflow.jobs.run_log import JobRun, logged_run
from backflow.jobs.settings import Settings
from backflow.jobs.star import get_star_tables, update_star
from backflow.operators.observability import RUNNING
from backflow.sources.manifest import LandingConfig, Source
from backflow.sources.table import Table
from backflow.sources.warehouse import Warehouse
from backflow.streaming.gold import (
    update_anomalies,
    update_channel_summary,
    update_flow_health,
    update_risk_kpis,
)
from backflow.streaming.ingest import ingest, list_skipped_files
from backflow.streaming.monitors import pair_reversals, emit_alerts
from backflow.streaming.runner import RowCounts
from backflow.streaming.silver import (
    FeedColumnMappings,
    update_quarantine,
    update_silver,
)
from backflow.tables import (
    ANOMALIES,
    ANOMALY_ALERTS,
    CHANNEL_SUMMARY,
    FLOW_HEALTH,
    QUARANTINE,
    REVERSAL_PAIRS,
    RISK_KPIS,
    SILVER,
)


def run_daily(
    spark: SparkSession,
    landing: LandingConfig,
    warehouse_path: str,
    database: str | None = None,
    settings: Settings | None = None,
) -> Warehouse:
    """Ingest new landing files, update the layers and, on success, update the star schema.

    Every flow resumes from its checkpoint, so the job can be rerun at any time, including after a
    failure, without losing or duplicating rows. Concurrent runs on one warehouse are not supported.

    Args:
        spark: Active Spark session.
        landing: Landing file locations and read configuration.
        warehouse_path: Warehouse root directory, created on the first run.
        database: Optional catalog database in which to register the tables.
        settings: Pipeline settings. Defaults to the warehouse's stored settings.
    """
    warehouse = Warehouse.current(spark, warehouse_path)
    (settings or Settings.of(warehouse)).apply_to(warehouse)
    with logged_run(warehouse, "daily") as run:
        update_layers(run, landing)
        update_star(run, incremental=True)
    if database:
        warehouse.register(
            database,
            [*get_layer_tables(warehouse, landing), *get_star_tables(warehouse)],
        )
    return warehouse


def run_full_refresh(
    spark: SparkSession,
    landing: LandingConfig,
    warehouse_path: str,
    database: str | None = None,
    settings: Settings | None = None,
    *,
    with_star: bool = True,
) -> Warehouse:
    """Rebuild the tables from the landing files alone, ignoring previous ingestion state.

    The new tables and checkpoints replace the existing ones only once they are complete. If
    ``with_star`` is false, the star schema is deferred to the next daily run. See
    :func:`run_daily` for the other arguments.
    """
    warehouse = Warehouse.next_generation(spark, warehouse_path)
    (settings or Settings.of(Warehouse.current(spark, warehouse_path))).apply_to(
        warehouse
    )
    with logged_run(warehouse, "full_refresh") as run:
        update_layers(run, landing)
        rebuilt_tables = get_layer_tables(warehouse, landing)
        if with_star:
            update_star(run, incremental=True)
            rebuilt_tables += get_star_tables(warehouse)
        warehouse.publish()
    if database:
        warehouse.register(database, rebuilt_tables)
    return warehouse


def run_consolidation(
    warehouse: Warehouse, landing: LandingConfig, feeds: FeedColumnMappings
) -> None:
    """Ingest new files and consolidate multiple ``feeds`` into one silver transactions table.

    Saves ``feeds`` in :class:`Settings` and runs the daily job through the silver layer. Later
    daily runs reuse those feeds and build gold from all of them.
    """
    replace(Settings.of(warehouse), feeds=feeds).apply_to(warehouse)
    with logged_run(warehouse, "consolidation") as run:
        update_bronze(run, landing)
        update_curated(run)


def run_monitors(warehouse: Warehouse, database: str | None = None) -> None:
    """Update the anomaly alerts, reversal pairs and hourly flow health. Run after the daily job."""
    flows = {
        ANOMALY_ALERTS: emit_alerts,
        REVERSAL_PAIRS: pair_reversals,
        FLOW_HEALTH: update_flow_health,
    }
    with logged_run(warehouse, "monitors") as run:
        run.stage(
            {spec.flow_name: partial(flow, warehouse) for spec, flow in flows.items()}
        )
    if database:
        warehouse.register(database, map(warehouse.table, flows))


def update_bronze(run: JobRun, landing: LandingConfig) -> None:
    """Ingest each source's new files into its bronze table and log warnings for skipped files."""

    def ingest_source(source: Source) -> RowCounts:
        for path in list_skipped_files(run.warehouse, landing, source):
            run.report(f"bronze_{source.name}", RUNNING, warning=f"skipped {path}")
        return ingest(run.warehouse, landing, source)

    run.stage(
        {
            f"bronze_{source.name}": partial(ingest_source, source)
            for source in landing.sources
        }
    )


def update_curated(run: JobRun) -> None:
    """Load new bronze rows into the silver tables or the quarantine table."""
    warehouse = run.warehouse
    settings = Settings.of(run.warehouse)
    flows = {
        SILVER[entity.name]: partial(
            update_silver, warehouse, entity, settings.feeds_of(entity)
        )
        for entity in ENTITIES
    }
    flows[QUARANTINE] = partial(
        update_quarantine,
        warehouse,
        complete=settings.complete_quarantine,
        feeds=settings.feeds,
    )
    run.stage({spec.flow_name: flow for spec, flow in flows.items()})


def update_layers(run: JobRun, landing: LandingConfig) -> None:
    """Update bronze, silver and gold in order, each from the persisted upstream layer."""
    update_bronze(run, landing)
    update_curated(run)
    update_gold(run)


def update_gold(run: JobRun) -> None:
    """Aggregate new silver rows into the KPIs and channel summary, then update the anomalies."""
    warehouse = run.warehouse
    min_transactions = Settings.of(run.warehouse).min_transactions
    run.stage(
        {
            RISK_KPIS.flow_name: partial(update_risk_kpis, warehouse),
            CHANNEL_SUMMARY.flow_name: partial(update_channel_summary, warehouse),
        }
    )
    run.stage(
        {
            ANOMALIES.flow_name: partial(
                update_anomalies, warehouse, min_transactions=min_transactions
            )
        }
    )


def get_layer_tables(warehouse: Warehouse, landing: LandingConfig) -> list[Table]:
    """Return the tables written by :func:`update_layers`."""
    source_names = dict.fromkeys(
        source.name for source in (*ENTITIES, *landing.sources)
    )
    specs = [*SILVER.values(), QUARANTINE, RISK_KPIS, ANOMALIES, CHANNEL_SUMMARY]
    return [
        *(warehouse.bronze(name).table() for name in source_names),
        *map(warehouse.table, specs),
    ]
