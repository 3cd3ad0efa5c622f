"""Repair job that rolls back a bad delivery of transactions across all layers."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from backflow.entities import TRANSACTIONS
from backflow.jobs.layers import update_curated, update_gold
from backflow.jobs.run_log import logged_run
from backflow.jobs.settings import Settings
from backflow.jobs.star import update_star
from backflow.operators import risk
from backflow.sources.bronze import Bronze
from backflow.sources.warehouse import Warehouse
from backflow.streaming.runner import RowCounts
from backflow.tables import INGESTED_FILES, RISK_KPIS


def roll_back_delivery(
    spark: SparkSession, location: str, day: date, database: str | None = None
) -> DataFrame:
    """Roll back the transactions that arrived on ``day`` (UTC) and return the restated KPIs.

    A later duplicate may become the earliest record, and rows cannot be removed from the flows'
    deduplication state or sketches. The layers are therefore rebuilt from the remaining bronze rows
    as a new generation, published once complete. This costs about as much as a full refresh. Rerun
    it if interrupted. Ingestion resumes where it left off and never re-ingests that day.
    """
    current = target = Warehouse.current(spark, location)
    settings = Settings.of(current)
    sources = [current.bronze(name) for name in {TRANSACTIONS.name, *settings.feeds}]
    for source in sources:
        source.withdraw(day)
    if any(source.has_withdrawn_rows() for source in sources):
        target = Warehouse.next_generation(spark, location)
        settings.apply_to(target)
        _rebuild(current, target)
    if database:
        target.register(database, target.written_tables())
    return risk.diff_kpis(current.read(RISK_KPIS), target.read(RISK_KPIS))


def _rebuild(current: Warehouse, target: Warehouse) -> None:
    def migrate_bronze(source: Bronze) -> RowCounts:
        return RowCounts(target.bronze(source.source_name).inherit(source))

    with logged_run(target, "withdrawal") as run:
        target.table(INGESTED_FILES).append(current.read(INGESTED_FILES), "inherited")
        run.stage(
            {
                bronze.table_name: partial(migrate_bronze, bronze)
                for bronze in Bronze.all_in(current)
            }
        )
        update_curated(run)
        update_gold(run)
        update_star(run, incremental=True)
        target.publish()
