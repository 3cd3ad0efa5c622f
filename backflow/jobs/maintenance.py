"""Idempotent batch jobs that load, repair and merge warehouse tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow import tables
from backflow.entities import ENTITIES, Entity
from backflow.jobs.run_log import log_loads, logged_run
from backflow.jobs.settings import Settings
from backflow.operators import audits, curation, risk
from backflow.operators.combine import union_all
from backflow.operators.rules import RuleCheck, RuleOutcome
from backflow.session import run_concurrently, default_settings, materialize
from backflow.sources.table import BatchId
from backflow.sources.warehouse import Warehouse
from backflow.streaming.runner import RowCounts
from backflow.streaming.silver import union_bronze_sources, update_silver

# Use smaller input splits: at the default size, straggler write tasks leave most cores idle.
_SHORT_TASKS = {"spark.sql.files.maxPartitionBytes": "32m"}


def import_bronze(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame], batch: BatchId
) -> None:
    """Append externally ingested raw rows to each source's bronze table."""
    steps = [
        partial(warehouse.bronze(name).adopt, raw, batch)
        for name, raw in raw_tables.items()
    ]
    with default_settings(warehouse.spark, _SHORT_TASKS):
        run_concurrently(warehouse.spark, steps)


def rebuild_silver(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame]
) -> dict[str, list[RuleOutcome]]:
    """Overwrite the three silver tables from full raw tables and return rule outcomes per entity.

    Intended for batch-loaded warehouses. The daily job would treat every overwritten row as new,
    so use a full refresh for warehouses that it manages.
    """

    def rebuild_entity(entity: Entity) -> tuple[str, list[RuleOutcome]]:
        silver = warehouse.table(tables.SILVER[entity.name])
        deduped_df = curation.get_earliest_records(
            raw_tables[entity.name], entity, few_copies=True
        )
        check = RuleCheck(
            silver.gather(curation.clean_columns(deduped_df, entity)), entity.rules
        )
        silver.replace(check.passed, gathered=True)
        return entity.name, check.outcomes()

    return dict(
        run_concurrently(
            warehouse.spark, [partial(rebuild_entity, entity) for entity in ENTITIES]
        )
    )


def log_silver_loads(warehouse: Warehouse, raw_tables: Mapping[str, DataFrame]) -> None:
    """Log the silver tables' written and dropped row counts, once per load."""

    def count_load_rows(entity: Entity) -> DataFrame:
        silver = tables.SILVER[entity.name]
        counts = audits.count_rows_per_load(
            raw_tables[entity.name], warehouse.read(silver), entity
        )
        return counts.withColumn("flow_name", F.lit(silver.flow_name))

    log_loads(warehouse, "rebuild_silver", union_all(map(count_load_rows, ENTITIES)))


def recover_corrected_records(
    warehouse: Warehouse, raw: DataFrame, entity: Entity
) -> DataFrame:
    """Append to silver the records that initially failed validation and were later corrected.

    Returns the appended rows with each key's ``first_seen`` timestamp.
    """
    silver = warehouse.table(tables.SILVER[entity.name])
    recovered = curation.find_corrected_records(raw, silver.read(), entity)
    silver.append(recovered, f"recovered-{uuid.uuid4().hex}")
    return recovered


def run_recovery(warehouse: Warehouse) -> None:
    """Run :func:`recover_corrected_records` on all bronze data. The next daily run updates gold."""

    def recover_entity(entity: Entity) -> RowCounts:
        feeds = Settings.of(warehouse).feeds_of(entity)
        # Update silver first, otherwise unprocessed bronze rows would be appended twice.
        update_counts = update_silver(warehouse, entity, feeds)
        bronze = union_bronze_sources(warehouse, entity, feeds, stream=False)
        return update_counts + RowCounts(
            recover_corrected_records(warehouse, bronze, entity).count()
        )

    with logged_run(warehouse, "recovery") as run:
        run.stage(
            {
                tables.SILVER[e.name].flow_name: partial(recover_entity, e)
                for e in ENTITIES
            }
        )


def append_new_records(
    warehouse: Warehouse,
    incoming_df: DataFrame,
    earlier: DataFrame,
    entity: Entity,
    batch: BatchId,
) -> DataFrame:
    """Curate the incoming raw rows whose key is not in ``earlier`` and append them to silver.

    Returns the appended rows.
    """
    silver = warehouse.table(tables.SILVER[entity.name])
    silver.append(curation.curate_incremental(incoming_df, earlier, entity), batch)
    return silver.read_batch(batch)


def merge_risk_scores(
    warehouse: Warehouse, transactions: DataFrame, batch: int
) -> DataFrame:
    """Upsert risk scores from newly curated transactions and return the inserted or updated rows.

    Batch numbers must increase. Replaying a batch is a no-op that returns the same revisions.
    """
    scores = warehouse.table(tables.RISK_SCORES)
    revisions = warehouse.table(tables.RISK_REVISIONS)
    new_metrics = materialize(risk.compute_daily_metrics(transactions), "added-metrics")
    revisions.append(
        risk.compute_kpi_revisions(scores.before(batch, new_metrics), new_metrics),
        batch,
    )
    scores.revise(revisions.read_batch(batch), batch)
    return revisions.read_batch(batch)
