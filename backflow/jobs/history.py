"""Maintain current-state and history tables for record updates, which the silver tables ignore."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from backflow.entities import MERCHANTS, TRANSACTIONS, USERS, Entity
from backflow.functions.times import is_in_dates
from backflow.jobs.run_log import logged_run
from backflow.operators import changes
from backflow.session import collect_distinct_dates
from backflow.sources.table import BatchId, TableSpec
from backflow.sources.warehouse import Warehouse
from backflow.streaming.runner import RowCounts, process_available_batches
from backflow.tables import (
    CURRENT_USERS,
    LATEST_TRANSACTIONS,
    MERCHANT_HISTORY,
    USER_CHANGES,
)

MergeFunction = Callable[[Warehouse, DataFrame, BatchId], RowCounts]


def run_history(warehouse: Warehouse, database: str | None = None) -> None:
    """Merge new bronze rows into the latest transactions and merchant history tables."""

    def run_merge_stream(
        spec: TableSpec, entity: Entity, merge_fn: MergeFunction
    ) -> RowCounts:
        bronze_stream = warehouse.bronze(entity.name).table().stream()
        return process_available_batches(
            bronze_stream,
            warehouse.table(spec).checkpoint,
            partial(merge_fn, warehouse),
        )

    targets = {
        LATEST_TRANSACTIONS: (TRANSACTIONS, merge_latest_transactions),
        MERCHANT_HISTORY: (MERCHANTS, merge_merchant_history),
    }
    with logged_run(warehouse, "history") as run:
        run.stage(
            {
                spec.flow_name: partial(run_merge_stream, spec, *args)
                for spec, args in targets.items()
            }
        )
    if database:
        warehouse.register(database, map(warehouse.table, targets))


def run_user_extracts(
    warehouse: Warehouse, extracts: DataFrame, database: str | None = None
) -> None:
    """Update the current users table and its change feed from all ``extracts`` to date."""

    def write_change_feed() -> RowCounts:
        changes_df = changes.build_change_feed(extracts, USERS)
        return RowCounts(warehouse.table(USER_CHANGES).replace(changes_df))

    flows = {
        CURRENT_USERS: partial(merge_user_extracts, warehouse, extracts),
        USER_CHANGES: write_change_feed,
    }
    with logged_run(warehouse, "user_extracts") as run:
        run.stage({spec.flow_name: flow for spec, flow in flows.items()})
    if database:
        warehouse.register(database, map(warehouse.table, flows))


def merge_latest_transactions(
    warehouse: Warehouse, raw: DataFrame, batch: BatchId
) -> RowCounts:
    """Upsert a batch of transactions, keeping the latest version of each.

    A transaction stays in the date partition where it was first stored, so a batch rewrites only
    the current day's partition and those containing updated transactions.
    """
    latest_table = warehouse.table(LATEST_TRANSACTIONS)
    latest_table.finish_merges()
    upserts_df = changes.find_upserts(latest_table.read(), raw, TRANSACTIONS)
    return RowCounts(latest_table.upsert(upserts_df, [TRANSACTIONS.key], batch))


def merge_merchant_history(
    warehouse: Warehouse, raw: DataFrame, batch: BatchId
) -> RowCounts:
    """Merge a batch of newer raw merchant rows into the SCD Type 2 merchant history."""
    merge_fn = partial(changes.extend_scd2_history, raw=raw, entity=MERCHANTS)
    return RowCounts(warehouse.table(MERCHANT_HISTORY).merge(batch, merge_fn))


def merge_user_extracts(warehouse: Warehouse, extracts: DataFrame) -> RowCounts:
    """Merge full extracts newer than the last applied one into the current users, oldest first."""
    users_table = warehouse.table(CURRENT_USERS)
    counts = RowCounts()
    high_water_mark = max(users_table.merged_batches(), default="")
    for day in collect_distinct_dates(extracts, "extract_date"):
        if day.isoformat() > high_water_mark:
            snapshot_df = changes.build_extract_snapshots(
                extracts.where(is_in_dates("extract_date", [day])), USERS
            )
            merge_fn = partial(changes.merge_extract, state=snapshot_df, entity=USERS)
            counts += RowCounts(users_table.merge(day.isoformat(), merge_fn))
    return counts
