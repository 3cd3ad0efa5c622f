"""Observability job that incrementally updates the dashboard datasets from the event log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow import tables
from backflow.operators import observability
from backflow.session import run_concurrently
from backflow.sources.table import TableSpec
from backflow.sources.warehouse import Warehouse
from backflow.streaming.runner import RowCounts, process_available_batches

# Maps each dataset to the report function that builds it.
DATASETS = {
    tables.EVENT_COUNTS: observability.event_counts,
    tables.FLOW_STATUS_FEED: observability.build_status_feed,
    tables.ROWS_BY_MINUTE: observability.rows_by_minute,
    tables.LOG_LEVELS_BY_STATUS: observability.log_levels_by_status,
    tables.ROW_REPORTS_BY_MESSAGE: observability.row_reports_by_message,
    tables.LATEST_ACTIVITY: observability.latest_activity,
    tables.MESSAGE_STATUS_PAIRS: observability.message_status_pairs,
}


def run_dashboard(warehouse: Warehouse, database: str | None = None) -> DataFrame:
    """Merge events since the last run into the datasets and return each dataset's control totals.

    Late-arriving events are always included. The job logs no events itself, so a run without new
    events is a no-op and a failed run is safe to retry.
    """
    event_log = warehouse.table(tables.EVENT_LOG)
    process_available_batches(
        event_log.stream(),
        warehouse.table(tables.EVENT_COUNTS).checkpoint,
        partial(_merge_events, warehouse),
    )
    if database:
        warehouse.register(database, map(warehouse.table, DATASETS))
    return observability.compute_dataset_totals(
        {spec.name: warehouse.read(spec) for spec in DATASETS}
    )


def _merge_events(warehouse: Warehouse, events: DataFrame, batch: int) -> RowCounts:
    def append(spec: TableSpec) -> int:
        return warehouse.table(spec).append(DATASETS[spec](events), batch)

    def upsert_distinct(spec: TableSpec, df: DataFrame) -> int:
        return warehouse.table(spec).upsert(df, df.columns, batch)

    def merge_counts(spec: TableSpec) -> int:
        new_df = DATASETS[spec](events)
        *keys, count_col = new_df.columns

        def sum_counts(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(new_df)
                .groupBy(keys)
                .agg(F.sum(count_col).alias(count_col))
            )

        return warehouse.table(spec).merge(batch, sum_counts)

    def update_log_level_counts() -> int:
        # Distinct counts are not additive, so also store the underlying (status, level) pairs.
        upsert_distinct(tables.STATUS_LEVELS, observability.status_levels(events))
        counts_df = observability.count_log_levels_by_status(
            warehouse.read(tables.STATUS_LEVELS)
        )
        return warehouse.table(tables.LOG_LEVELS_BY_STATUS).replace(counts_df)

    distinct_specs = (tables.LATEST_ACTIVITY, tables.MESSAGE_STATUS_PAIRS)
    tasks = [
        *(
            partial(append, spec)
            for spec in (tables.FLOW_STATUS_FEED, tables.ROWS_BY_MINUTE)
        ),
        *(
            partial(merge_counts, spec)
            for spec in (tables.EVENT_COUNTS, tables.ROW_REPORTS_BY_MESSAGE)
        ),
        *(
            partial(upsert_distinct, spec, DATASETS[spec](events))
            for spec in distinct_specs
        ),
        update_log_level_counts,
    ]
    return RowCounts(sum(run_concurrently(warehouse.spark, tasks)))
