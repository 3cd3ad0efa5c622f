"""Incremental bronze-to-silver flows: deduplication across runs, quality rules and quarantine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow.entities import ENTITIES, TRANSACTIONS, Entity
from backflow.operators.combine import union_all
from backflow.operators.curation import clean_columns
from backflow.operators.dedup import deduplicate_new_keys, add_known_key_markers
from backflow.operators.quarantine import build_all_quarantine_records
from backflow.operators.rules import RuleCheck
from backflow.session import materialize
from backflow.sources.bronze import LINEAGE_COLUMN_TYPES, build_bronze_schema
from backflow.sources.table import Table, TableSpec
from backflow.sources.warehouse import Warehouse
from backflow.streaming.runner import RowCounts, process_available_batches
from backflow.tables import QUARANTINE, SILVER

DEDUP_WINDOW = timedelta(hours=1)

# Below this size, shuffling the whole batch is faster than finding the duplicate keys first.
LARGE_BATCH_ROWS = 500_000

# Target number of entries per state partition. The initial load determines the partition count.
ENTRIES_PER_STATE_PARTITION = 500_000

# Column mappings by source name, for entity columns that the source names differently.
FeedColumnMappings = Mapping[str, Mapping[str, str]]


def update_silver(
    warehouse: Warehouse, entity: Entity, feeds: FeedColumnMappings | None = None
) -> RowCounts:
    """Deduplicate new bronze rows and append valid first occurrences to the entity's silver table.

    Every key stays in state indefinitely, even if its first occurrence was invalid, so stored rows
    never change and no key is written twice. Rows are never dropped for arriving late.

    With ``feeds``, rows are deduplicated across all of those sources, and the table uses
    :func:`get_lineage_table_spec` to record each row's source.
    """
    silver_table = warehouse.table(
        get_lineage_table_spec(entity) if feeds else SILVER[entity.name]
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> RowCounts:
        check = RuleCheck(
            silver_table.gather(clean_columns(batch_df, entity)), entity.rules
        )
        rows_written = silver_table.append(check.passed, batch_id, gathered=True)
        failed_rules = Counter(
            {outcome.rule_name: outcome.failed for outcome in check.outcomes()}
        )
        return RowCounts(rows_written, check.dropped(), failed_rules)

    return _process_first_occurrences(
        warehouse, entity, feeds or {}, silver_table, append_batch
    )


def get_lineage_table_spec(entity: Entity) -> TableSpec:
    """Return the entity's silver spec plus file and source columns, which other readers ignore."""
    spec = SILVER[entity.name]
    return replace(
        spec, schema=f"{spec.schema}, source_file string, _source_system string"
    )


def union_bronze_sources(
    warehouse: Warehouse,
    entity: Entity,
    feeds: FeedColumnMappings,
    *,
    stream: bool = True,
    with_file: bool = False,
) -> DataFrame:
    """Union the entity's own bronze source with ``feeds``, using the entity's column names."""
    return union_all(
        warehouse.bronze(name).select(
            entity.columns, feeds.get(name), stream=stream, with_file=with_file
        )
        for name in sorted({entity.name, *feeds})
    )


def get_deduplicated_table_spec(entity: Entity) -> TableSpec:
    """Return the spec of the table that :func:`deduplicate_within_window` writes."""
    return TableSpec(
        f"{entity.name}_without_resends",
        "bronze",
        f"Raw {entity.name} without the copies that were sent again shortly after",
        build_bronze_schema(entity.columns),
    )


def deduplicate_within_window(
    warehouse: Warehouse, entity: Entity, dedup_window: timedelta = DEDUP_WINDOW
) -> RowCounts:
    """Append new bronze rows, dropping duplicates of keys seen in the preceding ``dedup_window``.

    Keys are evicted as ingestion time advances, so state is bounded by a few windows of data.
    The trade-off is that a duplicate arriving much later is not detected.
    """
    deduplicated_table = warehouse.table(get_deduplicated_table_spec(entity))

    def append_batch(batch_df: DataFrame, batch_id: int) -> RowCounts:
        return RowCounts(
            deduplicated_table.append(batch_df.where(F.isnotnull(entity.key)), batch_id)
        )

    return _process_first_occurrences(
        warehouse, entity, {}, deduplicated_table, append_batch, dedup_window
    )


def update_quarantine(
    warehouse: Warehouse,
    *,
    complete: bool = False,
    feeds: FeedColumnMappings | None = None,
) -> RowCounts:
    """Quarantine new invalid rows from all entities and transaction ``feeds``."""
    quarantine_table = warehouse.table(QUARANTINE)
    streams = {
        entity.name: warehouse.bronze(entity.name).table().stream()
        for entity in ENTITIES
    }
    if feeds:
        streams[TRANSACTIONS.name] = union_bronze_sources(
            warehouse, TRANSACTIONS, feeds
        )

    def append_batch(rejected_df: DataFrame, batch_id: int) -> RowCounts:
        return RowCounts(quarantine_table.append(rejected_df, batch_id))

    return process_available_batches(
        build_all_quarantine_records(streams, complete=complete),
        quarantine_table.checkpoint,
        append_batch,
    )


def _process_first_occurrences(
    warehouse: Warehouse,
    entity: Entity,
    feeds: FeedColumnMappings,
    target: Table,
    write_batch: Callable[[DataFrame, int], RowCounts],
    dedup_window: timedelta | None = None,
) -> RowCounts:
    """Call ``write_batch`` with the first raw bronze row for each key that is new to ``target``.

    The stream only identifies new files and which of their keys were seen before. The rows are
    read from those files in batch mode, because stateful streams lack adaptive query execution.
    Without it, rows could not be rebalanced by day and every task would write a file for every day.
    """
    key = entity.key
    sources = [warehouse.bronze(name) for name in sorted({entity.name, *feeds})]
    bronze_df = union_bronze_sources(warehouse, entity, feeds, with_file=True)

    def deduplicate_batch(files_and_keys_df: DataFrame, batch_id: int) -> RowCounts:
        files_and_keys_df = materialize(
            files_and_keys_df.groupBy(key, "_file").count(), "news"
        )
        row_counts_by_file = dict(
            files_and_keys_df.where(F.isnotnull("_file"))
            .select("_file", "count")
            .collect()
        )
        raw_df = union_all(
            source.select(
                entity.columns,
                feeds.get(source.source_name),
                files=list(row_counts_by_file),
            )
            for source in sources
        )
        known_keys_df = files_and_keys_df.where(F.isnull("_file")).select(key)
        marked_df = add_known_key_markers(
            raw_df.select(target.schema.names), known_keys_df
        )
        is_large_batch = sum(row_counts_by_file.values()) >= LARGE_BATCH_ROWS
        return write_batch(
            deduplicate_new_keys(marked_df, [key], few_copies=is_large_batch), batch_id
        )

    stream_df = union_all(
        [
            bronze_df.select("_file"),
            _stream_previously_seen_keys(bronze_df, key, dedup_window),
        ]
    )
    min_state_partitions = 0
    if not warehouse.files.exists(target.checkpoint):
        estimated_entries = sum(source.table().read().count() for source in sources) * (
            2 if dedup_window else 1
        )
        min_state_partitions = estimated_entries // ENTRIES_PER_STATE_PARTITION
    return process_available_batches(
        stream_df, target.checkpoint, deduplicate_batch, min_state_partitions
    )


def _stream_previously_seen_keys(
    arrivals: DataFrame, key: str, dedup_window: timedelta | None = None
) -> DataFrame:
    """Return a stream of the keys in each micro-batch that also appeared in an earlier batch.

    ``dropDuplicates`` would shuffle all rows for a key to one task and keep an arbitrary one. This
    aggregation combines duplicates before the shuffle, stores only two timestamps per key, and
    leaves deduplication within a batch to :func:`deduplicate_new_keys`.

    With ``dedup_window``, keys are stored per sliding window and evicted by the watermark. Any two
    duplicates less than ``dedup_window`` apart share at least one sliding window.
    """
    keys_df = arrivals.select(
        key, "_ingestion_date", F.current_timestamp().alias("batch_time")
    )
    group_columns = [F.col(key)]
    if dedup_window:
        slide_duration, window_duration = (
            f"{(dedup_window * n).total_seconds():f} seconds" for n in (1, 2)
        )
        keys_df = keys_df.where(F.isnotnull(key)).withWatermark(
            "_ingestion_date", slide_duration
        )
        group_columns.append(
            F.window("_ingestion_date", window_duration, slide_duration)
        )
    return (
        keys_df.groupBy(group_columns)
        .agg((F.min("batch_time") != F.max("batch_time")).alias("has_returned"))
        .where("has_returned")
        .select(key)
    )
