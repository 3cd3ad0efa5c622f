"""Ingest each landing file into bronze exactly once, with string columns and lineage metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow.session import cached, default_settings
from backflow.sources import formats
from backflow.sources.bronze import LINEAGE_COLUMN_TYPES
from backflow.sources.filesystem import FileSystem
from backflow.sources.manifest import LandingConfig, Source
from backflow.sources.warehouse import Warehouse
from backflow.streaming.runner import RowCounts, process_available_batches
from backflow.tables import INGESTED_FILES

# File names that Spark excludes from listings because they indicate an in-progress write.
_IN_PROGRESS_UPLOAD_PATTERN = r"(?s)_[^=]*|\..*|.*\._COPYING_"

# Spark's default open cost is 4 MB per file, regardless of size. A feed of small files would get
# one task per few files, and each task would write a tiny bronze file for downstream flows to open.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def ingest(warehouse: Warehouse, landing: LandingConfig, source: Source) -> RowCounts:
    """Append records from files that landed since the last run to the source's bronze table.

    Files are identified by path. They may add, drop or reorder columns: new columns are added to
    the stored schema before the rows that need them are written.
    """
    source_dir = landing.folder(source)
    fs = FileSystem(warehouse.spark, source_dir)
    if not fs.exists(source_dir):
        return RowCounts()
    bronze = warehouse.bronze(source.name)

    def append_batch(batch_df: DataFrame, batch_id: int) -> RowCounts:
        with cached(formats.split_raw_records(batch_df, source)) as raw_records_df:
            metadata_df = formats.describe_files(raw_records_df, source)
            metadata_df = _with_lineage(
                metadata_df, landing, source, fs.absolute(source_dir)
            )
            # The number of files per batch is bounded, so write their metadata to a single file.
            with cached(metadata_df.repartition(1)) as files_df:
                bronze.widen(_collect_column_names(files_df))
                warehouse.table(INGESTED_FILES).append(
                    files_df, f"{bronze.table_name}-{batch_id}"
                )
                records_df = formats.read_records(
                    raw_records_df, files_df, source, bronze.columns()
                )
                return RowCounts(
                    bronze.append(
                        records_df.select("record.*", *LINEAGE_COLUMN_TYPES), batch_id
                    )
                )

    with default_settings(warehouse.spark, _SMALL_FILE_SETTINGS):
        stream_df = formats.scan(warehouse.spark, source_dir, source)
        return process_available_batches(
            stream_df, bronze.table().checkpoint, append_batch
        )


def list_skipped_files(
    warehouse: Warehouse, landing: LandingConfig, source: Source
) -> list[str]:
    """List the files that :func:`ingest` skips because their names indicate in-progress uploads."""
    if landing.hashed_names:
        return []
    source_dir = landing.folder(source)
    skipped_paths = FileSystem(warehouse.spark, source_dir).find(
        source_dir, _IN_PROGRESS_UPLOAD_PATTERN
    )
    return [source.path + path for path in skipped_paths]


def _with_lineage(
    files_df: DataFrame, landing: LandingConfig, source: Source, source_dir: str
) -> DataFrame:
    """Add lineage columns: the source name, the file's manifest path and its arrival time."""
    encoded_path = F.regexp_replace("file_uri", "^[^/]*(//[^/]*)?", "")
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(absolute_path, F.lit(len(source_dir.rstrip("/")) + 2))
    path = F.concat(F.lit(source.path), relative_path)
    arrival_time = F.col("modified_at")
    if landing.arrivals is not None:
        first_arrivals_df = landing.arrivals.groupBy("file_path").agg(
            F.min("landed_at").alias("landed_at")
        )
        logged_path = F.col("file_path")
        join_condition = (
            F.sha2(logged_path, 256) == relative_path
            if landing.hashed_names
            else logged_path == path
        )
        files_df = files_df.join(first_arrivals_df, join_condition, "left")
        path = F.coalesce(logged_path, path)
        arrival_time = F.coalesce("landed_at", arrival_time)
    lineage_columns = dict(
        zip(LINEAGE_COLUMN_TYPES, (arrival_time, path, F.lit(source.name)), strict=True)
    )
    return files_df.withColumns(lineage_columns).drop(
        "modified_at", "landed_at", "file_path"
    )


def _collect_column_names(files_df: DataFrame) -> list[str]:
    """Return the files' column names in order of first appearance."""
    columns_df = (
        files_df.select(
            "_ingestion_date", F.posexplode("columns").alias("position", "name")
        )
        .groupBy("name")
        .agg(F.min(F.struct("_ingestion_date", "position")).alias("first_seen"))
        .select(
            F.unix_micros("first_seen._ingestion_date"), "first_seen.position", "name"
        )
    )
    return [row.name for row in sorted(columns_df.collect())]
