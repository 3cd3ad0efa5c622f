"""Parquet tables with idempotent writes that can be retried after a failure."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from backflow.functions.columns import all_of, quote_identifier
from backflow.functions.times import is_in_dates, to_utc_date
from backflow.session import (
    PARQUET_OPTIONS,
    default_settings,
    collect_distinct_dates,
    get_file_listing_settings,
)
from backflow.sources.filesystem import FileSystem

# Identifies a write that must be applied exactly once, e.g. a micro-batch ID.
BatchId = int | str

# By default, a file stream skips files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_MONTH_PARTITION_COLUMN = "month"
_DAY_PARTITION_COLUMN = "of_day"
_BATCH_PREFIX = "batch-"
_PARTITION_DIR_PATTERN = r"\w+=.*"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, partitioning and catalog metadata.

    Attributes:
        name: The table name, used for both its directory and its catalog entry.
        layer: The quality tag: bronze, silver, gold or observability.
        comment: The description shown in the catalog.
        schema: The schema as a DDL string.
        by_day: A date column to partition by.
        by_month_of: A date or timestamp column to derive monthly partitions from.
        by_day_of: A date or timestamp column to derive daily partitions from. Unlike the other
            two layouts, this one also supports appends.
        revised_by: The key columns of a :class:`~backflow.sources.revisions.MergeOnReadTable`.
        personal: Whether the table contains PII, which the catalog then protects.
        outlives_refresh: Whether a full refresh preserves the table because it cannot be rebuilt
            from landing files.
    """

    name: str
    layer: str
    comment: str
    schema: str
    by_day: str | None = None
    by_month_of: str | None = None
    by_day_of: str | None = None
    revised_by: tuple[str, ...] = ()
    personal: bool = False
    outlives_refresh: bool = False

    @property
    def flow_name(self) -> str:
        """The name used to log writes to the table, always prefixed with the layer."""
        return f"{self.layer}_{self.name.removeprefix(f'{self.layer}_')}"

    @property
    def partition(self) -> str | None:
        """The partition column, or None if the table is unpartitioned."""
        return (
            _MONTH_PARTITION_COLUMN
            if self.by_month_of
            else _DAY_PARTITION_COLUMN if self.by_day_of else self.by_day
        )


class Table:
    """A directory of plain Parquet files with a fixed schema and one writer at a time.

    A table is either append-only or updated by overwrites and merges. Every write selects the
    table's columns from the input by name and returns the number of rows written. Rows are
    rebalanced by day before writing, unless ``gathered`` indicates that the caller already did so.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, progress_dir: str
    ):
        self.spark = spark
        self.spec = spec
        self.path = path
        self.checkpoint = f"{progress_dir}/checkpoint"
        self._changes = f"{progress_dir}/changes-"
        self._staged = f"{progress_dir}/staged"
        self._merged = f"{progress_dir}/merged"
        self._rebuilds = f"{progress_dir}/rebuilds"
        self._files = FileSystem(spark, path)

    @cached_property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromDDL(self.spec.schema)

    @cached_property
    def stored_schema(self) -> StructType:
        """The table schema, plus the month partition column if partitioned by month."""
        partition_fields = (
            [StructField(_MONTH_PARTITION_COLUMN, DateType())]
            if self.spec.by_month_of
            else []
        )
        return StructType([*self.schema, *partition_fields])

    def read(self, partitions: Sequence[date] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Empty until the first write."""
        if partitions is None:
            return self._conformed(self._scan(self.path))
        if self.spec.by_day_of:
            partition_glob = f"{_DAY_PARTITION_COLUMN}={{{','.join(day.isoformat() for day in partitions)}}}"
            path_globs = (
                f"{self.path}/{partition_glob}",
                f"{self._batch_folder('*')}/{partition_glob}",
            )
            return self._scan_all(
                [path for glob in path_globs for path in self._files.matching(glob)]
            )
        rows = self._scan(self.path).where(is_in_dates(self.spec.partition, partitions))
        return self._conformed(rows)

    def as_sql(self) -> str:
        """Return a query that lists the files on every run. The files must contain all columns."""
        stored_df = self._scan(self.path)
        if not stored_df.inputFiles():
            # SQL infers the schema from the files, so at least one must exist.
            stored_df.write.mode("append").parquet(self._batch_folder("empty"))
        options = (
            f"recursiveFileLookup = true, mergeSchema = {self.spec.layer == 'bronze'}"
        )
        columns = ", ".join(map(quote_identifier, self.schema.names))
        return f"SELECT {columns} FROM parquet.{quote_identifier(self.path)} WITH ({options})"

    def partitions_of(self, rows: DataFrame) -> list[date]:
        """Return the partitions that ``rows`` would be written to."""
        return collect_distinct_dates(self._with_partition(rows), self.spec.partition)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance by day to avoid small files, while still splitting skewed days across tasks."""
        if not self.spec.partition:
            return rows
        return (
            rows.withColumn("_day", self._day()).hint("rebalance", "_day").drop("_day")
        )

    def read_batch(self, batch_id: BatchId) -> DataFrame:
        """Read the rows appended under ``batch_id``, if any."""
        return self._scan(self._batch_folder(batch_id))

    def read_files(self, file_names: Sequence[str]) -> DataFrame:
        """Read the rows whose :func:`file_name` is in ``file_names``. No other file is opened."""
        self.create()
        rows = self._scan(self.path)
        return rows.where(file_name(rows).isin(list(file_names)))

    def batches(self) -> list[str]:
        """List the IDs of the appended batches."""
        batch_dirs = self._files.names(self.path, f"{_BATCH_PREFIX}.*")
        return [name.removeprefix(_BATCH_PREFIX) for name in batch_dirs]

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        self._files.make_folder(self.path)

    def stream(self) -> DataFrame:
        """Read the rows appended to the table as a stream."""
        self.create()
        reader = self.spark.readStream.schema(self.schema).options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        with default_settings(self.spark, get_file_listing_settings(self.spark)):
            return reader.parquet(self.path, recursiveFileLookup=True)

    def replace(self, rows: DataFrame, *, gathered: bool = False) -> int:
        """Overwrite the table with ``rows``. Use :meth:`is_whole` to detect a failed overwrite."""
        marker_prefix = f"{self._rebuilds}/{len(self._files.names(self._rebuilds)):09d}"
        self._files.touch(f"{marker_prefix}-begun")
        rows_written = self._write(self._laid_out(rows, gathered), self.path)
        self._files.touch(f"{marker_prefix}-ended")
        return rows_written

    def is_whole(self) -> bool:
        """Return False if the latest :meth:`replace` has started but not completed."""
        return all(
            name.endswith("-ended") for name in self._files.names(self._rebuilds)[-1:]
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Sequence[date] = (),
        *,
        gathered: bool = False,
    ) -> int:
        """Overwrite the partitions present in ``rows`` and truncate the rest of ``partitions``."""
        observation = Observation()
        partition_column = self.spec.partition
        partition_dirs = F.collect_set(
            F.concat(F.lit(f"{partition_column}="), partition_column)
        ).alias("folders")
        observed_df = self._laid_out(rows, gathered).observe(
            observation, partition_dirs
        )
        rows_written = self._write(observed_df, self.path, "dynamic")
        stale_partitions = {
            f"{partition_column}={day.isoformat()}" for day in partitions
        } - set(observation.get["folders"])
        for name in stale_partitions.intersection(self._files.names(self.path)):
            self._scan_all([]).drop(partition_column).write.mode("overwrite").parquet(
                f"{self.path}/{name}"
            )
        return rows_written

    def append(
        self, rows: DataFrame, batch_id: BatchId, *, gathered: bool = False
    ) -> int:
        """Append ``rows``, unless ``batch_id`` has already been committed.

        Each batch has its own directory, so a retry overwrites a failed attempt's partial output.
        A committed batch keeps its files, since a stream may already have read them. Its rows are
        still evaluated, because a stateful stream requires that to commit its state.
        """
        batch_dir = self._batch_folder(batch_id)
        if self._files.exists(f"{batch_dir}/_SUCCESS"):
            return _write_and_count(rows, lambda writer: writer.format("noop").save())
        return self._write(self._laid_out(rows, gathered), batch_dir)

    def resume_from(self, previous_table: Table) -> None:
        """Copy the checkpoint and batch commit markers of ``previous_table`` to resume its flow."""
        if self._files.exists(previous_table.checkpoint):
            self._files.copy(previous_table.checkpoint, self.checkpoint)
        for batch_id in previous_table.batches():
            if self._files.exists(f"{previous_table._batch_folder(batch_id)}/_SUCCESS"):
                self._files.touch(f"{self._batch_folder(batch_id)}/_SUCCESS")

    def merge(
        self,
        batch_id: BatchId,
        merge_fn: Callable[[DataFrame], DataFrame],
        touching: DataFrame | None = None,
    ) -> int:
        """Replace the stored rows with ``merge_fn(stored_df)``, exactly once per ``batch_id``.

        If ``touching`` is given, only the partitions present in it are read and rewritten. The
        output is fully staged before any stored row is replaced, so an interrupted merge either
        has no effect or is completed by the next merge.
        """
        self.finish_merges()
        partitions = None if touching is None else self.partitions_of(touching)
        if partitions == [] or self._files.exists(f"{self._merged}/{batch_id}"):
            return 0
        with self._files.working_folder(f"{self._staged}/{batch_id}@") as staging_dir:
            rows_written = self._write(
                self._laid_out(merge_fn(self.read(partitions))), staging_dir
            )
            self._publish(staging_dir, batch_id)
        return rows_written

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], batch_id: BatchId
    ) -> int:
        """Upsert ``changes_df``, matching on ``keys`` with null-safe equality.

        An update must not move a row to another partition. The changes are read three times and
        may come from a stateful stream, so they are materialized to Parquet first. Returns the
        number of upserted rows, excluding any other rows rewritten along with them.
        """
        with self._files.working_folder(self._changes) as changes_dir:
            change_count = _write_and_count(
                self._conformed(changes_df), lambda writer: writer.parquet(changes_dir)
            )
            changes_df = self.spark.read.schema(self.schema).parquet(changes_dir)
            changed_keys_df = changes_df.select(
                *(F.col(key).alias(f"changed_{key}") for key in keys)
            )
            join_condition = all_of(
                F.col(key).eqNullSafe(F.col(f"changed_{key}")) for key in keys
            )

            def apply_changes(stored_df: DataFrame) -> DataFrame:
                return stored_df.join(
                    changed_keys_df, join_condition, "left_anti"
                ).unionByName(changes_df)

            self.merge(
                batch_id,
                apply_changes,
                touching=changes_df if self.spec.partition else None,
            )
        return change_count

    def merged_batches(self) -> list[str]:
        """Complete any pending merges, then list the IDs of the merged batches."""
        self.finish_merges()
        return self._files.names(self._merged)

    def finish_merges(self) -> None:
        """Complete any interrupted merge whose output was fully staged."""
        for name in self._files.names(self._staged):
            staging_dir = f"{self._staged}/{name}"
            batch_id = name.rpartition("@")[0]
            is_complete = self._files.exists(f"{staging_dir}/_SUCCESS")
            if is_complete and not self._files.exists(f"{self._merged}/{batch_id}"):
                self._publish(staging_dir, batch_id)

    def _publish(self, staging_dir: str, batch_id: BatchId) -> None:
        """Commit staged output: move new partitions into the table and overwrite existing ones."""
        staged_partitions = self._files.names(staging_dir, _PARTITION_DIR_PATTERN)
        new_partitions = set(staged_partitions).difference(
            self._files.names(self.path, _PARTITION_DIR_PATTERN)
        )
        for name in new_partitions:
            self._files.move(f"{staging_dir}/{name}", f"{self.path}/{name}")
        if len(new_partitions) < len(staged_partitions) or not self.spec.partition:
            self._write(
                self._with_partition(self._scan(staging_dir)),
                self.path,
                overwrite="dynamic",
            )
        self._files.touch(f"{self._merged}/{batch_id}")

    def _batch_folder(self, batch_id: BatchId) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"

    def _scan(self, directory: str) -> DataFrame:
        return self._scan_all([directory] if self._files.exists(directory) else [])

    def _scan_all(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            null_columns = [
                F.lit(None).cast(f.dataType).alias(f.name) for f in self.stored_schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        reader = self.spark.read.schema(self.stored_schema)
        is_nested = not (self.spec.by_day or self.spec.by_month_of)
        with default_settings(self.spark, get_file_listing_settings(self.spark)):
            return reader.parquet(*directories, recursiveFileLookup=is_nested)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        column_types = {
            quote_identifier(field.name): field.dataType.simpleString()
            for field in self.schema
        }
        return rows.selectExpr(
            *(
                f"CAST({name} AS {column_types[name]}) AS {name}"
                for name in column_types
            )
        )

    def _day(self) -> Column:
        """Return the date expression that determines a row's partition."""
        source_column = self.spec.by_month_of or self.spec.by_day_of or self.spec.by_day
        return (
            F.col(source_column)
            if self.schema[source_column].dataType == DateType()
            else to_utc_date(source_column)
        )

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        if self.spec.by_month_of:
            return rows.withColumn(
                _MONTH_PARTITION_COLUMN, F.trunc(self._day(), "month")
            )
        return (
            rows.withColumn(_DAY_PARTITION_COLUMN, self._day())
            if self.spec.by_day_of
            else rows
        )

    def _laid_out(self, rows: DataFrame, gathered: bool = False) -> DataFrame:
        rows = self._conformed(rows)
        return self._with_partition(rows if gathered else self.gather(rows))

    def _write(
        self, rows: DataFrame, output_dir: str, overwrite: str = "static"
    ) -> int:
        def save(writer: DataFrameWriter) -> None:
            writer.options(partitionOverwriteMode=overwrite, **PARQUET_OPTIONS)
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.parquet(output_dir, partitionBy=self.spec.partition)

        return _write_and_count(rows, save)


def file_name(stored_df: DataFrame) -> Column:
    """Return the name of the file containing each row. Spark uses new file names on every write."""
    return stored_df.metadataColumn("_metadata")["file_name"]


def _write_and_count(rows: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    observation = Observation()
    save(rows.observe(observation, F.count("*").alias("rows")).write.mode("overwrite"))
    return observation.get["rows"]
