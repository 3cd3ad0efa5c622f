"""Run a streaming query over all available data, then stop."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from backflow.session import (
    default_settings,
    get_file_listing_settings,
    min_shuffle_partitions,
)

# Use RocksDB because the default state store keeps all state on the executor heap. Disable row
# count tracking, which only feeds a progress metric and costs a read for every write.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Keep splits small: a task holds all of its split's keys in memory, at many times their disk size.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


@dataclass(frozen=True)
class RowCounts:
    """A flow's counts of rows written, rows dropped and failures per data quality rule."""

    written: int = 0
    dropped: int = 0
    failed_rules: Counter[str] = field(default_factory=Counter)

    def __add__(self, other: RowCounts) -> RowCounts:
        return RowCounts(
            self.written + other.written,
            self.dropped + other.dropped,
            self.failed_rules + other.failed_rules,
        )


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], RowCounts],
    min_state_partitions: int = 0,
) -> RowCounts:
    """Call ``write_batch`` on each micro-batch since the checkpoint and sum the row counts.

    The query runs in update mode, so aggregations emit only changed rows. After a failure, the
    last batch is replayed with the same ID, which ``write_batch`` must use to be idempotent. An
    exception in ``write_batch`` is re-raised directly, not wrapped in a ``StreamingQueryException``.

    A new query uses at least ``min_state_partitions`` state partitions. The count is then fixed.
    """
    spark = stream_df.sparkSession
    batch_counts = []
    errors = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_counts.append(write_batch(batch_df, batch_id))
        except Exception as error:
            errors.append(error)
            raise

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    with default_settings(spark, _get_stream_settings(spark)):
        with (
            min_shuffle_partitions(spark, min_state_partitions)
            if min_state_partitions
            else nullcontext()
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        finally:
            query.stop()
    return sum(batch_counts, RowCounts())


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = (
        _ROCKSDB_STATE_SETTINGS
        | _SMALL_SPLIT_SETTINGS
        | get_file_listing_settings(spark)
    )
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return settings
