"""Replay archived rows and files in arrival order to backfill a warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from backflow.functions.times import is_in_dates, to_utc_date
from backflow.session import collect_distinct_dates, new_scratch_path
from backflow.sources.filesystem import FileSystem
from backflow.sources.manifest import LandingConfig, Source

DEFAULT_NUM_DELIVERIES = 2


def in_deliveries(
    df: DataFrame, order_col: str, num_splits: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` equal-width ranges of a non-null timestamp or integer column.

    Each row belongs to exactly one delivery, and rows with equal ``order_col`` values stay together.
    """
    is_timestamp = df.schema[order_col].dataType == TimestampType()
    position = F.unix_micros(order_col) if is_timestamp else F.col(order_col)
    min_value, max_value = df.agg(
        F.zeroifnull(F.min(position)), F.zeroifnull(F.max(position))
    ).first()

    def get_boundary(index: int) -> Column:
        value = F.lit(min_value + (max_value + 1 - min_value) * index // num_splits)
        return F.timestamp_micros(value) if is_timestamp else value

    ranges = pairwise(map(get_boundary, range(num_splits + 1)))
    return [
        df.where((F.col(order_col) >= start) & (F.col(order_col) < end))
        for start, end in ranges
    ]


class LandingReplay:
    """Restores archived files (``file_path``, ``landed_at``, ``content``) to a landing zone.

    Files are written to a new directory in shared scratch space, described by :attr:`landing`. Their
    names are hashed because Spark may skip an archived path or the file system may reject it.
    """

    def __init__(self, files: DataFrame, sources: Sequence[Source]):
        source_filters = (
            F.col("file_path").startswith(source.path) for source in sources
        )
        self._files = files.where(reduce(or_, source_filters, F.lit(False)))
        self.landing = LandingConfig(
            root=new_scratch_path(files.sparkSession, "landing"),
            sources=tuple(sources),
            arrivals=self._files.select("file_path", "landed_at"),
            hashed_names=True,
        )

    def all_at_once(self) -> LandingConfig:
        """Write all files to the landing zone."""
        write_landing_files(self._files, self.landing)
        return self.landing

    def in_deliveries(
        self, num_splits: int = DEFAULT_NUM_DELIVERIES
    ) -> Iterator[LandingConfig]:
        """Write the files in ``num_splits`` deliveries, yielding the landing config after each."""
        for delivery_df in in_deliveries(self._files, "landed_at", num_splits):
            write_landing_files(delivery_df, self.landing)
            yield self.landing

    def day_by_day(self) -> Iterator[date]:
        """Write the files one UTC day at a time, yielding each date after its files are written."""
        landing_date = to_utc_date("landed_at")
        for day in collect_distinct_dates(self._files, landing_date):
            write_landing_files(
                self._files.where(is_in_dates(landing_date, [day])), self.landing
            )
            yield day


def write_landing_files(files: DataFrame, landing: LandingConfig) -> None:
    """Write each file's ``content`` to every matching source's directory, using the executors."""
    landing_fs = FileSystem(files.sparkSession, landing.root)

    def get_target_dir(source: Source) -> Column:
        uri = landing_fs.uri(landing.folder(source)).replace("s3a://", "s3://", 1)
        return F.when(F.col("file_path").startswith(source.path), uri)

    # This function is serialized by value, so executors do not need the package installed.
    def write_partition(batches: Iterable) -> Iterator:
        from pyarrow import fs

        fs_cache = {}
        for batch in batches:
            for uri, name, content in zip(
                batch["folder"].to_pylist(), *batch.columns[1:]
            ):
                if uri not in fs_cache:
                    target_fs, directory = fs_cache[uri] = fs.FileSystem.from_uri(uri)
                    target_fs.create_dir(directory)
                target_fs, directory = fs_cache[uri]
                with target_fs.open_output_stream(f"{directory}/{name}") as file:
                    file.write(content.as_buffer())
            yield batch.select(["name"])

    target_dirs = F.array_distinct(
        F.array(*map(get_target_dir, landing.sources)).cast("array<string>")
    )
    output_files_df = files.select(
        F.explode(F.array_compact(target_dirs)).alias("folder"),
        F.sha2("file_path", 256).alias("name"),
        "content",
    )
    output_files_df.mapInArrow(write_partition, "name string").write.format(
        "noop"
    ).mode("append").save()
