"""SparkSession setup and session-level utilities."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_STEPS = 8

# Snappy compresses string IDs and amounts poorly. A row group cannot be split across tasks, and at
# the default size it would hold many millions of rows.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}

T = TypeVar("T")

# Number of active contexts using each default, keyed by session and setting name.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(app_name: str = "backflow") -> SparkSession:
    """Return a session for the command line. Cluster sizing is left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads. A default is unset when the last context using it exits.
    """
    with _defaults_lock:
        applied_keys = [
            key
            for key in settings
            if _default_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _default_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def min_shuffle_partitions(spark: SparkSession, min_partitions: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to at least ``min_partitions``.

    Keep the block short: it holds the settings lock, so other settings changes must wait.
    """
    key = "spark.sql.shuffle.partitions"
    with _defaults_lock:
        original = spark.conf.get(key, None)
        is_below_min = int(spark.conf.get(key)) < min_partitions
        if is_below_min:
            spark.conf.set(key, min_partitions)
        try:
            yield
        finally:
            if is_below_min and original is None:
                spark.conf.unset(key)
            elif is_below_min:
                spark.conf.set(key, original)


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that list files with one task per core instead of Spark's one per path.

    In local mode, also raise the parallel listing threshold, because launching a job takes longer
    than listing a few years of daily partitions on the driver.
    """
    sc = spark.sparkContext
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {f"{prefix}.parallelism": str(sc.defaultParallelism)}
    if sc.master.startswith("local"):
        settings[f"{prefix}.threshold"] = "1000"
    return settings


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="backflow-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/backflow/{label}-{uuid.uuid4().hex}"


def new_scratch_database_name() -> str:
    """Return a unique database name for the session catalog."""
    return f"backflow_{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for downstream joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so that scans need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_distinct_dates(rows: DataFrame, date_col: Column | str) -> list[date]:
    """Return the sorted distinct non-null dates. Their low cardinality makes collecting safe."""
    return sorted(
        value for (value,) in rows.select(date_col).distinct().collect() if value
    )


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that a small step doesn't leave the cluster idle.

    Waits for all steps to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
