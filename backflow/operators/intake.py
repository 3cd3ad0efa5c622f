"""Ingestion reports: record counts per file and source schema evolution.

Throughout this module, ``column_mapping`` maps discovered source columns to their bronze names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.functions.columns import quoted_col
from backflow.functions.times import to_utc_date
from backflow.operators.combine import lookup_join, union_all
from backflow.session import materialize
from backflow.sources.manifest import Source


def compute_file_totals(
    bronze: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Count the records and non-null values in each file."""
    non_null_count = sum(
        (F.count(quoted_col(name)) for name in column_mapping.values()),
        F.lit(0).cast("long"),
    )
    return bronze.groupBy("_source_system", "source_file", "_ingestion_date").agg(
        F.count("*").alias("records"), non_null_count.alias("filled_values")
    )


def count_files_per_day(bronze: DataFrame) -> DataFrame:
    """Count the files with at least one record per UTC ingestion date."""
    run_date = to_utc_date("_ingestion_date").alias("run_date")
    return bronze.groupBy(run_date).agg(F.count_distinct("source_file").alias("files"))


def resent_files(landing_files: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Find files that are byte-for-byte duplicates of an earlier file from the same source.

    Ingestion identifies files by path, so these create duplicate rows in bronze and quarantine.
    Files with no records or no matching source create no duplicates and are excluded. File
    contents are hashed first so that only the digest is shuffled.
    """
    dedup_keys = ["source_name", "digest"]
    matching_sources = F.array(
        *(F.when(_has_records(source), source.name) for source in sources)
    )
    file_digests = materialize(
        landing_files.select(
            F.explode(F.array_compact(matching_sources.cast("array<string>"))).alias(
                "source_name"
            ),
            "file_path",
            "landed_at",
            F.octet_length("content").cast("long").alias("size_bytes"),
            F.sha2("content", 256).alias("digest"),
        ),
        "digests",
    )
    original_files = (
        file_digests.groupBy(dedup_keys)
        .agg(
            F.min(F.struct("landed_at", "file_path")).alias("first"),
            F.count("*").alias("sent"),
        )
        .where(F.col("sent") > 1)
    )
    return (
        lookup_join(file_digests, original_files, dedup_keys, "inner")
        .where(F.col("file_path") != F.col("first.file_path"))
        .select(
            "source_name",
            "file_path",
            "landed_at",
            "size_bytes",
            F.col("first.file_path").alias("original_path"),
            F.col("first.landed_at").alias("original_landed_at"),
        )
    )


def _has_records(source: Source) -> Column:
    """Check whether a file belongs to ``source`` and contains more than a header or empty array."""
    text = F.ltrim("content", F.lit("\N{BYTE ORDER MARK}"))
    non_blank_pattern = r"[^ \r\n]"
    if source.multiline:
        has_record = ~text.rlike(r"\A\s*+(\[\s*+\]\s*+)?\z")
    elif source.header and source.file_format != "json":
        has_record = text.rlike(rf"\A[ \r\n]*+[^\n]*+[ \r\n]++{non_blank_pattern}")
    else:
        has_record = text.rlike(non_blank_pattern)
    return F.col("file_path").startswith(source.path) & has_record


def build_column_inventory(
    bronze: DataFrame, files: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """List each source column with its file count, first-seen time and non-null count."""
    non_null_counts = bronze.agg(_non_null_counts(column_mapping)).select(
        F.inline("columns")
    )
    return (
        _count_column_occurrences(files)
        .join(non_null_counts, "column_name")
        .withColumn("data_type", F.lit("string"))
        .select("column_name", "data_type", "files", "first_seen", "filled_values")
    )


def build_schema_history(
    bronze: DataFrame,
    files: DataFrame,
    file_arrivals: DataFrame,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """List the columns known as of each file arrival time, including arrivals of empty files."""
    arrival_times = file_arrivals.select(F.col("landed_at").alias("_ingestion_date"))
    return (
        union_all([bronze, arrival_times])
        .groupBy(F.col("_ingestion_date").alias("landed_at"))
        .agg(F.count("source_file").alias("records"), _non_null_counts(column_mapping))
        .select("landed_at", "records", F.inline("columns"))
        .join(_count_column_occurrences(files), "column_name")
        .where(F.col("first_seen") <= F.col("landed_at"))
        .select(
            "landed_at",
            "column_name",
            (F.col("first_seen") == F.col("landed_at")).alias("is_new"),
            "records",
            "filled_values",
        )
    )


def _count_column_occurrences(files: DataFrame) -> DataFrame:
    return (
        files.select(
            "_ingestion_date",
            F.explode(F.array_distinct("columns")).alias("column_name"),
        )
        .groupBy("column_name")
        .agg(F.count("*").alias("files"), F.min("_ingestion_date").alias("first_seen"))
    )


def _non_null_counts(column_mapping: Mapping[str, str]) -> Column:
    """Return an aggregate expression that counts the non-null values in each column."""
    counts = (
        F.struct(F.lit(name), F.count(quoted_col(bronze_name)))
        for name, bronze_name in column_mapping.items()
    )
    result_type = "array<struct<column_name: string, filled_values: bigint>>"
    return F.array(*counts).cast(result_type).alias("columns")
