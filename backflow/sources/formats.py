"""Read CSV, delimited text, JSON Lines and JSON documents as strings, with no declared schema.

Spark's CSV reader uses one header for a whole directory and maps values by position, so it would
silently misread a file with reordered columns. This module scans files as plain lines, which keeps
large files splittable across tasks, and parses each line using the column names of its own file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backflow.functions.parsing import (
    escape_json_floats,
    unescape_json_floats,
    split_fields,
    with_parsed_json,
)
from backflow.operators.combine import lookup_join
from backflow.sources.manifest import Source
from backflow.sources.table import NO_FILE_AGE_LIMIT_OPTIONS

# Additional files go into later micro-batches of the same run without affecting the result. This
# bounds the file metadata table in read_records, where each row holds a path, lineage and one index
# per column. That table is broadcast unless the source is unusually wide.
MAX_FILES_PER_BATCH = 10_000
_MAX_BROADCAST_COLUMNS = 500

# Hadoop's default local file system looks up a checksum file, which fails for names with a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# A block may be entirely blank, so look for the first line in all blocks starting below this offset.
_HEADER_SCAN_BYTES = 32 << 20

_FILE_KEYS = ("file_uri", "modified_at")
_JSON_OBJECT_SCHEMA = "map<string,string>"


def scan(spark: SparkSession, directory: str, source: Source) -> DataFrame:
    """Stream a source's files as ``text`` with file metadata, one row per line or JSON document."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH,
        **NO_FILE_AGE_LIMIT_OPTIONS,
        **_NO_CHECKSUM_OPTIONS,
    )
    lines = reader.text(
        directory, wholetext=source.multiline, lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def split_raw_records(texts: DataFrame, source: Source) -> DataFrame:
    """Split a micro-batch from :func:`scan` into non-blank lines or parsed JSON objects.

    Schema discovery must run before records can be written. Cache the result across both steps so
    that each file is read and parsed only once.
    """
    if source.file_format != "json":
        return _split_lines(texts)
    escaped_df = _extract_json_texts(texts).withColumn(
        "text", escape_json_floats(F.col("text"))
    )
    return _parse_json_objects(escaped_df, source)


def describe_files(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return one row per ``file_uri`` in :func:`split_raw_records` output, with its ``columns``."""
    if source.file_format == "json":
        return _describe_json(raw_df)
    return _describe_delimited(raw_df, source)


def read_records(
    raw_df: DataFrame,
    files: DataFrame,
    source: Source,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Return each record in a batch as a ``record`` struct alongside its file metadata.

    Args:
        raw_df: The same :func:`split_raw_records` output that ``files`` was derived from.
        files: The output of :func:`describe_files`, with any additional metadata columns.
        source: The source's file format settings.
        column_mapping: Maps source column names to field names in ``record``.
    """
    metadata_cols = files.drop("columns", "first_position").columns
    if source.file_format == "json":
        df = raw_df.join(F.broadcast(files.select(metadata_cols)), "file_uri")
        values = [
            unescape_json_floats(F.try_element_at("object", F.lit(name)))
            for name in column_mapping
        ]
    else:
        column_names = F.lit(list(column_mapping)).cast("array<string>")
        indices = F.transform(
            column_names, lambda name: F.array_position("columns", name) - 1
        )
        layouts_df = files.select(
            *metadata_cols, "first_position", indices.cast("array<int>").alias("place")
        )
        if len(column_mapping) <= _MAX_BROADCAST_COLUMNS:
            df = raw_df.join(F.broadcast(layouts_df), "file_uri")
        else:
            df = lookup_join(raw_df, layouts_df, ["file_uri"], "inner")
        if source.header:
            df = df.where(F.col("position") != F.col("first_position"))
        df = df.withColumn("fields", split_fields(F.col("line"), source.delimiter))
        values = [
            _get_field(F.get("place", index)) for index in range(len(column_mapping))
        ]
    fields = (
        value.alias(name)
        for value, name in zip(values, column_mapping.values(), strict=True)
    )
    return df.select(*metadata_cols, F.struct(*fields).alias("record"))


def _split_lines(texts: DataFrame) -> DataFrame:
    """Return non-blank lines. Positions increase within each block and are stable across passes."""
    return (
        texts.withColumn("position", F.monotonically_increasing_id())
        .withColumn("line", F.rtrim("text", F.lit("\r")))
        .where(F.trim("line") != "")
        .drop("text")
    )


def _describe_delimited(lines: DataFrame, source: Source) -> DataFrame:
    columns = split_fields(F.col("first.line"), source.delimiter)
    if not source.header:
        columns = F.transform(
            columns, lambda _, index: F.concat(F.lit("_c"), index.cast("string"))
        )
    return (
        lines.where(F.col("block_start") < _HEADER_SCAN_BYTES)
        # Put the hash first so the sort avoids comparing long paths with a common prefix.
        .groupBy(F.xxhash64("file_uri"), *_FILE_KEYS)
        .agg(F.min(F.struct("block_start", "position", "line")).alias("first"))
        .select(
            *_FILE_KEYS,
            F.col("first.position").alias("first_position"),
            columns.alias("columns"),
        )
    )


def _get_field(index: Column) -> Column:
    """Return the field at ``index``, or null if it is empty or out of bounds."""
    return F.nullif(F.get("fields", index), F.lit(""))


def _extract_json_texts(texts: DataFrame) -> DataFrame:
    """Strip leading whitespace and byte order marks, and drop blank lines or documents."""
    text = F.ltrim("text", F.lit("\N{BYTE ORDER MARK} \t\r\n"))
    return texts.withColumn("text", text).where(F.col("text") != "")


def _parse_json_objects(texts: DataFrame, source: Source) -> DataFrame:
    """Parse JSON into one row per ``object``. A malformed line or document yields one null object."""
    text = F.col("text")
    if not source.multiline:
        return with_parsed_json(texts, "object", text, _JSON_OBJECT_SCHEMA).select(
            *_FILE_KEYS, "object"
        )
    is_array = text.startswith("[")
    array_text = F.when(is_array, text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    is_valid = (is_array | (F.size("objects") == 1)) & F.forall("objects", F.isnotnull)
    objects = F.when(is_valid, F.col("objects")).otherwise(F.array(F.lit(None)))
    parsed_df = with_parsed_json(
        texts, "objects", array_text, f"array<{_JSON_OBJECT_SCHEMA}>"
    )
    return parsed_df.select(*_FILE_KEYS, F.explode(objects).alias("object"))


def _describe_json(objects_df: DataFrame) -> DataFrame:
    key = F.when(F.isnotnull("name"), F.struct("position", "name"))
    return (
        objects_df.select(*_FILE_KEYS, F.map_keys("object").alias("names"))
        .distinct()
        .select(*_FILE_KEYS, F.posexplode_outer("names").alias("position", "name"))
        .groupBy(*_FILE_KEYS)
        .agg(
            F.array_distinct(F.sort_array(F.collect_set(key))["name"]).alias("columns")
        )
    )
