"""Exact deduplication using only built-in DataFrame functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. They are first grouped by a 128-bit hash. Only texts with the same hash are then compared
byte by byte, so a hash collision can never merge distinct documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backflow.llm.documents import (
    WHITESPACE_PATTERN,
    materialize_with_row_ids,
    text_or_empty,
)
from backflow.operators.combine import salted_join

# Maps a binary content column to its binary digest.
ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    """Return the 16-byte MD5 digest. Matches are verified, so it need not be a secure hash."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    documents: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    In each duplicate group, exactly one row with the smallest id is marked ``kept``, even if that
    id is not unique. ``text_sha256`` is computed on the normalized text.
    """
    hashed_df = _with_hash_groups(
        documents, _normalize_content("text").alias("content"), content_hash
    )
    materialized_df = materialize_with_row_ids(
        hashed_df.select(
            "doc_id",
            "hash",
            F.sha2("content", 256).alias("text_sha256"),
            F.when(F.isnotnull("sharing"), F.col("content")).alias("content"),
        ),
        "hashed",
    )
    unique_df = materialized_df.where(F.isnull("content")).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )

    candidates = materialized_df.where(F.isnotnull("content"))
    dedup_keys = ["hash", "content"]
    groups = candidates.groupBy(*dedup_keys).agg(
        F.min("doc_id").alias("keep_id"),
        F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("keep_row"),
        F.count("*").alias("group_size"),
    )
    is_canonical = F.col("row") == F.col("keep_row")
    joined_df = salted_join(
        candidates, groups, dedup_keys, "group_size", deal_by=["row"]
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return unique_df.select(*columns).union(
        joined_df.withColumn("kept", is_canonical).select(*columns)
    )


def drop_exact_copies(
    documents: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all input columns unchanged.

    Ties on id are broken by a hash of the full row. Each task deduplicates locally before the
    shuffle, so a large duplicate group never lands in a single partition.
    """
    hashed_df = _with_hash_groups(documents, F.struct("*").alias("row"), content_hash)
    dedup_window = Window.partitionBy("hash", _normalize_content("row.text")).orderBy(
        F.asc_nulls_last("row.doc_id"), F.xxhash64(F.to_json("row"))
    )
    deduped_df = (
        hashed_df.where(F.isnotnull("sharing"))
        .withColumn("place", F.row_number().over(dedup_window))
        .where(F.col("place") == 1)
    )
    return (
        hashed_df.where(F.isnull("sharing"))
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def _normalize_content(column: str) -> Column:
    return F.regexp_replace(text_or_empty(column), f"{WHITESPACE_PATTERN}+", " ").cast(
        "binary"
    )


def _with_hash_groups(
    documents: DataFrame, payload: Column, content_hash: ContentHash
) -> DataFrame:
    """Return each row's id, ``payload``, ``hash`` and hash count (``sharing``, null if unique)."""
    # A nullable join key would add a null filter that recomputes the hash and breaks shuffle reuse.
    digest = F.coalesce(content_hash(_normalize_content("text")), F.lit(b"")).alias(
        "hash"
    )
    duplicate_hashes = (
        documents.groupBy(digest)
        .agg(F.count("*").alias("sharing"))
        .where("sharing > 1")
    )
    hashed_df = documents.select("doc_id", digest, payload)
    return salted_join(
        hashed_df, duplicate_hashes, ["hash"], "sharing", deal_by=["doc_id"]
    )
