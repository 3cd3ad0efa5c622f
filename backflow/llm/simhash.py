"""Near-duplicate detection by SimHash (Charikar, "Similarity Estimation Techniques", 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backflow.llm.documents import document_key, make_document_udf, text_or_empty
from backflow.llm.hamming import FINGERPRINT_BITS, find_connecting_edges
from backflow.operators.combine import salted_join
from backflow.operators.graph import connected_components
from backflow.session import materialize

SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is
    lowercased (A-Z only) and split on ASCII whitespace. A text shorter than ``shingle_words`` is
    treated as a single shingle, and a text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def mark_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per document: ``doc_id``, ``fingerprint``, ``component_id`` and
    ``component_size``. Two fingerprints are connected if their Hamming distance is at most
    ``max_distance``. Components include duplicate rows and are identified by their smallest
    ``doc_id``.
    """
    component_id = F.col("first.doc_id").alias("component_id")
    return _with_components(documents, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", component_id, "component_size"
    )


def drop_near_copies(
    documents: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Of each component of :func:`mark_near_copies` one row, unchanged, with the smallest id.

    A hash of the whole row decides between rows of the same id and text.
    """
    is_canonical = F.col("document") == F.col("first")
    duplicates = materialize(
        _with_components(documents, shingle_words, max_distance)
        .where(F.col("component_size") > 1)
        .groupBy("document", is_canonical.alias("stays"))
        .count()
        .where(~F.col("stays") | (F.col("count") > 1)),
        "near-copies",
    )
    keyed_rows = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    join_rows = partial(
        salted_join, keyed_rows, keys=["document"], size="count", deal_by=["document"]
    )
    unique_rows = join_rows(duplicates, how="left_anti").select("row.*")
    canonical_duplicates = duplicates.where("stays")
    if canonical_duplicates.isEmpty():
        return unique_rows
    dedup_window = Window.partitionBy("document").orderBy(F.xxhash64(F.to_json("row")))
    return unique_rows.union(
        join_rows(canonical_duplicates, how="left_semi")
        .withColumn("place", F.row_number().over(dedup_window))
        .where(F.col("place") == 1)
        .select("row.*")
    )


def _with_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``document`` and ``fingerprint`` with its component's size and ``first`` member.

    Only distinct fingerprints are searched, so exact duplicates add nothing to the search cost.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    simhash_udf = make_document_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints = documents.select(
        document_key().alias("document"),
        simhash_udf(text_or_empty().cast("binary")).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("document").alias("first"), F.count("*").alias("documents")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")

    duplicates = _aggregate_components(distinct_fingerprints, max_distance).where(
        F.col("component_size") > 1
    )
    return salted_join(fingerprints, duplicates, ["fingerprint"], "documents").select(
        "document",
        "fingerprint",
        F.coalesce("first", "document").alias("first"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def _aggregate_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Compute the ``first`` document and size of each distinct fingerprint's component."""
    nodes = connected_components(find_connecting_edges(fingerprints, max_distance))
    members = fingerprints.join(
        nodes.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = materialize(members, "linked")
    component_stats = members.groupBy("component").agg(
        F.struct(F.min("first").alias("first"), F.sum("documents").alias("size")).alias(
            "whole"
        ),
        F.count("*").alias("members"),
    )
    members_with_stats = salted_join(members, component_stats, ["component"], "members")
    return fingerprints.join(
        members_with_stats.select("fingerprint", "whole"), "fingerprint", "left"
    ).select(
        "fingerprint",
        "documents",
        F.coalesce("whole.first", "first").alias("first"),
        F.coalesce("whole.size", "documents").alias("component_size"),
    )
