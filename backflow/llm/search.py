"""Exact top-k inner product search with term-at-a-time scoring.

Vectors are sparse rows with an ``id``, distinct integer ``terms`` and their integer ``weights``.
Candidates are partitioned into shards and queries into blocks. Each task handles one shard and one
block: it builds an inverted index of the shard, accumulates each term's weighted postings into
dense score arrays and selects the top k. A final step merges results across shards. Neither side is
broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backflow.llm.documents import materialize_with_row_ids

# Number of scores accumulated per batch, small enough to fit in the CPU cache.
SCORE_BATCH_SIZE = 1 << 18
# Posting lists covering at least this fraction of a shard are faster to add as dense arrays.
DENSITY_THRESHOLD = 0.25

_INT64_INFO = np.iinfo(np.int64)
_HIT_COLUMNS = ("query_row", "query_id", "id", "score")


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to sparse rows with indices as terms and weights ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, or if any component is null or non-finite. Weights
    are clamped to the 64-bit integer range.
    """
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    entries = F.transform(
        vector,
        lambda x, index: F.struct(
            index.alias("term"), F.floor(x * scale).alias("weight")
        ),
    )
    return (
        vectors.select(
            F.col(id_column).alias("id"),
            F.col(vector_column).cast("array<double>").alias("vector"),
        )
        .where(F.isnotnull("id") & is_finite)
        .select(
            "id", F.filter(entries, lambda entry: entry["weight"] != 0).alias("entries")
        )
        .select("id", "entries.term", "entries.weight")
        .toDF("id", "terms", "weights")
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_postings: int = 1 << 19,
    block_postings: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top candidates per query row as ``query_id``, ``rank``, ``id``, ``score``.

    Every candidate whose id differs from the query's is eligible, including those that share no
    terms with it and score zero. Ties are broken by ascending id. Duplicate rows count separately,
    and rows containing nulls are dropped. Scores are exact, but clamped to the 64-bit range. Each
    task holds about ``shard_postings`` candidate weights and ``block_postings`` query weights.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, num_blocks = _assign_partitions(queries, "block", block_postings)
    candidates, num_shards = _assign_partitions(candidates, "shard", shard_postings)

    def replicate_and_group(df: DataFrame, partition_column: str, num_partitions: int):
        partition_ids = F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
        return df.withColumn(partition_column, partition_ids).groupBy("shard", "block")

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = np.array(list(_search_shard(block, shard.sort_by("id"), k)), np.int64)
        return pa.table(list(hits.reshape(-1, len(_HIT_COLUMNS)).T), names=_HIT_COLUMNS)

    rank_window = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return (
        replicate_and_group(queries, "shard", num_shards)
        .cogroup(replicate_and_group(candidates, "block", num_blocks))
        .applyInArrow(
            search_cogroup, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
        )
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .where(F.col("rank") <= k)
    )


def _assign_partitions(
    vectors: DataFrame, partition_column: str, target_postings: int
) -> tuple[DataFrame, int]:
    """Hash rows into partitions of about ``target_postings`` postings each.

    Return the DataFrame with ``partition_column`` added, and the number of partitions.
    """
    df = materialize_with_row_ids(
        vectors.select("id", "terms", "weights").dropna(), f"{partition_column}s"
    )
    num_postings = df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
    num_partitions = num_postings // target_postings + 1
    return (
        df.withColumn(partition_column, F.pmod(F.hash("row"), F.lit(num_partitions))),
        num_partitions,
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int
) -> Iterator[tuple[int, ...]]:
    """Yield the top ``k`` hits for each query in ``block``. ``shard`` must be sorted by id."""
    if not len(block) or not len(shard):
        return
    ids = shard["id"].to_numpy()
    score_dtype = _choose_score_dtype(block, shard)
    inverted_index = {}
    for term, row_indices, weights in _build_posting_lists(shard, score_dtype):
        if len(row_indices) >= DENSITY_THRESHOLD * len(ids):
            dense_weights = np.zeros(len(ids), score_dtype)
            dense_weights[row_indices] = weights
            row_indices, weights = None, dense_weights
        inverted_index[term] = row_indices, weights

    batch_size = max(1, SCORE_BATCH_SIZE // len(ids))
    for offset in range(0, len(block), batch_size):
        queries = block.slice(offset, batch_size)
        scores = np.zeros((len(queries), len(ids)), score_dtype)
        for term, query_indices, query_weights in _build_posting_lists(
            queries, score_dtype
        ):
            if term in inverted_index:
                row_indices, weights = inverted_index[term]
                cells = (
                    query_indices
                    if row_indices is None
                    else np.ix_(query_indices, row_indices)
                )
                scores[cells] += np.outer(query_weights, weights)
        if score_dtype is object:
            scores = scores.clip(-_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)
        for query_row, query_id, query_scores in zip(
            queries["row"].to_numpy(), queries["id"].to_numpy(), scores
        ):
            is_eligible = ids != query_id
            for hit in _select_top_k(ids[is_eligible], query_scores[is_eligible], k):
                yield query_row, query_id, *hit


def _build_posting_lists(vectors: pa.Table, score_dtype: type) -> Iterator[tuple]:
    """Build a ``(term, row indices, weights)`` posting list for each term in the sparse rows."""
    term_lists = vectors["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    sort_order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[sort_order], return_index=True)
    row_indices = term_lists.value_parent_indices().to_numpy()[sort_order]
    weights = _flatten_weights(vectors)[sort_order].astype(score_dtype)
    return zip(
        unique_terms.tolist(),
        np.split(row_indices, starts[1:]),
        np.split(weights, starts[1:]),
    )


def _flatten_weights(vectors: pa.Table) -> np.ndarray:
    return vectors["weights"].combine_chunks().flatten().to_numpy()


def _choose_score_dtype(block: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest of int32, int64 and object in which scores cannot overflow."""
    bound = int(
        block["terms"].combine_chunks().value_lengths().to_numpy().max(initial=1)
    )
    for weights in map(_flatten_weights, (block, shard)):
        bound *= max(int(weights.max(initial=1)), -int(weights.min(initial=0)))
    return next(
        (dtype for dtype in (np.int32, np.int64) if bound <= np.iinfo(dtype).max),
        object,
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> Iterator[tuple[int, int]]:
    """Return the top ``k`` (id, score) pairs using a partial sort. Ties keep their input order."""
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return zip(ids[top_indices], scores[top_indices])
