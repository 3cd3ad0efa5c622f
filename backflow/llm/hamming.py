"""Hamming distance search over 64-bit fingerprints using deletion-variant signatures.

Fingerprints are split into ``max_distance // 2 + 1`` segments, so any matching pair has a segment
that differs by at most one bit. Fingerprints with the same segment value form a *bucket* (the
``cell`` column). Each bucket is indexed once per segment bit, with that bit as a wildcard. An
equi-join on these variants pairs buckets that are one bit apart, and their members are verified.

Large buckets are split into blocks and each block pair is verified independently, so no task has to
hold an entire bucket in memory. Tasks emit only the edges needed to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.operators.combine import lookup_join, salted_join
from backflow.session import materialize

FINGERPRINT_BITS = 64
_COMPARISONS_AT_ONCE = 1 << 20
_MAX_HELD_LINKS = 1 << 19


def find_connecting_edges(
    fingerprints: DataFrame, max_distance: int, *, block_size: int = 8192
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The graph has the same connected components as the graph of all pairs within Hamming distance
    ``max_distance``, but far fewer edges.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    num_segments = max_distance // 2 + 1
    segments = [
        range(*bounds)
        for bounds in pairwise(
            FINGERPRINT_BITS * n // num_segments for n in range(num_segments + 1)
        )
    ]
    bucket_keys = F.array(
        *(
            _bucket_key(F.col("fingerprint"), F.lit(_build_bitmask(bits)))
            for bits in segments
        )
    )
    members = fingerprints.select("fingerprint", F.explode(bucket_keys).alias("cell"))
    buckets = members.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.bit_and("fingerprint").alias("in_all"),
        F.bit_or("fingerprint").alias("in_any"),
    )
    buckets = materialize(buckets, "cells")
    pairs = materialize(
        _find_bucket_pairs(buckets, max_distance, block_size), "cell-pairs"
    )

    candidate_buckets = pairs.select(F.inline(F.array("left", "right"))).distinct()
    blocks = (
        salted_join(members, candidate_buckets, ["cell"], "size", "inner")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_verify_block_pairs(batch, max_distance)), names=["a", "b"]
            )

    return _build_block_pairs(pairs, materialize(blocks, "blocks")).mapInArrow(
        verify, "a long, b long"
    )


def _build_bitmask(bits: range) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64))


def _bucket_key(fingerprint: Column, mask: Column) -> Column:
    return F.struct(
        mask.cast("long").alias("mask"), fingerprint.bitwiseAND(mask).alias("value")
    )


def _find_bucket_pairs(
    buckets: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return candidate bucket pairs: self-pairs and buckets that share a deletion variant.

    A pair is pruned if more than ``max_distance`` bits are set in every member of one bucket and
    in no member of the other. The larger bucket of each pair is ``right``.
    """
    buckets = buckets.select("cell.mask", "size", "in_all", "in_any")
    mask, one = F.col("mask"), F.lit(1).cast("long")
    bit_masks = F.array(*(F.shiftleft(one, bit) for bit in range(FINGERPRINT_BITS)))
    variants = buckets.withColumn("wildcard", F.explode(bit_masks))
    variants = variants.where(mask.bitwiseAND(F.col("wildcard")) != 0)
    # At most two buckets share a variant: one with a 0 at the wildcard bit and one with a 1.
    is_bit_set = F.col("in_all").bitwiseAND(F.col("wildcard")) != 0
    zeros = variants.where(~is_bit_set).alias("zero")
    ones = variants.where(is_bit_set).alias("one")

    def variant_key(side: str) -> Column:
        value = F.col(f"{side}.in_all").bitwiseAND(F.col(f"{side}.mask"))
        return value.bitwiseOR(F.col(f"{side}.wildcard"))

    def count_exclusive_bits(side: str, other: str) -> Column:
        return F.bit_count(
            F.col(f"{side}.in_all").bitwiseAND(F.bitwise_not(f"{other}.in_any"))
        )

    def summarize_bucket(side: str) -> Column:
        size = F.col(f"{side}.size")
        bucket = _bucket_key(F.col(f"{side}.in_all"), F.col(f"{side}.mask"))
        return F.struct(
            size, F.ceil(size / block_size).alias("blocks"), bucket.alias("cell")
        )

    join_condition = [
        variant_key("zero") == variant_key("one"),
        F.expr("zero.wildcard = one.wildcard"),
    ]
    summaries = summarize_bucket("zero"), summarize_bucket("one")
    return (
        zeros.join(ones, join_condition)
        .where(
            count_exclusive_bits("zero", "one") + count_exclusive_bits("one", "zero")
            <= max_distance
        )
        .select(
            F.least(*summaries).alias("left"), F.greatest(*summaries).alias("right")
        )
        .union(
            buckets.where(F.col("size") > 1)
            .alias("own")
            .select(summarize_bucket("own"), summarize_bucket("own"))
        )
    )


def _build_block_pairs(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Expand bucket pairs into block pairs, returning ``left`` and ``right`` fingerprint arrays."""

    def explode_blocks(side: str, start_block: Column) -> list[Column]:
        block = F.explode(F.sequence(start_block, F.col(f"{side}.blocks") - 1))
        return [F.col(f"{side}.cell"), block.alias("block")]

    join_keys = ["cell", "block"]
    zero = F.lit(0).cast("long")
    left_df = lookup_join(
        pairs.select("right", *explode_blocks("left", zero)), blocks, join_keys, "inner"
    )
    start_block = F.when(
        F.col("cell") == F.col("right.cell"), F.col("block")
    ).otherwise(zero)
    right_df = left_df.select(
        F.col("members").alias("left"), *explode_blocks("right", start_block)
    )
    joined_df = lookup_join(right_df, blocks, join_keys, "inner")
    return joined_df.select("left", F.col("members").alias("right"))


def _verify_block_pairs(block_pairs: pa.RecordBatch, max_distance: int) -> np.ndarray:
    """Compare fingerprints in each block pair and return a spanning forest of the matches."""
    edges = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for pair in zip(block_pairs["left"], block_pairs["right"]):
        blocks = (block.values.to_numpy() for block in pair)
        for left, right in _generate_candidates(*blocks, max_distance):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if len(left_idx):
                edges.append(np.stack([left[left_idx], right[right_idx]]))
                num_buffered += len(left_idx)
            if num_buffered > _MAX_HELD_LINKS:
                edges = [_spanning_forest(np.hstack(edges))]
                num_buffered = 0
    return _spanning_forest(np.hstack(edges))


def _generate_candidates(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple]:
    """Yield pairs of small chunks that together cover every matching pair in two blocks.

    By the pigeonhole principle, matching fingerprints agree on one of ``max_distance + 1`` disjoint
    bitmasks. Large blocks are grouped by each mask, unless that would not reduce comparisons.
    """
    groups = [(left, right)]
    if len(left) * len(right) > _COMPARISONS_AT_ONCE:
        subgroups = []
        for offset in range(max_distance + 1):
            mask = _build_bitmask(range(offset, FINGERPRINT_BITS, max_distance + 1))
            left_groups, right_groups = _group_by_mask(left, mask), _group_by_mask(
                right, mask
            )
            subgroups += [
                (left_groups[key], right_groups[key])
                for key in left_groups.keys() & right_groups.keys()
            ]
        groups = min(
            groups, subgroups, key=lambda pairs: sum(len(a) * len(b) for a, b in pairs)
        )
    for left_group, right_group in groups:
        chunk_size = max(1, _COMPARISONS_AT_ONCE // len(right_group))
        for offset in range(0, len(left_group), chunk_size):
            yield left_group[offset : offset + chunk_size], right_group


def _group_by_mask(members: np.ndarray, mask: int) -> dict[int, np.ndarray]:
    members = members[np.argsort(members & mask)]
    values, starts = np.unique(members & mask, return_index=True)
    return dict(zip(values.tolist(), np.split(members, starts[1:])))


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    forest = np.stack([nodes, nodes[roots]])
    return forest[:, forest[0] != forest[1]]
