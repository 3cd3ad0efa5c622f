"""Exact token counts, including for documents too large to tokenize in a single call.

Long texts are split into overlapping chunks, which are distributed across the cluster and encoded
with offsets. Tokens near a chunk edge may be wrong, so adjacent chunks are merged at a *stable
boundary* in their overlap: a position where both start a new word and agree on the words and token
ids on either side, none of which can have been affected by a chunk edge.

The count is exact because a tokenizer splits words from left to right and encodes each
independently. By induction from the start of the text, the left chunk is correct up to the
boundary. Once the right chunk starts a word at the same position as the full text, it produces the
same tokens from there on. If an overlap has no stable boundary, the text is re-chunked with larger
overlaps, eventually falling back to a single chunk.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.llm.documents import (
    valid_utf8_text,
    materialize_with_row_ids,
    make_document_udf,
    text_or_empty,
)
from backflow.llm.tokenization import DistributedTokenizer
from backflow.operators.combine import union_all
from backflow.session import materialize

WINDOW_GROWTH_FACTOR = 8

# Encoding with offsets takes about a second per megabyte, so use smaller tasks than Spark's default.
_BYTES_PER_TASK, _MAX_TASKS = 2 << 20, 100_000

_BOUNDARIES_SCHEMA = "array<struct<signature: string, tokens_before: long>>"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    No special tokens are added, so an empty text has zero tokens. Duplicate rows are counted
    separately. A text of up to ``chunk_chars`` characters is a single chunk and needs no shuffle.
    The counts do not depend on ``chunk_chars`` or ``overlap_chars``.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    tokenizer = DistributedTokenizer.load(documents.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def count_text_tokens(texts: pa.Array) -> pa.Array:
        counts = [ids.value_lengths() for ids in tokenizer.encode(texts)]
        return pa.chunked_array(counts, pa.int32()).combine_chunks().cast(pa.int64())

    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    rows = documents.select("doc_id", n_bytes, valid_utf8_text().alias("text"))
    is_long = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)
    results = [rows.where(~is_long).withColumn("n_tokens", count_text_tokens("text"))]

    pending = materialize_with_row_ids(rows.where(is_long), "long-texts")
    overlap = overlap_chars
    while pending_bytes := pending.agg(F.sum("n_bytes")).first()[0]:
        num_partitions = min(pending_bytes // _BYTES_PER_TASK + 1, _MAX_TASKS)
        chunks = _encode_chunks(
            pending, tokenizer, num_partitions, max(chunk_chars, overlap), overlap
        )
        totals = materialize(
            _merge_chunk_counts(materialize(chunks, "chunks")), "token-counts"
        )
        results.append(pending.join(totals.where("aligned"), "row"))
        unaligned = totals.where(~F.col("aligned"))
        if unaligned.isEmpty():
            break
        pending = materialize(pending.join(unaligned, "row", "left_semi"), "long-texts")
        overlap *= WINDOW_GROWTH_FACTOR
    return union_all(df.select("doc_id", "n_bytes", "n_tokens") for df in results)


def _encode_chunks(
    texts: DataFrame,
    tokenizer: DistributedTokenizer,
    num_partitions: int,
    stride: int,
    overlap: int,
) -> DataFrame:
    """Split texts into overlapping chunks and encode them.

    Returns the ``tokens`` count and the ``head`` and ``tail`` boundaries per ``row`` and ``chunk``.
    """

    def split_into_chunks(text: str) -> list[str]:
        starts = range(0, max(1, len(text) - overlap), stride)
        return [text[start : start + stride + overlap] for start in starts]

    encode_udf = make_document_udf(
        partial(_encode_chunk, tokenizer, stride, overlap),
        f"struct<tokens: long, head: {_BOUNDARIES_SCHEMA}, tail: {_BOUNDARIES_SCHEMA}>",
    )
    chunks = F.posexplode(
        make_document_udf(split_into_chunks, "array<string>")("text")
    ).alias("chunk", "text")
    return (
        texts.select("row", chunks)
        .repartition(num_partitions, "row", "chunk")
        .select("row", "chunk", encode_udf("text").alias("encoded"))
        .select("row", "chunk", "encoded.*")
    )


def _encode_chunk(
    tokenizer: DistributedTokenizer, stride: int, overlap: int, text: str
) -> tuple[int, list, list]:
    """Return a chunk's token count and the stable boundaries in its head and tail overlaps.

    A boundary's signature contains the offsets within the overlap and the token ids of its two
    adjacent words. Neither may be the chunk's first or last word, or close enough to an edge to
    be affected by a truncated special token.
    """
    encoding = tokenizer.with_offsets(text)
    ids = encoding.ids
    offsets = np.array(encoding.offsets, int).reshape(-1, 2)
    word_starts = np.flatnonzero(np.diff(encoding.word_ids)) + 1
    starts = word_starts[:-2]
    splits = word_starts[1:-1]
    ends = word_starts[2:]
    char_offsets = np.stack(
        [offsets[starts, 0], offsets[splits, 0], offsets[ends - 1, 1]], axis=1
    )
    margin = tokenizer.longest_special_token

    def find_boundaries(overlap_start: int) -> list[tuple[str, int]]:
        relative_offsets = char_offsets - overlap_start
        in_bounds = (relative_offsets[:, 0] >= margin) & (
            relative_offsets[:, 2] <= overlap - margin
        )
        return [
            (
                f"{relative_offsets[i].tolist()}{ids[starts[i] : splits[i]]}{ids[splits[i] : ends[i]]}",
                splits[i],
            )
            for i in np.flatnonzero(in_bounds)
        ]

    return len(ids), find_boundaries(0), find_boundaries(stride)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk counts into ``n_tokens`` per ``row``, valid only if all chunks are ``aligned``.

    Each chunk contributes its tokens up to the boundary shared with the next chunk, minus the next
    chunk's tokens before that boundary.
    """
    next_chunks = chunks.select("row", (F.col("chunk") - 1).alias("chunk"), "head")
    boundary = F.get(F.array_intersect("tail.signature", "head.signature"), 0)

    def get_tokens_before(side: str) -> Column:
        position = F.array_position(f"{side}.signature", F.col("boundary")).cast("int")
        return F.get(f"{side}.tokens_before", position - 1)

    net_tokens = F.when(F.isnull("head"), F.col("tokens")).otherwise(
        get_tokens_before("tail") - get_tokens_before("head")
    )
    return (
        chunks.drop("head")
        .join(next_chunks, ["row", "chunk"], "left")
        .withColumn("boundary", boundary)
        .select("row", net_tokens.alias("own"))
        .groupBy("row")
        .agg(
            F.bool_and(F.isnotnull("own")).alias("aligned"),
            F.sum("own").alias("n_tokens"),
        )
    )
