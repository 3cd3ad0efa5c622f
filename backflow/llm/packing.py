"""Build training sequences using power-of-two decomposition.

Each document is split into chunks according to the binary representation of its length, and chunks
of equal length form a bucket. Each chunk is its own sequence, so sequences never cross document
boundaries or need padding. See Pouransari et al., "Dataset Decomposition" (2024).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backflow.llm.documents import valid_utf8_text
from backflow.llm.tokenization import DistributedTokenizer
from backflow.operators.combine import SALT_BUCKETS_COLUMN, mark_skewed_keys

TOKEN_DTYPE = np.dtype("<u4")

# A sequence id encodes its bucket, a hashed slot in that bucket, and its position in the slot.
_SLOTS, _PLACES = 1 << 24, 1 << 32
_CHUNK_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, token_ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_token: int,
    max_length: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``bucket``, ``length`` and ``token_ids``.

    Each document is tokenized and ``end_token`` is appended, giving ``doc_tokens`` tokens in total,
    so an empty document yields only that token. The tokens are split into as many ``max_length``
    chunks as fit, followed by decreasing powers of two. ``doc_id`` and ``start`` identify each
    chunk's source document and offset. Duplicate rows are packed separately.

    ``token_ids`` holds :data:`TOKEN_DTYPE` values as bytes, and ``bucket`` is ``log2(length)``.
    Sequence ids are unique but not consecutive, and are independent of partitioning unless
    thousands of rows share a ``doc_id``. Sorting by sequence id orders rows by bucket, and
    pseudorandomly within each. Write with ``partitionBy("bucket")`` for one directory per length.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two.")
    tokenizer = DistributedTokenizer.load(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_ids in tokenizer.encode(batch["text"]):
                yield _split_into_chunks(
                    doc_ids[: len(token_ids)], token_ids, end_token, max_length
                )
                doc_ids = doc_ids[len(token_ids) :]

    texts = documents.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    return _assign_sequence_ids(
        texts.mapInArrow(tokenize_and_split, _CHUNK_SCHEMA),
        texts.groupBy("doc_id").count(),
        seed,
    )


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_token: int, max_length: int
) -> pa.RecordBatch:
    """Split a batch of documents into chunks. Chunks are contiguous, so they share one buffer."""
    doc_ends = token_ids.offsets.to_numpy()[1:]
    tokens = np.insert(token_ids.values.to_numpy(), doc_ends, end_token).astype(
        TOKEN_DTYPE, copy=False
    )
    doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64) + 1

    powers_of_two = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_lengths[:, None] // powers_of_two
    chunk_counts[:, 1:] %= 2
    chunk_lengths = np.repeat(
        np.tile(powers_of_two, len(doc_lengths)), chunk_counts.ravel()
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
    offsets = np.append(0, np.cumsum(chunk_lengths))
    chunk_starts = offsets[:-1] - (np.cumsum(doc_lengths) - doc_lengths)[doc_indices]

    byte_offsets = (
        pa.array(offsets * TOKEN_DTYPE.itemsize).cast(pa.int32()).buffers()[1]
    )
    buffers = [None, byte_offsets, pa.py_buffer(tokens)]
    payload = pa.Array.from_buffers(pa.binary(), len(chunk_lengths), buffers)
    return pa.record_batch(
        [
            doc_ids.take(doc_indices),
            doc_lengths[doc_indices],
            chunk_starts,
            chunk_lengths,
            payload,
        ],
        names=["doc_id", "doc_tokens", "start", "length", "token_ids"],
    )


def _assign_sequence_ids(
    chunks: DataFrame, doc_id_counts: DataFrame, seed: int
) -> DataFrame:
    """Assign sequence ids by bucket, distributing each bucket's slots across all tasks.

    Identical chunks hash to the same slot. Each is then offset by a hash of its position in that
    slot, so the epochs of a repeated document are not adjacent. Chunks with a skewed ``doc_id``
    could overload one task, so their slot is salted with the input partition id.
    """

    def hash_to_slot(*columns: Column | str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(_SLOTS))

    slot_window = Window.partitionBy("slot", "length").orderBy(*chunks.columns)
    bucket = F.bit_count(F.col("length") - 1)
    slot = (F.col("slot") + hash_to_slot("place")) % _SLOTS
    sequence_id = (bucket.cast("long") * _SLOTS + slot) * _PLACES + F.col("place")
    salt = F.when(F.isnotnull(SALT_BUCKETS_COLUMN), F.spark_partition_id())
    return (
        mark_skewed_keys(chunks, doc_id_counts, ["doc_id"], "count")
        .select(
            *chunks.columns,
            hash_to_slot("doc_id", "start", "token_ids", salt).alias("slot"),
        )
        .withColumn("place", F.row_number().over(slot_window) - 1)
        .select(
            sequence_id.alias("sequence_id"), bucket.alias("bucket"), *chunks.columns
        )
    )
