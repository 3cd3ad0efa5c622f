"""Counts and packed sequences agree with encoding each text in one piece."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backflow.llm import queries, token_counts, tokenization
from backflow.llm.packing import TOKEN_DTYPE, pack_documents
from backflow.llm.tokenization import DistributedTokenizer, resolve_tokenizer_path
from tests.llm.support import corpus, make_edge_case_documents, generate_text, token_ids
from tests.support import assert_same_records, records, read_archive_records, values

VOCABULARIES = [queries.VOCABULARY, "byte_bpe_50k.json"]
FRAGMENTS = [
    *(
        "the",
        "Unbelievable",
        "it",
        "'s",
        "'",
        "ll",
        "12",
        "!!",
        ".",
        "<|endoftext|>",
        "<|",
        "İ",
    ),
    *("ΑΣ", "e", "́", "̣", "😀", "語", "ᄒ", "ᅡ", " ", "\x1c", "\n", "\t", *" " * 8),
]


@pytest.fixture(scope="module", params=VOCABULARIES)
def encoder(spark, request):
    return request.param, DistributedTokenizer.load(
        spark, resolve_tokenizer_path(request.param)
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_encoding_in_portions_and_by_known_words_changes_no_id(encoder, texts):
    vocabulary, encoder = encoder
    assert encoder.words_are_independent == (vocabulary == queries.VOCABULARY)
    with patch.multiple(tokenization, _BYTES_AT_ONCE=40, _MAX_KNOWN_WORDS=25):
        portions = list(encoder.encode(pa.array(texts, pa.string())))
    found = [ids for portion in portions for ids in portion.to_pylist()]
    assert found == [token_ids(text, vocabulary) for text in texts]


def test_counts_equal_those_of_whole_texts(spark, folder):
    expected = []
    for document in read_archive_records(folder, "documents"):
        size = len((document["text"] or "").encode())
        count = len(token_ids(document["text"]))
        sizes = {"n_bytes": size, "n_tokens": count, "over_limit": count > 2048}
        expected.append({"doc_id": document["doc_id"], **sizes})
    assert_same_records(records(queries.token_counts(spark, folder)), expected)


def count_tokens_in_chunks(
    spark, texts: list[str], vocabulary: str
) -> tuple[list[int], list[int]]:
    """The counts from small chunks, and the overlaps that it took."""
    with patch.object(
        token_counts, "_encode_chunks", wraps=token_counts._encode_chunks
    ) as passes:
        documents = corpus(spark, list(enumerate(texts)))
        path = resolve_tokenizer_path(vocabulary)
        counts = token_counts.count_tokens(
            documents, path, chunk_chars=97, overlap_chars=64
        )
    overlaps = [call.args[-1] for call in passes.call_args_list]
    return [count for _, count in values(counts, "doc_id", "n_tokens")], overlaps


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_cuts_through_anything_are_healed_by_wider_overlaps(spark, vocabulary):
    draw = Random(14)
    texts = [
        "".join(draw.choices(FRAGMENTS, k=draw.randint(40, 400))) for _ in range(400)
    ]
    stretches = [
        "a" * 700,
        " " * 700,
        "!" * 300,
        "<|endoftext|>" * 60,
        "e" + "̣" * 200,
        "7" * 500,
    ]
    texts += [
        *stretches,
        *(
            f"{generate_text(draw, 9)}{part}{generate_text(draw, 9)}"
            for part in stretches
        ),
    ]
    counts, overlaps = count_tokens_in_chunks(spark, texts, vocabulary)
    assert counts == [len(token_ids(text, vocabulary)) for text in texts]
    assert overlaps == [64, 512, 4096]


def test_prose_is_spliced_at_the_first_attempt(spark):
    text = generate_text(Random(15), 300)
    assert count_tokens_in_chunks(spark, [text], queries.VOCABULARY) == (
        [len(token_ids(text))],
        [64],
    )


def test_pieces_are_the_binary_digits_of_each_document(spark, folder):
    expected = Counter()
    for document in read_archive_records(folder, "documents"):
        ids = np.array([*token_ids(document["text"]), 2], "<u4")
        start = 0
        while start < len(ids):
            length = min(4096, 1 << (len(ids) - start).bit_length() - 1)
            checksum = zlib.crc32(ids[start : start + length].tobytes())
            expected[document["doc_id"], start, length, checksum, len(ids), 0] += 1
            start += length
    rows = records(queries.packed_sequences(spark, folder))
    columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "offset")
    assert Counter(tuple(row[name] for name in columns) for row in rows) == expected
    assert len({row["sequence_id"] for row in rows}) == len(rows)
    lengths = [
        row["length"] for row in sorted(rows, key=lambda row: row["sequence_id"])
    ]
    assert lengths == sorted(lengths) and all(
        2 ** row["bucket"] == row["length"] for row in rows
    )


def test_sequences_give_back_the_ids_whatever_the_partitioning(spark):
    rows = [row for row in make_edge_case_documents() if row[0] in range(100, 224)]
    path = resolve_tokenizer_path(VOCABULARIES[1])
    documents = corpus(spark, rows)
    first, second = (
        records(
            pack_documents(part, path, end_token=70_000, max_length=32).orderBy("start")
        )
        for part in (documents, documents.repartition(3))
    )
    assert_same_records(first, second)
    for doc_id, text, _ in rows:
        joined = b"".join(row["token_ids"] for row in first if row["doc_id"] == doc_id)
        expected = [*token_ids(text, VOCABULARIES[1]), 70_000]
        assert np.frombuffer(joined, TOKEN_DTYPE).tolist() == expected


def test_the_epochs_of_a_document_are_shuffled_apart(spark):
    sequences = queries.build_default_sequences(
        corpus(spark, [(n % 200, "a b c") for n in range(400)])
    )
    in_order = [doc_id for _, doc_id in values(sequences, "sequence_id", "doc_id")]
    assert sum(a == b for a, b in pairwise(in_order)) < 10


def test_the_longest_sequence_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(corpus(spark, []), "unused", end_token=0, max_length=3000)
