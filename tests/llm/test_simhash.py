"""Tests that SimHash connected components match a brute-force pairwise comparison."""

from __future__ import annotations

from random import Random

import pytest

from backflow.llm import hamming, queries
from backflow.llm.hamming import find_connecting_edges
from backflow.llm.simhash import drop_near_copies
from backflow.session import create_literal_df
from tests.llm.support import find_pairs_within_distance, components, reference_simhash
from tests.support import assert_same_records, records, read_archive_records, values


def reference_components(documents: list[dict]) -> list[list[tuple]]:
    """Return each connected component's (doc_id, fingerprint) pairs, smallest id first."""
    fingerprints = [
        (document["doc_id"], reference_simhash(document["text"]))
        for document in documents
    ]
    fingerprints.sort(key=lambda entry: (entry[0] is None, entry[0]))
    distinct = {value for _, value in fingerprints}
    groups = components(distinct, find_pairs_within_distance(distinct, 4))
    return [[entry for entry in fingerprints if entry[1] in group] for group in groups]


def flip_bits(value: int, bits) -> int:
    return (value ^ sum(1 << bit for bit in bits)) % 2**64 - 2**63


def test_fingerprints_and_components_match_brute_force(spark, folder):
    expected = [
        {"doc_id": doc_id, "fingerprint": f"{value:016x}"}
        | {"component_id": group[0][0], "component_size": len(group)}
        for group in reference_components(read_archive_records(folder, "documents"))
        for doc_id, value in group
    ]
    assert_same_records(records(queries.near_duplicates(spark, folder)), expected)


def test_near_dedup_keeps_one_row_per_component(spark, odd):
    documents = read_archive_records(odd, "documents")
    deduplicated = records(
        drop_near_copies(queries.read_table(spark, odd, "documents"))
    )
    assert all(row in documents for row in deduplicated)
    expected = [{"doc_id": group[0][0]} for group in reference_components(documents)]
    assert_same_records([{"doc_id": row["doc_id"]} for row in deduplicated], expected)


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 1024), (4, 8), (1, 8), (5, 16)]
)
def test_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, block_size
):
    monkeypatch.setattr(hamming, "_COMPARISONS_AT_ONCE", 50)
    monkeypatch.setattr(hamming, "_MAX_HELD_LINKS", 50)
    rng, fingerprints = Random(13), set()
    for _ in range(300):
        center = rng.getrandbits(64)
        differing_bits = rng.sample(range(64), rng.choice([distance, distance + 1]))
        fingerprints |= {flip_bits(center, []), flip_bits(center, differing_bits)}
    dense_center = rng.getrandbits(64)
    shared_segment = rng.getrandbits(32)
    fingerprints |= {
        flip_bits(dense_center, rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(300)
    }
    for _ in range(100):
        center = rng.getrandbits(32) << 32 | shared_segment
        fingerprints |= {
            flip_bits(center, []),
            flip_bits(center, rng.sample(range(32, 64), distance)),
        }

    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = values(
        find_connecting_edges(fingerprints_df, distance, block_size=block_size),
        "a",
        "b",
    )
    assert components(fingerprints, edges) == components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    fingerprints = {flip_bits(0, {a, b}) for a in range(64) for b in range(64)}
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = values(find_connecting_edges(fingerprints_df, 4), "a", "b")
    assert len(components(fingerprints, edges)) == 1
    assert len(edges) < 10 * len(fingerprints)
