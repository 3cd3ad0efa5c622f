"""Tests that top-k search exactly matches brute-force search."""

from __future__ import annotations

from random import Random

from backflow.llm import queries
from backflow.llm.search import quantize, search_top_k
from backflow.session import create_literal_df
from tests.llm.support import run_duckdb_query
from tests.support import assert_same_records, records, values


def create_sparse_vector_df(spark, vectors: dict[int, dict[int, int]]):
    rows = [(n, list(vector), list(vector.values())) for n, vector in vectors.items()]
    return create_literal_df(
        spark, rows, "id long, terms array<long>, weights array<long>"
    )


def test_nearest_neighbors_match_duckdb(spark, folder):
    actual = records(queries.nearest_vectors(spark, folder))
    assert_same_records(actual, run_duckdb_query(folder, "nearest_vectors"))


def test_sparse_search_across_shards_and_blocks_matches_brute_force(spark):
    rng, terms = Random(3), [2**40, -1, *range(60)]
    vectors = {
        n: {term: rng.randint(-3, 3) for term in rng.sample(terms, rng.randint(0, 6))}
        for n in range(200)
    }
    expected = []
    for query_id in range(40):
        scores = [
            (
                -sum(
                    weight * vector.get(term, 0)
                    for term, weight in vectors[query_id].items()
                ),
                n,
            )
            for n, vector in vectors.items()
            if n != query_id
        ]
        expected += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:7], 1)
        ]
    vectors_df = create_sparse_vector_df(spark, vectors)
    result_df = search_top_k(
        vectors_df.where("id < 40"),
        vectors_df,
        7,
        shard_postings=150,
        block_postings=50,
    )
    assert values(result_df, "query_id", "rank", "id", "score") == expected


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = create_sparse_vector_df(spark, {1: {0: 2}, 2: {0: -3}, 3: {}})
    result_df = search_top_k(vectors_df.where("id = 1"), vectors_df, 5)
    assert values(result_df, "rank", "id", "score") == [(1, 3, 0), (2, 2, -6)]


def test_large_scores_are_exact_or_saturate_on_overflow(spark):
    vectors = [
        (0, [2.0**40, 1.0]),
        (1, [2.0**20, 1.0]),
        (2, [1e300, 0.0]),
        (3, [-1e300, 0.0]),
    ]
    vectors_df = quantize(
        create_literal_df(spark, vectors, "n long, v array<double>"), "n", "v", 1
    )
    result_df = search_top_k(vectors_df.where("id = 0"), vectors_df, 3)
    assert values(result_df, "rank", "score") == [
        (1, 2**63 - 1),
        (2, 2**60 + 1),
        (3, 1 - 2**63),
    ]
