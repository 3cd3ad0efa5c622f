"""End-to-end pipeline tests, plus operator behavior on empty tables and extra columns."""

from __future__ import annotations

from collections import Counter
from functools import partial
from unittest.mock import patch

import pytest

import corpus_pipeline
from backflow.llm import queries
from backflow.llm.repeated_spans import remove_repeated_spans
from backflow.llm.secret_scan import find_secrets
from backflow.session import run_concurrently, materialize
from tests.llm.support import (
    SCHEMAS,
    find_pairs_within_distance,
    reference_simhash,
    split,
    token_ids,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_records, records, read_archive_records

DOCUMENT_QUERIES = [
    queries.source_mix,
    queries.exact_duplicates,
    queries.repeated_passages,
    queries.quality_scores,
    queries.secret_findings,
    queries.near_duplicates,
    queries.token_counts,
    queries.packed_sequences,
]


@pytest.fixture(scope="module")
def after(spark, typical):
    """Run the pipeline stages in order and return their output records by stage name."""
    docs_df = queries.read_table(spark, typical, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, typical), name)
        results[name] = records(docs_df)
    return results


def test_classifier_drops_low_quality_and_keeps_clean_documents(after, typical):
    retained_ids = {row["doc_id"] for row in after["quality_classifier"]}
    outcomes = Counter(
        (row["quality"], row["doc_id"] in retained_ids)
        for row in read_archive_records(typical, "labels")
    )
    assert outcomes[1, False] <= 0.01 * outcomes[1, True]
    assert outcomes[0, True] <= 0.05 * outcomes[0, False]


def test_dedup_stages_remove_exact_and_near_duplicates(after):
    first_by_text = {}
    for row in sorted(after["quality_classifier"], key=lambda row: row["doc_id"]):
        first_by_text.setdefault(tuple(split(row["text"])), row)
    assert_same_records(after["exact_dedup"], list(first_by_text.values()))
    fingerprints = [
        reference_simhash(row["text"]) for row in after["simhash_near_dedup"]
    ]
    assert len(set(fingerprints)) == len(fingerprints) < len(
        first_by_text
    ) and not find_pairs_within_distance(fingerprints, 4)


def test_mixing_upsamples_by_50_percent_and_all_tokens_are_packed(after):
    deduplicated = after["simhash_near_dedup"]
    mixed = after["source_mixing"]
    word_counts = [
        sum(len(split(row["text"])) for row in rows) for rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=10)
    assert all(
        list(row) == list(deduplicated[0]) and row["n_chars"] == len(row["text"])
        for row in mixed
    )
    total_tokens = sum(len(token_ids(row["text"])) + 1 for row in mixed)
    assert sum(row["length"] for row in after["packing"]) == total_tokens


def test_cli_writes_sequences_partitioned_by_length_bucket(
    spark, after, typical, tmp_path
):
    with patch.object(corpus_pipeline, "build_session", return_value=spark):
        corpus_pipeline.main([typical, f"{tmp_path}/sequences"])
    assert_same_records(
        records(spark.read.parquet(f"{tmp_path}/sequences")), after["packing"]
    )
    assert len(list(tmp_path.glob("sequences/bucket=*"))) == 13


def test_empty_tables_give_empty_results(spark, tmp_path):
    folder = write_tables(tmp_path, **{name: [] for name in SCHEMAS})
    all_queries = [
        *DOCUMENT_QUERIES,
        queries.nearest_vectors,
        queries.url_verdicts,
        corpus_pipeline.run,
    ]

    def run_query(query) -> list:
        return query(spark, folder).collect()

    assert run_concurrently(
        spark, [partial(run_query, query) for query in all_queries]
    ) == [[]] * len(all_queries)


def test_extra_columns_pass_through_unchanged(spark, odd):
    docs_df = with_conflicting_columns(queries.read_table(spark, odd, "documents"))
    extra_values = docs_df.first()[5:]
    stages = [
        partial(stage, spark, sf_dir=odd) for _, stage in corpus_pipeline.STAGES[:-1]
    ]

    def assert_columns_preserved(operator) -> None:
        result_df = operator(docs_df)
        rows = result_df.collect()
        assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
        assert rows and all(
            row[5 : len(docs_df.columns)] == extra_values for row in rows
        )

    operators = [*stages, remove_repeated_spans, find_secrets]
    run_concurrently(
        spark, [partial(assert_columns_preserved, operator) for operator in operators]
    )


def test_extra_columns_do_not_affect_query_results(spark, odd, tmp_path):
    for name in ("documents", "labels"):
        df = with_conflicting_columns(queries.read_table(spark, odd, name))
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    def assert_result_unchanged(query) -> None:
        assert_same_records(
            records(query(spark, str(tmp_path))), records(query(spark, odd))
        )

    run_concurrently(
        spark, [partial(assert_result_unchanged, query) for query in DOCUMENT_QUERIES]
    )
