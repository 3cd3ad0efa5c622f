"""Tests for task skew when one text, id, passage, source or host covers a third of the rows."""

from __future__ import annotations

from functools import partial
from random import Random
from unittest.mock import patch

import pytest

import corpus_pipeline
from backflow.llm import queries
from backflow.operators import combine
from tests.llm.support import to_document_rows, generate_text, write_tables
from tests.workload import simulate_large_cluster, measure_workloads

NUM_ROWS = 9_000


def run_stage_on_documents(stage, spark, folder: str):
    return stage(spark, queries.read_table(spark, folder, "documents"), folder)


SKEW_PRONE_QUERIES = {
    "source_mix": queries.source_mix,
    "exact_duplicates": queries.exact_duplicates,
    "url_verdicts": queries.url_verdicts,
    "repeated_passages": queries.repeated_passages,
    "drop_exact_copies": partial(
        run_stage_on_documents, corpus_pipeline.remove_exact_duplicates
    ),
    "drop_near_copies": partial(
        run_stage_on_documents, corpus_pipeline.remove_near_duplicates
    ),
    "mixed_documents": partial(
        run_stage_on_documents, corpus_pipeline.resample_sources
    ),
}


@pytest.fixture(scope="module", params=["own ids", "one id"])
def workloads(spark, tmp_path_factory, request):
    """Measure each query's reads with AQE skew joins disabled, so salting must handle the skew."""
    rng = Random(16)
    texts = [generate_text(rng, 3) for _ in range(200)]
    ids = [n if request.param == "own ids" else n % 3 and n for n in range(NUM_ROWS)]
    documents = [(n, texts[n % 3 and n % 200], f"s{n % 3 and n % 50}") for n in ids]
    pages = [(n, f"http://h{n % 3 and n}.example.com/en/") for n in ids]
    tables = {"documents": to_document_rows(documents), "pages": pages}
    folder = write_tables(tmp_path_factory.mktemp("hot"), **tables)
    session = simulate_large_cluster(spark)
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def run_query(query) -> None:
        query(session, folder).write.format("noop").mode("append").save()

    with patch.object(combine, "ROWS_PER_PART", 50):
        all_queries = SKEW_PRONE_QUERIES | {
            "packed_sequences": queries.packed_sequences
        }
        return measure_workloads(
            session,
            {name: partial(run_query, query) for name, query in all_queries.items()},
        )


@pytest.mark.parametrize("name", SKEW_PRONE_QUERIES)
def test_hot_key_is_split_across_tasks(workloads, name):
    assert 0 < workloads[name].largest_task < NUM_ROWS / 3 / 2


def test_sequence_buckets_are_balanced_across_tasks(workloads):
    workload = workloads["packed_sequences"]
    assert 0 < workload.largest_task < 1.2 * workload.shuffled / 24
