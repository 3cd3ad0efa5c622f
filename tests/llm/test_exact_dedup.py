"""Test that exact deduplication groups texts by their bytes, even when hashes collide."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from backflow.llm import queries
from backflow.llm.exact_dedup import drop_exact_copies, mark_exact_duplicates, md5_bytes
from backflow.operators import combine
from tests.llm.support import corpus, run_duckdb_query
from tests.support import (
    assert_same_records,
    get_physical_plan,
    records,
    settings,
    values,
)


def colliding_hash(content):
    return (F.length(content) % 2).cast("string").cast("binary")


def test_duplicate_groups_match_duckdb(spark, folder):
    actual = records(queries.exact_duplicates(spark, folder))
    assert_same_records(actual, run_duckdb_query(folder, "exact_duplicates"))


def test_hash_collisions_do_not_merge_distinct_texts(spark, odd):
    marked_df = mark_exact_duplicates(
        queries.read_table(spark, odd, "documents"), colliding_hash
    )
    assert_same_records(records(marked_df), run_duckdb_query(odd, "exact_duplicates"))


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding_hash])
def test_dedup_returns_rows_marked_as_kept(spark, odd, content_hash):
    deduped_df = drop_exact_copies(
        queries.read_table(spark, odd, "documents"), content_hash
    )
    expected = [
        {"doc_id": r["doc_id"]}
        for r in run_duckdb_query(odd, "exact_duplicates")
        if r["kept"]
    ]
    assert_same_records(records(deduped_df.select("doc_id")), expected)


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = ["a\t\n b", "a b", " a b", "A b", "a b", None, "", " "]
    deduped_df = drop_exact_copies(corpus(spark, list(enumerate(texts))))
    assert values(deduped_df, "doc_id", "text") == [
        (n, texts[n]) for n in (0, 2, 3, 4, 5, 7)
    ]


@pytest.mark.parametrize("rows_per_part", [5, 5000], ids=["salted", "unsalted"])
def test_plan_scans_documents_once_without_python_udfs(
    spark, odd, monkeypatch, rows_per_part
):
    monkeypatch.setattr(combine, "ROWS_PER_PART", rows_per_part)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_exact_copies(queries.read_table(spark, odd, "documents"))
        deduped_df.collect()
    plan = get_physical_plan(deduped_df).partition("Initial Plan")[0]
    assert plan.count("documents.parquet") == 1
    assert not re.search("Python|Arrow|Pandas", plan)
