"""Test that source mixing meets each source's target exactly, regardless of partitioning."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from backflow.llm import queries
from backflow.llm.mixing import plan_source_mix
from backflow.session import create_literal_df
from tests.llm.support import corpus, make_edge_case_documents, split
from tests.support import (
    assert_same_records,
    records,
    settings,
    read_archive_records,
    values,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle([5, 2, 1])))
    targets = {}
    while True:
        budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def weights(spark, *entries):
    return create_literal_df(spark, entries, "source string, weight double")


def test_each_source_meets_target_with_at_most_one_truncated_document(spark, folder):
    documents = read_archive_records(folder, "documents")
    by_source = defaultdict(list)
    rows = records(queries.source_mix(spark, folder))
    expected = Counter(
        (d["doc_id"], d["source"], len(split(d["text"]))) for d in documents
    )
    assert (
        Counter((row["doc_id"], row["source"], row["size"]) for row in rows) == expected
    )
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = by_source[source]
        assert {row["source_size"] for row in group} == {sizes[source]}
        assert all(row["target"] == pytest.approx(float(target)) for row in group)
        assert abs(sum(row["taken"] for row in group) - target) <= 0.5
        assert all(0 <= row["taken"] <= 2 * row["size"] for row in group)
        assert sum(row["taken"] % max(row["size"], 1) > 0 for row in group) <= 1


def test_mixed_corpus_word_counts_match_allocation(spark):
    rows = make_edge_case_documents()
    mix = queries.build_default_mix(corpus(spark, rows))
    allocated = Counter()
    actual = Counter()
    for row in records(mix.allocation()):
        allocated[row["doc_id"]] += row["taken"]
    for doc_id, text in values(mix.documents(), "doc_id", "text"):
        actual[doc_id] += len(split(text))
        assert split(text) and any(
            n == doc_id and original.startswith(text) for n, original, _ in rows
        )
    assert actual == +allocated


def test_mix_depends_on_seed_but_not_partitioning(spark):
    documents = corpus(spark, [(n, "word " * (1 + n % 9)) for n in range(300)])

    def collect_allocation(df, seed: int) -> list[dict]:
        mix = plan_source_mix(
            df, weights(spark, ("s", 1.0)), total_share=0.4, seed=seed
        )
        return records(mix.allocation().orderBy("doc_id"))

    baseline = collect_allocation(documents, 0)
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_same_records(collect_allocation(documents.repartition(5), 0), baseline)
    assert collect_allocation(documents, 1) != baseline


def test_truncates_long_text_and_drops_sources_with_zero_or_missing_weight(spark):
    rows = [
        (1, "\n" + "w  " * 200_000, "long"),
        (2, "a b", "unlisted"),
        (3, "c d", "zero"),
    ]
    weights_df = weights(
        spark, ("long", 1.0), ("long", 1.0), ("zero", 0.0), ("absent", 9.0)
    )
    mixed_df = plan_source_mix(
        corpus(spark, rows), weights_df, total_share=0.5
    ).documents()
    assert values(mixed_df, "text") == ["\n" + "w  " * 100_001 + "w"]


def test_duplicate_rows_get_equal_allocations(spark):
    documents = corpus(spark, [(1, "a b c d")] * 3)
    mix = plan_source_mix(documents, weights(spark, ("s", 1.0)), total_share=1.5)
    assert values(mix.allocation(), "taken") == [6, 6, 6]
