"""Tests for the quality classifier's held-out accuracy and absence of data leakage."""

from __future__ import annotations

import zlib
from itertools import combinations, product
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from backflow.llm import quality, queries
from backflow.llm.factorization import FactorizationMachine, fit
from backflow.session import create_literal_df
from tests.llm.support import SCHEMAS, corpus, generate_text, write_tables
from tests.support import records, read_archive_records, values


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.3, (20, 5))
    features = np.arange(3, 15)
    x = rng.random(12)
    weights = parameters[features]
    interactions = sum(
        weights[i, 1:] @ weights[j, 1:] * x[i] * x[j]
        for i, j in combinations(range(12), 2)
    )
    expected = 1 / (1 + np.exp(-(0.2 + weights[:, 0] @ x + interactions)))
    assert FactorizationMachine(0.2, parameters).probability(
        features, x
    ) == pytest.approx(expected)


def test_factorization_machine_learns_xor():
    cases = list(product((0, 1), repeat=2))
    rows = [(np.array([a, 2 + b]), np.ones(2, np.float32)) for a, b in cases]
    model = fit(rows, np.array([a ^ b for a, b in cases]), np.zeros(4), steps=4000)
    assert [round(model.probability(*row), 1) for row in rows] == [0, 1, 1, 0]


def test_held_out_recall_meets_per_class_minimum(spark, typical):
    labels = {
        row["doc_id"]: row["quality"] for row in read_archive_records(typical, "labels")
    }
    rows = records(queries.quality_scores(spark, typical))
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        predictions = [
            r["predicted"]
            for r in rows
            if r["held_out"] and labels.get(r["doc_id"]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_scores_ignore_held_out_labels_language_and_source(spark, odd, tmp_path):
    documents = read_archive_records(odd, "documents")
    rows = records(queries.quality_scores(spark, odd))
    assert len(rows) == len(documents)
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["held_out"] is is_held_out(row["doc_id"])
    modified_dir = write_tables(
        tmp_path,
        documents=[
            (d["doc_id"], d["text"], "xx", "other", d["n_chars"])
            for d in documents[::-1]
        ],
        labels=[
            (row["doc_id"], 0 if is_held_out(row["doc_id"]) else row["quality"])
            for row in read_archive_records(odd, "labels")
        ],
    )
    scores = values(queries.quality_scores(spark, modified_dir), "score")
    assert scores == sorted(row["score"] for row in rows)


def test_classifier_uses_metadata_features_and_drops_rejected_rows(spark):
    docs_df = corpus(
        spark, [(n, "the same text", "good" if n % 2 else None) for n in range(40)]
    )
    labels_df = create_literal_df(
        spark, [(n, n % 2) for n in range(20)], SCHEMAS["labels"]
    )
    classifier = quality.train_quality_classifier(docs_df, labels_df, [F.col("source")])
    assert values(classifier.keep_good(docs_df, 0.5), "doc_id") == list(range(1, 40, 2))


@pytest.mark.parametrize(("max_examples", "max_values"), [(7, 10**6), (100, 500)])
def test_training_sample_respects_example_and_value_limits(
    spark, max_examples, max_values
):
    rng = Random(9)
    docs_df = corpus(spark, [(n % 30, generate_text(rng, 2)) for n in range(60)])
    labels_df = create_literal_df(
        spark, [(n, n % 2) for n in range(300)], SCHEMAS["labels"]
    )
    with patch.object(quality, "fit") as mock_fit:
        quality.train_quality_classifier(
            docs_df, labels_df, max_examples=max_examples, max_values=max_values
        )
    sizes = [len(features) for features, _ in mock_fit.call_args.args[0]]
    assert len(sizes) == max_examples or max_values - 60 < sum(sizes) <= max_values


def test_feature_extraction_does_not_truncate_long_text():
    text = generate_text(Random(10), 5000)
    features, _ = quality.extract_document_features(text)
    assert set(quality.extract_document_features(f"{text} unheard-of")[0]) > set(
        features
    )
