"""Classify document quality with a factorization machine over words, structure and metadata.

All features are extracted from the full text on the executors. The model is trained on a bounded
sample of labelled documents, has a fixed size, and scores the corpus in one pass without a shuffle.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.llm.documents import valid_utf8_text, make_document_udf
from backflow.llm.factorization import FactorizationMachine, SparseRow, fit
from backflow.session import materialize

WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 10
NUM_STATISTICS = 12
# Each statistic is linearly interpolated between the two nearest of these evenly spaced levels, so
# the model can distinguish typical values from those that are too high or too low.
NUM_LEVELS = 9

_METADATA_OFFSET = WORD_BUCKETS
_LEVEL_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
NUM_FEATURES = _LEVEL_OFFSET + NUM_STATISTICS * NUM_LEVELS

# Rare words would let the model overfit noisy labels, so words get the strongest regularization.
_WORD_PENALTY, _OTHER_PENALTY = 0.1, 0.003

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    string.whitespace,
)
_BYTE_CLASS_LOOKUP = np.array(
    [[chr(b) in chars for b in range(256)] for chars in _CHARACTER_CLASSES]
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the ``metadata`` expressions it uses as features alongside the text."""

    model: FactorizationMachine
    metadata: Sequence[Column] = ()

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability (0 to 1) that a document is good quality."""
        return documents.withColumn("score", self._probability(documents))

    def keep_good(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return documents.where(self._probability(documents) >= threshold)

    def _probability(self, documents: DataFrame) -> Column:
        bias = self.model.bias
        broadcast_params = documents.sparkSession.sparkContext.broadcast(
            self.model.parameters
        )

        def predict_probability(text: str, *metadata: object) -> float:
            model = FactorizationMachine(bias, broadcast_params.value)
            return model.probability(*extract_document_features(text, *metadata))

        return make_document_udf(predict_probability, "double")(
            valid_utf8_text(), *self.metadata
        )


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    *,
    max_examples: int = 10_000,
    max_values: int = 8_000_000,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on the binary ``quality`` column of ``labels``, joined on ``doc_id``.

    Each ``metadata`` expression is a categorical feature, with null as its own category. Training
    uses a hash-based sample of at most ``max_examples`` documents, truncated if it would exceed
    ``max_values`` feature values (eight bytes each). Labels other than 0 and 1 are ignored,
    multiple labels for an id are averaged, and documents are deduplicated by id. If no documents
    are labelled, every score is 0.5.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "label", sample_key)
        .orderBy("draw")
        .limit(max_examples)
    )
    input_columns = ["text", *(f"metadata_{i}" for i in range(len(metadata)))]
    features_udf = make_document_udf(
        extract_document_features, "struct<features: array<int>, values: array<float>>"
    )
    examples = materialize(
        documents.select("doc_id", valid_utf8_text(), *metadata)
        .toDF("doc_id", *input_columns)
        .join(F.broadcast(materialize(sampled_labels, "sample")), "doc_id")
        .select("draw", "label", features_udf(*input_columns).alias("row"))
        .groupBy("draw", "label")
        .agg(F.min("row").alias("row"))
        .select("draw", "label", "row.*"),
        "examples",
    )
    table = _limit_to_budget(examples, max_values).toArrow().sort_by("draw")
    rows = [
        (indices.values.to_numpy(), values.values.to_numpy())
        for indices, values in zip(table["features"], table["values"])
    ]
    penalties = np.full(NUM_FEATURES, _OTHER_PENALTY, np.float32)
    penalties[:WORD_BUCKETS] = _WORD_PENALTY
    return QualityClassifier(
        fit(rows, table["label"].to_numpy(), penalties, seed=seed), metadata
    )


def _limit_to_budget(examples: DataFrame, max_values: int) -> DataFrame:
    """Keep the first examples in sample order, up to ``max_values`` feature values in total."""
    for sample_key, num_values in sorted(
        examples.select("draw", F.size("values")).collect()
    ):
        max_values -= num_values
        if max_values < 0:
            return examples.where(F.col("draw") < sample_key)
    return examples


def extract_document_features(text: str, *metadata: object) -> SparseRow:
    """Return a document's distinct feature indices and values. Word features are L2-normalized."""
    words = Counter(text.lower().encode().split())
    counts = np.fromiter(words.values(), float, len(words))
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    buckets, word_to_bucket = np.unique(hashes % WORD_BUCKETS, return_inverse=True)
    frequencies = np.bincount(word_to_bucket, counts) / max(counts.sum(), 1)

    categories = {
        _METADATA_OFFSET + zlib.crc32(repr(item).encode()) % METADATA_BUCKETS
        for item in enumerate(metadata)
    }
    levels = _compute_text_statistics(text.encode(), counts).clip(0, 1) * (
        NUM_LEVELS - 1
    )
    bins = np.minimum(levels.astype(int), NUM_LEVELS - 2)
    lower_indices = _LEVEL_OFFSET + np.arange(NUM_STATISTICS) * NUM_LEVELS + bins

    indices = [buckets, sorted(categories), lower_indices, lower_indices + 1]
    values = [
        np.sqrt(frequencies),
        np.ones(len(categories)),
        1 - (levels - bins),
        levels - bins,
    ]
    return np.concatenate(indices).astype(np.int32), np.concatenate(values).astype(
        np.float32
    )


def _compute_text_statistics(data: bytes, word_counts: np.ndarray) -> np.ndarray:
    """Compute structural text statistics, each scaled to between 0 and roughly 1."""
    num_bytes = max(len(data), 1)
    num_words = max(word_counts.sum(), 1)
    class_counts = _BYTE_CLASS_LOOKUP @ np.bincount(
        np.frombuffer(data, np.uint8), minlength=256
    )
    lines = data.splitlines() or [b""]
    return np.array(
        [
            *np.sqrt(class_counts / num_bytes),
            math.log2(num_words) / 16,
            num_bytes / num_words / 20,
            len(word_counts) / num_words,
            math.sqrt(word_counts.max(initial=0) / num_words),
            math.log2(1 + num_words / len(lines)) / 12,
            1 - len(set(lines)) / len(lines),
        ]
    )
