"""Deduplicate substrings using a sliding window of sentences.

Each span of consecutive sentences is hashed, and the hashes are joined across the corpus. The first
occurrence of a span is kept, and sentences covered by later occurrences are removed. This follows
Raffel et al., "Exploring the Limits of Transfer Learning" (2020), with a minimum word count so that
short sentences that repeat by chance are not removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow.llm.documents import valid_utf8_text, document_key, make_document_udf
from backflow.llm.sentences import Sentences, split_sentences
from backflow.operators.combine import salted_join, union_all
from backflow.session import materialize

_SPANS_SCHEMA = "array<struct<hash: binary, start: int, end: int>>"
_RANGES_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SpanConfig:
    """Settings for extracting spans from text.

    The shortest valid span is extracted starting at each sentence and ending at each line end.
    A valid span has at least ``sentences`` sentences and ``min_words`` words, or at least
    ``enough_words`` words regardless of sentence count. Spans are compared word by word, ignoring
    whitespace.

    A sentence longer than ``enough_words`` could contain an entire duplicate passage, so it is
    split into clauses of at most ``clause_words`` words that each count as a sentence. Clause
    boundaries depend only on nearby words, so they are consistent across texts. With the defaults,
    any 48 words within one sentence, or any 96 words overall, contain a span.
    """

    sentences: int = 3
    min_words: int = 25
    enough_words: int = 32
    clause_words: int = 12

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "A span needs a sentence, and from 1 to enough_words as min_words."
            )
        if self.clause_words < 1:
            raise ValueError("A clause needs at least one word.")

    def spans(self, text: str) -> Iterator[tuple[bytes, int, int]]:
        """Return each span's 128-bit hash, start and end. Ranges include trailing whitespace."""
        sentences = split_sentences(text, self.enough_words, self.clause_words)
        bounds = self._runs(sentences)
        content = sentences.content
        slices = (
            content[start:end]
            for start, end in zip(*sentences.in_content[bounds].tolist())
        )
        return zip(
            map(xxhash.xxh3_128_digest, slices), *sentences.in_text[bounds].tolist()
        )

    def _runs(self, sentences: Sentences) -> np.ndarray:
        """Return sorted span bounds as two rows of sentence indices: starts and exclusive ends."""
        offsets = sentences.words_before
        num_boundaries = len(sentences.words_before)
        indices = np.arange(num_boundaries)
        ends = np.maximum(
            indices + self.sentences, offsets.searchsorted(offsets + self.min_words)
        )
        ends = np.minimum(ends, offsets.searchsorted(offsets + self.enough_words))
        # Also end a span at each line end. Those above may overshoot it and miss a passage's tail.
        line_ends = indices[sentences.ends_line]
        last_starts = ends.searchsorted(line_ends, "right") - 1
        encoded_bounds = (indices * num_boundaries + ends)[ends < num_boundaries], (
            last_starts * num_boundaries + line_ends
        )[last_starts >= 0]
        return np.array(np.divmod(np.union1d(*encoded_bounds), num_boundaries))


def remove_repeated_spans(
    documents: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text`` and list them in ``removed``, keeping all rows.

    ``removed`` holds half-open code point ranges into the original text. The earliest occurrence
    of a span in the document with the smallest id is kept, so duplicates within a document are also
    removed. Rows that share an id are not deduplicated against each other. Text with nothing to
    remove is unchanged, even if null, and fully duplicated text becomes empty.

    ``shared_spans`` counts the spans that also occur in another row, so it also identifies rows
    that hold the retained copy of a removed passage.
    """
    spans_udf = make_document_udf(partial(_extract_distinct_spans, rule), _SPANS_SCHEMA)
    spans = documents.select(document_key(), spans_udf(valid_utf8_text())).toDF(
        "document", "all"
    )
    spans = materialize(spans.select("document", F.inline("all")), "spans")
    hashed_spans = spans.where(F.isnotnull("hash"))
    intra_doc_duplicates = spans.where(F.isnull("hash"))

    doc_id = F.col("document.doc_id")
    hash_stats = hashed_spans.groupBy("hash").agg(
        F.min(doc_id).alias("first"), F.count("*").alias("holders")
    )
    shared_spans = salted_join(
        hashed_spans, hash_stats.where("holders > 1"), ["hash"], "holders", "inner"
    )
    return _apply_removals(
        documents, _find_removal_ranges(union_all([intra_doc_duplicates, shared_spans]))
    )


def _find_removal_ranges(spans: DataFrame) -> DataFrame:
    """Aggregate removal ranges (``cuts``), ``shared_spans`` and row count per ``document``.

    Identical rows produce identical spans. ``collect_set`` deduplicates them, so the set's size is
    bounded by the number of spans in a single text.
    """
    is_shared = F.isnotnull("holders")
    is_retained = is_shared & F.col("document.doc_id").eqNullSafe(F.col("first"))
    flagged_span = F.struct(
        "start", "end", is_shared.alias("shared"), is_retained.alias("stays")
    )
    duplicates = F.filter("spans", lambda span: ~span["stays"])
    return (
        spans.groupBy("document")
        .agg(
            F.collect_set(flagged_span).alias("spans"),
            F.count("*").alias("occurrences"),
        )
        .select(
            "document",
            F.transform(
                duplicates, lambda span: F.array(span["start"], span["end"])
            ).alias("cuts"),
            F.size(F.filter("spans", lambda span: span["shared"])).alias(
                "shared_spans"
            ),
            (F.col("occurrences") / F.size("spans")).alias("rows"),
        )
    )


def _apply_removals(documents: DataFrame, cuts: DataFrame) -> DataFrame:
    """Remove the ranges in ``cuts``, sending only the affected texts to the Python UDF."""
    keyed_rows = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    remove_ranges_udf = make_document_udf(
        _remove_ranges, f"struct<text: string, removed: {_RANGES_SCHEMA}>"
    )
    result = remove_ranges_udf(
        F.when(F.size("cuts") > 0, valid_utf8_text("row.text")), "cuts"
    )
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce("result.text", "row.text"))
        .withField("removed", F.col("result.removed"))
        .withField("shared_spans", F.zeroifnull("shared_spans").cast("long"))
    )
    return (
        salted_join(keyed_rows, cuts, ["document"], "rows", deal_by=["document"])
        .withColumn("result", result)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _extract_distinct_spans(
    rule: SpanConfig, text: str
) -> list[tuple[bytes | None, int, int]]:
    """Return a text's distinct spans, followed by the merged ranges of duplicates within it.

    Duplicates within a text need no join, so their hash is ``None``.
    """
    first_by_hash, duplicates = {}, []
    for span in rule.spans(text):
        if first_by_hash.setdefault(span[0], span) is not span:
            duplicates.append(span[1:])
    return [
        *first_by_hash.values(),
        *((None, *merged) for merged in _merge_ranges(duplicates)),
    ]


def _remove_ranges(
    text: str | None, cuts: list[list[int]] | None
) -> tuple[str | None, list]:
    if not cuts:
        return None, []
    removed = _merge_ranges(sorted(cuts))
    gaps = pairwise([(0, 0), *removed, (len(text), len(text))])
    return "".join(text[left[1] : right[0]] for left, right in gaps), removed


def _merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping ranges. The input must be sorted."""
    merged = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
