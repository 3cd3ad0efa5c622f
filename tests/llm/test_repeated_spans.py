"""Tests that span deduplication keeps a passage's first occurrence and preserves other text."""

from __future__ import annotations

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from backflow.llm import queries
from backflow.llm.repeated_spans import SpanConfig, remove_repeated_spans
from tests.llm.support import corpus, make_edge_case_documents, generate_text, words
from tests.support import records, read_archive_records, values


def cleaned(spark, texts: list[str], config: SpanConfig = SpanConfig()) -> list[str]:
    result_df = remove_repeated_spans(corpus(spark, list(enumerate(texts))), config)
    return [text for _, text in values(result_df, "doc_id", "text")]


def test_span_removal_matches_sequential_reference(spark):
    rng = Random(5)
    sentence_pool = [generate_text(rng, 1) + " " for _ in range(7)]
    documents = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(60)]
    seen, expected = set(), []
    for sentences in documents:
        duplicate_indices = set()
        for start, span in enumerate(zip(sentences, sentences[1:], sentences[2:])):
            if span in seen:
                duplicate_indices |= {start, start + 1, start + 2}
            seen.add(span)
        expected.append(
            "".join(s for n, s in enumerate(sentences) if n not in duplicate_indices)
        )
    config = SpanConfig(sentences=3, min_words=1, enough_words=1000)
    assert (
        cleaned(spark, ["".join(sentences) for sentences in documents], config)
        == expected
    )


def test_removes_repeated_passages_at_any_position(spark):
    rng = Random(6)
    passage = generate_text(rng, 6)
    long_sentence = " ".join(words(rng, 60)).capitalize() + "."
    a, b, c, d = (generate_text(rng, 4) for _ in range(4))
    respaced = passage.replace(". ", ".\n\n").replace(" ", "  ")
    texts = [
        f"{a} {passage} {long_sentence}",
        f"{b} And so {passage} on. {c}",
        f"{d}\n{long_sentence}",
        respaced,
    ]
    assert cleaned(spark, texts) == [texts[0], f"{b} And so on. {c}", f"{d}\n", ""]


def test_removes_duplicate_text_including_short_trailing_sentences(spark):
    rng = Random(18)
    text = " ".join(
        " ".join(words(rng, size)).capitalize() + "." for size in (20, 20, 2, 2)
    )
    assert cleaned(spark, [text, text]) == [text, ""]


def find_shared_spans(rng: Random, passage: list[str]) -> set[bytes]:
    """Embed ``passage`` mid-sentence in two random texts and return the spans they share."""
    padding = [words(rng, rng.randint(0, 40)) for _ in range(4)]
    texts = (" ".join(padding[n] + passage + padding[n + 1]) for n in (0, 2))
    return set.intersection(
        *({span[0] for span in SpanConfig().spans(text)} for text in texts)
    )


@settings(deadline=None, max_examples=300)
@given(st.integers())
def test_detects_fifty_word_passage_within_single_sentence(seed):
    rng = Random(seed)
    assert find_shared_spans(rng, words(rng, 50))


@settings(deadline=None, max_examples=300)
@given(st.integers(), st.sets(st.integers(0, 95)))
def test_detects_long_passage_regardless_of_punctuation(seed, period_positions):
    rng = Random(seed)
    passage = [
        word + "." * (n in period_positions) for n, word in enumerate(words(rng, 96))
    ]
    assert find_shared_spans(rng, passage)


def test_duplicate_rows_count_each_span_once(spark):
    result_df = remove_repeated_spans(
        corpus(spark, [(1, generate_text(Random(17), 4))] * 3)
    )
    assert values(result_df, "shared_spans") == [2, 2, 2]


def test_shared_span_count_includes_first_occurrence(spark):
    rng = Random(17)
    passage = generate_text(rng, 4)
    unshared = generate_text(rng, 4)
    result_df = remove_repeated_spans(
        corpus(spark, [(1, passage), (2, passage), (3, f"{unshared} {unshared}")])
    )
    actual = values(result_df, "doc_id", "shared_spans", "text")
    assert actual == [(1, 2, passage), (2, 2, ""), (3, 0, f"{unshared} ")]


def test_preserves_repeated_short_sentences(spark):
    rng = Random(7)
    texts = [
        f"{generate_text(rng, 3)} Yes. No. Thank you. Goodbye. {generate_text(rng, 3)}"
        for _ in range(3)
    ]
    assert cleaned(spark, texts) == texts


def test_handles_edge_case_rows(spark):
    passage = generate_text(Random(8), 5)
    rows = [*make_edge_case_documents(), *[(50, passage)] * 2, (None, passage)]
    result = values(remove_repeated_spans(corpus(spark, rows)), "doc_id", "text")
    assert len(result) == len(rows)
    assert {(1, None), (2, ""), (7, ""), (201, ""), (None, "")} <= set(result)
    assert result.count((50, passage)) == 2 and (None, passage) not in result


def test_removed_span_offsets_reproduce_cleaned_text(spark, typical):
    texts = {
        row["doc_id"]: row["text"] for row in read_archive_records(typical, "documents")
    }
    rows = records(queries.repeated_passages(spark, typical))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        for span in filter(None, reversed(row["removed_spans"].split(","))):
            start, end = map(int, span.split(":"))
            text = text[:start] + text[end:]
        assert row["text"] == text
        assert row["removed_chars"] == len(texts[row["doc_id"]]) - len(text)
    assert 0.05 < sum(row["removed_chars"] > 0 for row in rows) / len(rows) < 0.3
