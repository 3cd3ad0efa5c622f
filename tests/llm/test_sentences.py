"""Tests that sentence splitting matches a regex reference and enforces the length limit."""

from __future__ import annotations

import re
from itertools import pairwise
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from backflow.llm.sentences import split_sentences
from tests.llm.support import words

ALPHABET = "abÉΣ語😀\U00020000\0.!…。？   \t\n\r\x1c\xa0"
SENTENCE_BOUNDARY_PATTERN = r"[\s。？](?:(?<=[.!…]\s)|(?<=[\n。？])|(?=[ÉΣ]))\s*"


@settings(deadline=None, max_examples=500)
@given(st.text(ALPHABET, max_size=60))
def test_sentence_boundaries_match_regex_reference(text):
    match_ends = [match.end() for match in re.finditer(SENTENCE_BOUNDARY_PATTERN, text)]
    boundaries = sorted({len(text) - len(text.lstrip()), *match_ends, len(text)})
    actual = split_sentences(text, 1000, 12)
    assert actual.in_text.tolist() == boundaries
    word_counts = [len(text[start:end].split()) for start, end in pairwise(boundaries)]
    assert np.diff(actual.words_before).tolist() == word_counts


def test_content_normalizes_whitespace_and_preserves_word_boundaries():
    texts = "a bc", " a\n\tbc", "ab c"
    original, respaced, different_words = (
        split_sentences(text, 32, 12).content for text in texts
    )
    assert original == respaced != different_words


def test_only_sentences_over_word_limit_are_split_into_clauses():
    rng = Random(19)
    text = ". ".join(" ".join(words(rng, size)) for size in (32, 500, 32))
    first_length, *clause_lengths, last_length = np.diff(
        split_sentences(text, 32, 12).words_before
    )
    assert (
        first_length == last_length == 32
        and sum(clause_lengths) == 500
        and max(clause_lengths) <= 12
    )
