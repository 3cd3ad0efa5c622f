"""Split text into sentences of bounded length using vectorized operations on code points.

A sentence ends after terminal punctuation or at a line break. It also ends before a capitalized
word, because passages are often pasted mid-sentence with no preceding punctuation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Terminal punctuation ends a sentence if whitespace follows. Full-width (CJK) forms always do.
_SPACE = 1
_LINE_BREAK = 2
_STOP = 4
_WIDE_STOP = 8
_CAPITAL = 16

# These character classes only occur in the first two Unicode planes.
_CHARACTERS = np.arange(0x20000, dtype=np.uint32).view("U1")
_CHARACTER_FLAGS = (
    _SPACE * np.strings.isspace(_CHARACTERS)
    | _LINE_BREAK * (_CHARACTERS == "\n")
    | _STOP * np.isin(_CHARACTERS, list(".!?…"))
    | _WIDE_STOP * np.isin(_CHARACTERS, list("。！？"))
    | _CAPITAL * np.strings.isupper(_CHARACTERS)
).astype(np.uint8)

_WORD_START_FLAG = np.uint32(1 << 31)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Sentences:
    """Sentence boundaries. Each array has one entry per sentence start and one for the end of text.

    Attributes:
        content: The text's words, encoded independently of the whitespace between them.
        in_content: Byte offset of each boundary in ``content``.
        in_text: Code point offset of each boundary in the original text.
        words_before: Number of words before each boundary.
        ends_line: Whether each boundary is at the end of a line.
    """

    content: bytes
    in_content: np.ndarray
    in_text: np.ndarray
    words_before: np.ndarray
    ends_line: np.ndarray


def split_sentences(text: str, max_words: int, clause_words: int) -> Sentences:
    """Split ``text`` into sentences.

    Sentences longer than ``max_words`` are split into clauses of at most ``clause_words`` words.
    """
    code_points = np.frombuffer(f"{text}\n".encode("utf-32-le"), "<u4").copy()
    char_flags = _CHARACTER_FLAGS.take(code_points, mode="clip")
    is_word_char = char_flags & _SPACE == 0
    is_word_start = is_word_char.copy()
    is_word_start[1:] &= char_flags[:-1] & (_SPACE | _WIDE_STOP) != 0
    (word_starts,) = is_word_start.nonzero()

    end_flags = char_flags & (_LINE_BREAK | _WIDE_STOP)
    end_flags[:-1] |= (char_flags[:-1] & _STOP) * ~is_word_char[1:]
    boundary_flags = np.concatenate(
        [[_LINE_BREAK], np.bitwise_or.reduceat(end_flags, word_starts)]
    )
    boundary_flags[:-1] |= char_flags[word_starts] & _CAPITAL

    code_points[word_starts] |= _WORD_START_FLAG
    word_chars = code_points[is_word_char]
    (content_offsets,) = (word_chars >= _WORD_START_FLAG).nonzero()
    sentence_lengths = np.diff(boundary_flags.nonzero()[0])
    is_too_long = sentence_lengths > max(max_words, clause_words)
    if is_too_long.any():
        hashes = (
            np.add.reduceat(word_chars**3, content_offsets, dtype=np.uint32)
            * _GOLDEN_RATIO
        )
        boundary_flags[
            _find_clause_starts(hashes, sentence_lengths, is_too_long, clause_words)
        ] |= _STOP

    (boundaries,) = boundary_flags.nonzero()
    return Sentences(
        content=word_chars.tobytes(),
        in_content=np.concatenate([content_offsets, [len(word_chars)]])[boundaries]
        * word_chars.itemsize,
        in_text=np.concatenate([word_starts, [len(text)]])[boundaries],
        words_before=boundaries,
        ends_line=boundary_flags[boundaries] & _LINE_BREAK != 0,
    )


def _find_clause_starts(
    hashes: np.ndarray,
    sentence_lengths: np.ndarray,
    is_too_long: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return the index of the minimum-hash word in each sliding window of an overlong sentence.

    Boundaries depend only on nearby words, so a passage is split the same way in any text. This is
    the selection rule from Schleimer et al., "Winnowing" (2003).
    """
    remaining_words = np.repeat(
        sentence_lengths.cumsum() * is_too_long, sentence_lengths
    ) - np.arange(len(hashes))
    (window_starts,) = (remaining_words >= window_size).nonzero()
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window_size)
    return window_starts + windows[window_starts].argmin(axis=1)
