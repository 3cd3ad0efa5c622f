"""Detect credentials in text using known patterns and a compression-based novelty score.

Three regexes match common formats. Any other long string that follows a sensitive keyword is a
candidate, scored by how many bytes it adds when compressed with Zstandard, given the surrounding
text and a dictionary of common identifiers. Identifiers and ordinary words compress well because
their substrings have been seen before, while random keys do not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame

from backflow.llm.documents import valid_utf8_text, make_document_udf

PATTERN_KINDS = ("assign", "access", "hex")
NOVEL = "novel"
_KINDS = (*PATTERN_KINDS, NOVEL)

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

# Match a sensitive keyword and identifier suffix, a separator or linking word, then the candidate.
_CANDIDATE_PATTERN = re.compile(
    r"""(?:auth|bearer|cookie|credential|key|pass|private|pwd|secret|session|signature|token)
        [\w-]{0,24} [ \t"'`:=(\[,>]{1,12} (?:(?:is|basic|bearer)[ \t"'`:]{1,4})?
        (?=([\w+/-][\w+/.-]{14,}[\w+/-]=*))""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)

# Common words in the identifiers, paths and placeholders found in code and configuration.
IDENTIFIER_WORDS = """
    abstract access account adapter address admin algorithm application argument attribute
    authentication authorization backend bucket buffer builder cache callback certificate change
    client cluster column config configuration connection constant container content context
    controller create credentials current custom database default delete deployment description
    development directory document element enabled encoded encryption endpoint environment error
    example exception expiration external factory field filename filter format function generate
    handler header helper here identifier identity implementation index information initialize
    insert instance interface internal invalid length listener local manager message metadata
    method middleware module namespace network number object option package parameter password
    placeholder policy primary private production profile project property provider public random
    redacted reference refresh region registry replace repository request required resolver
    resource response result sample schema secret security server service session settings
    signature source staging storage string system template timeout token transaction update
    username validation value variable version your
""".split()

# High enough for the compressor to look for three-byte matches.
_COMPRESSION_LEVEL = 15

Span = tuple[str, int, int]


def build_identifier_dictionary(words: list[str]) -> bytes:
    """Build a compression dictionary of ``words`` in UPPER_SNAKE, PascalCase and snake_case."""
    variants = (
        "_".join(words).upper(),
        "".join(map(str.capitalize, words)),
        "_".join(words),
    )
    return " ".join(variants).encode()


@dataclass(frozen=True)
class SecretScanner:
    """Scanner that detects secrets by pattern matching and compressibility.

    A candidate is reported if it adds at least ``min_novelty`` compressed bytes per character,
    given ``dictionary`` and ``context_chars`` characters of context on each side. If
    ``whole_assignments`` is set, ``assign`` spans start at the keyword instead of the value.
    """

    min_novelty: float = 0.7
    context_chars: int = 1024
    dictionary: bytes = build_identifier_dictionary(IDENTIFIER_WORDS)
    whole_assignments: bool = False

    def scan(self, text: str) -> list[Span]:
        """Return ``(kind, start, end)`` for each finding, sorted by start and then kind."""
        spans = list(_find_pattern_spans(text, self.whole_assignments))
        match_mask = bytearray(len(text))
        for _, start, end in spans:
            match_mask[start:end] = b"\1" * (end - start)
        for candidate in _CANDIDATE_PATTERN.finditer(text):
            start, end = candidate.span(1)
            if (
                0 in match_mask[start:end]
                and self.novelty(text, start, end) >= self.min_novelty
            ):
                spans.append((NOVEL, start, end))
        return sorted(spans, key=lambda span: (span[1], _KINDS.index(span[0])))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that ``text[start:end]`` adds to its context.

        Other occurrences are removed from the context so a repeated secret keeps a high score.
        """
        candidate = text[start:end]
        window_size = self.context_chars
        surrounding_text = (
            text[end : end + window_size] + text[max(0, start - window_size) : start]
        )
        context = surrounding_text.replace(candidate, "").encode()
        zstd_dict = zstandard.ZstdCompressionDict(
            self.dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zstd_dict).compress
        added_bytes = len(compress(context + candidate.encode())) - len(
            compress(context)
        )
        return added_bytes / len(candidate)


def _find_pattern_spans(text: str, whole_assignments: bool) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span(0 if whole_assignments else 1)
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        for match in pattern.finditer(text):
            yield kind, *match.span()


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end`` (in code points).

    By default a span covers only the secret value, not the name it is assigned to. Spans of
    different kinds may overlap, but a string fully covered by pattern matches is not also reported
    as novel. Null text or text without secrets yields an empty array. Rows are scanned
    independently, without a shuffle.
    """
    scan_udf = make_document_udf(
        scanner.scan, "array<struct<kind: string, start: int, end: int>>"
    )
    return documents.withColumn("secrets", scan_udf(valid_utf8_text()))
