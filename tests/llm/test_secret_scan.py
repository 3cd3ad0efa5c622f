"""Tests for pattern- and novelty-based secret detection. All credentials here are fake."""

from __future__ import annotations

import base64
import re
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from backflow.llm import queries
from backflow.llm.secret_scan import NOVEL, SecretScanner
from tests.llm.support import generate_text
from tests.support import assert_same_records, records, read_archive_records, without

SECRET_KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "Token",
    "API_KEY",
    "ſecret",
    "=",
    ":",
    " ",
    "'",
    "😀",
    "AKIA",
    "Z9" * 4,
    "0f" * 6,
    "x",
]
SAMPLE_CODE = '''
def connect(settings, retries=3):
    """Open a session with the service, and refresh it whenever it has expired."""
    client = ServiceClient(endpoint=settings.endpoint, timeout=settings.request_timeout)
    {}
    for attempt in range(retries):
        response = client.send(build_request(settings), verify=True)
        if response.status_code == 200:
            return response.json()["result"]
'''

scan = SecretScanner().scan


def reference_spans(text: str, *, whole: bool = False) -> list[tuple[str, int, int]]:
    patterns = [
        (ASSIGNMENT_PATTERN, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    matches = sorted(
        (match.start(0 if whole else group), kind, match.end(group))
        for kind, (pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [(SECRET_KINDS[kind], start, end) for start, kind, end in matches]


def novel(text: str) -> list[str]:
    return [text[start:end] for kind, start, end in scan(text) if kind == NOVEL]


def test_counts_and_digests_match_regex_reference(spark, folder):
    expected = []
    for document in read_archive_records(folder, "documents"):
        spans = reference_spans(document["text"] or "", whole=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in SECRET_KINDS
        }
        digest = sha256(serialized_spans.encode()).hexdigest()
        expected.append({"doc_id": document["doc_id"], "base_sha256": digest, **counts})
    rows = records(queries.secret_findings(spark, folder))
    assert_same_records(without(rows, "spans"), expected)
    for row in rows:
        base_spans = ",".join(
            span for span in row["spans"].split(",") if not span.startswith(NOVEL)
        )
        assert sha256(base_spans.encode()).hexdigest() == row["base_sha256"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_novelty_detection_preserves_pattern_matches(text):
    assert [span for span in scan(text) if span[0] != NOVEL] == reference_spans(text)


def test_spans_cover_value_using_code_point_offsets():
    assert scan(f"😀 token = '{'0a' * 12}'") == [("assign", 11, 35), ("hex", 11, 35)]


@pytest.mark.parametrize(
    "line",
    ["signing_key = '{}'", "Authorization: Bearer {}", "# the passphrase is {}."],
)
def test_reports_random_strings_after_sensitive_keyword(line):
    rng = Random(11)
    keys = [base64.b64encode(rng.randbytes(size)).decode() for size in range(18, 118)]
    assert (
        sum(novel(SAMPLE_CODE.format(line.format(key))) == [key] for key in keys) >= 98
    )


@pytest.mark.parametrize(
    "line",
    [
        "auth = DefaultCredentialsProvider",
        "private_key = '/etc/ssl/private/server.key'",
        "signing_key = 'insert_your_key_here'",
        "session = settings.request_timeout",
        "cookie = 'xxxxxxxxxxxxxxxxxxxxxxxxxxxx'",
        "checksum = 'q8Zr2LmW0xVb7TnK4yHd9PsE'",
    ],
)
def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(line):
    assert novel(SAMPLE_CODE.format(line)) == []


def test_reports_every_occurrence_of_secret_at_end_of_long_text():
    key = "q8Zr2LmW0xVb7TnK4yHd9PsE"
    assert novel(f"{generate_text(Random(12), 5000)} auth: {key}, auth: {key}") == [
        key,
        key,
    ]


def test_findings_report_full_assignment_spans(spark, tmp_path):
    spans_by_text = {
        f"😀 token = '{'0a' * 12}'": "assign:2:35,hex:11:35",
        "my_API_KEY\":'abcdef' passwd=short": "assign:3:19",
        "token=token=abc": "assign:0:15",
        f"\0é\r\nsecret:AKIA{'Z' * 16}": "assign:4:31,access:11:31",
        "ſecret=abcdef token\t=abcdef": "",
        None: "",
    }
    docs_df = spark.createDataFrame(
        list(enumerate(spans_by_text)), "doc_id long, text string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [
        (spans, sha256(spans.encode()).hexdigest()) for spans in spans_by_text.values()
    ]
    assert [(row.spans, row.base_sha256) for row in rows] == expected
