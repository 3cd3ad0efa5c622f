"""Tests that joining on hashed URL expressions selects the same rule as brute-force matching."""

from __future__ import annotations

from random import Random

import pytest

from backflow.llm import queries
from backflow.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from backflow.operators import combine
from backflow.session import create_literal_df
from tests.llm.support import SCHEMAS, run_duckdb_query, with_conflicting_columns
from tests.support import assert_same_records, records, values


def get_url_verdicts(spark, urls, rules, **options) -> list[tuple]:
    pages_df = with_conflicting_columns(
        create_literal_df(spark, enumerate(urls), SCHEMAS["pages"])
    )
    verdicts_df = apply_url_rules(
        pages_df, create_literal_df(spark, rules, RULE_SCHEMA), **options
    )
    return [row[1:] for row in values(verdicts_df, "page_id", "rule", "verdict")]


def test_verdicts_match_duckdb(spark, folder):
    assert_same_records(
        records(queries.url_verdicts(spark, folder)),
        run_duckdb_query(folder, "url_verdicts"),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_many_rules_with_colliding_prefixes(spark, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr(combine, "ROWS_PER_PART", 20)
    rng = Random(4)

    def generate_host_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_path_chars)))

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_path(3, 4)) for _ in range(300)
    ]
    host_paths = [generate_host_path(5, 7) for _ in range(400)]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(max(matching_rules, default=(0, 0, None, ALLOW))[2:])
    urls = [f"http://{host}{path}" for host, path in host_paths]
    actual = get_url_verdicts(
        spark, urls, rules, prefix_bytes=1, max_broadcast_bytes=max_broadcast_bytes
    )
    assert actual == expected


def test_invalid_rules_are_ignored_and_null_path_matches_any_path(spark):
    rules = [
        (ALLOW, "A.org", None),
        (None, "org", "/"),
        (ALLOW, None, "/"),
        (ALLOW, "or", "g/"),
    ]
    actual = get_url_verdicts(
        spark, ["http://a.org", "http://b.org/"], rules, default=BLOCK
    )
    assert actual == [("a.org", ALLOW), (None, BLOCK)]


def test_uses_default_verdict_without_rules(spark):
    assert get_url_verdicts(spark, ["http://a.org/"], []) == [(None, ALLOW)]
