"""Tests for operator options that the named queries leave at their defaults."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest

from backflow.entities import USERS
from backflow.operators import governance, observability, quarantine, risk, star
from backflow.operators.combine import asof_join
from backflow.operators.curation import curate
from backflow.operators.dedup import deduplicate
from backflow.operators.governance import AUDIT, ENGINEERING, MASK, RISK
from backflow.operators.rules import RuleCheck
from backflow.session import create_literal_df
from backflow.sources.archive import Archive
from tests.support import (
    assert_same_records,
    at,
    curated,
    create_df,
    records,
    make_reversal,
    run_duckdb_query,
    make_transaction,
    user,
    values,
)


@pytest.mark.parametrize("partitions", [1, 5])
@pytest.mark.parametrize(("keep", "expected"), [("first", "B"), ("last", "c")])
def test_deduplicate_is_deterministic_across_partition_counts(
    spark, partitions, keep, expected
):
    rows = [
        (None, 1, None),
        (None, 1, "a"),
        (None, 1, "B"),
        (None, 2, "d"),
        (None, 2, "c"),
    ]
    df = create_literal_df(
        spark, rows, "key string, sent int, value string"
    ).repartition(partitions)
    assert values(deduplicate(df, ["key"], keep=keep, arrival="sent"), "value") == [
        expected
    ]


def test_rules_treat_null_result_as_failure(spark):
    df = create_literal_df(spark, [(1,), (2,), (-1,), (None,)], "n int")
    check = RuleCheck(df, {"positive": "n > 0", "even": "n % 2 = 0"})
    assert values(check.passed, "n") == [2]
    assert check.dropped() == 3
    assert check.outcomes() == [("positive", 4, 2, 0), ("even", 4, 3, 1)]


def test_asof_join_matches_brute_force_lookup(spark):
    rng, periods = Random(4), []
    for key, num_versions in {"once": 1, "twice": 2, "often": 80}.items():
        starts = [
            at(n**3 / 10_000) for n in sorted(rng.sample(range(100), num_versions))
        ]
        intervals = enumerate(zip(starts, [*starts[1:], None]))
        periods += [(key, start, end, n) for n, (start, end) in intervals if n % 7 != 2]
    times = [at(n**3 / 10_000) for n in range(-2, 102)]
    events = [
        (key, time)
        for key in ("once", "twice", "often", "never", None)
        for time in times
    ]

    def get_expected_row(key, time) -> dict:
        valid = (
            n
            for k, start, end, n in periods
            if k == key and start <= time < (end or at(999))
        )
        return {"key": key, "time": time, "number": next(valid, None)}

    schema = "key string, valid_from timestamp, valid_to timestamp, number int"
    events_df = create_literal_df(spark, events, "key string, time timestamp")
    joined_df = asof_join(
        events_df, create_literal_df(spark, periods, schema), "key", "time"
    )
    assert_same_records(
        records(joined_df), [get_expected_row(*event) for event in events]
    )


def test_min_transactions_excludes_low_volume_anomalies(spark):
    rows = [
        make_reversal("R1"),
        make_transaction("T1"),
        make_reversal("R2", merchant_id="lone"),
    ]
    df = risk.anomalies(
        risk.compute_daily_scores(curated(spark, rows)), min_transactions=2, now=at(5)
    )
    assert values(df, "merchant_id", "detected_at") == [("M1", at(5))]


def test_channel_summary_supports_exact_counts(spark, awkward):
    summary_df = risk.channel_summary(
        Archive(spark, awkward).transactions(), exact=True
    )
    assert_same_records(
        records(summary_df), run_duckdb_query(awkward, "exact_channel_summary")
    )


def test_currency_can_be_added_to_grouping_and_join_keys(spark):
    df = curated(spark, [make_transaction("T1"), make_reversal("R1", currency="USD")])
    assert values(risk.channel_summary(df, also_by=["currency"]), "total_amount") == [
        10,
        10,
    ]
    scores_df = risk.compute_daily_scores(df)
    assert star.fact_transactions(df, scores_df).count() == 4
    fact_df = star.fact_transactions(df, scores_df, match_currency=True)
    assert values(fact_df, "transaction_id", "tasa_reversa") == [
        ("R1", 1.0),
        ("T1", 0.0),
    ]


def test_date_dimension_supports_custom_range(spark):
    dates_df = star.build_date_dimension(spark, date(2020, 12, 31), date(2021, 1, 2))
    assert values(
        dates_df, "date_key", "semana_anio", "nombre_dia", "es_fin_semana"
    ) == [
        (20201231, 53, "Thursday", False),
        (20210101, 53, "Friday", False),
        (20210102, 53, "Saturday", True),
    ]


def test_rows_by_minute_can_be_summed(spark, awkward):
    log_df = Archive(spark, awkward).event_log()
    totals = values(
        observability.rows_by_minute(log_df, summed=True), "minuto", "filas_procesadas"
    )
    events = run_duckdb_query(awkward, "rows_by_minute")
    assert [minute for minute, _ in totals] == sorted(
        {event["minuto"] for event in events}
    )
    assert sum(count for _, count in totals) == sum(
        e["filas_procesadas"] or 0 for e in events
    )


@pytest.mark.parametrize(
    ("roles", "seen"),
    [
        ([ENGINEERING], [("Test Person", None)]),
        ([AUDIT, RISK, ENGINEERING], [("Test Person", None)]),
        ([RISK], [(MASK, MASK)]),
        ([AUDIT], []),
        ([], []),
    ],
)
def test_secure_view_and_sql_functions_apply_same_policy(spark, roles, seen):
    session = spark.newSession()
    users_df = curate(create_df(session, "raw_users", [user("U1")]), USERS)
    assert (
        values(
            governance.create_secure_users_view(users_df, roles), "full_name", "phone"
        )
        == seen
    )
    governance.register_policy_functions(session, roles)
    sql_result_df = users_df.where("row_filter_users(country)").selectExpr(
        "mask_pii(full_name) AS full_name", "mask_pii(phone) AS phone"
    )
    assert values(sql_result_df, "full_name", "phone") == seen


def test_mask_quarantine_rejects_string_as_roles(spark):
    quarantine_df = quarantine.build_quarantine_records(
        create_df(spark, "raw_users", [user(None)]), USERS
    )
    with pytest.raises(TypeError, match="collection of role names"):
        governance.mask_quarantine(quarantine_df, ENGINEERING)
