"""Test reports against small, hand-calculated cases. All personal data is synthetic."""

from __future__ import annotations

from unittest.mock import patch

from backflow.entities import USERS
from backflow.operators import exposure, intake, networks, risk, watchlists
from backflow.operators.curation import curate
from backflow.sources.manifest import Source
from tests.support import (
    at,
    curated,
    create_df,
    make_reversal,
    make_transaction,
    user,
    values,
)


def test_resent_files_only_include_files_that_duplicate_records(spark):
    options_by_source = {
        "headed": {},
        "bare": {"header": False},
        "documents": {"file_format": "json", "multiline": True},
    }
    sources = [
        Source.from_entry({"source_name": name, "source_path": name, **options})
        for name, options in options_by_source.items()
    ]
    contents = {
        "headed/rows": "id\n1",
        "headed/header_only": "\ufeffid\r\n \r\n",
        "headed/empty": "",
        "bare/one_line": "1\n",
        "documents/nothing": " [ ]\n",
        "documents/object": "{}",
        "unread/rows": "id\n1",
    }
    files = [
        {"file_path": f"{path}-{hour}", "landed_at": at(hour), "content": content}
        for path, content in contents.items()
        for hour in (1, 2)
    ]
    resent_df = intake.resent_files(create_df(spark, "landing_files", files), sources)
    assert values(resent_df, "file_path", "original_path") == [
        (f"{path}-2", f"{path}-1")
        for path in ("bare/one_line", "documents/object", "headed/rows")
    ]


def test_backtest_weights_merchants_equally_regardless_of_volume(spark):
    next_day = {"transaction_date": "2025-01-02"}
    rows = [
        *(make_reversal(name, merchant_id=name) for name in ("large", "small", "gone")),
        *(
            make_transaction(f"T{n}", merchant_id="large", **next_day)
            for n in range(500)
        ),
        make_transaction("paid", merchant_id="small", **next_day),
        make_reversal("reversed", merchant_id="small", **next_day),
    ]
    backtest_df = watchlists.severity_backtest(
        risk.compute_daily_scores(curated(spark, rows))
    )
    critical_df = backtest_df.where("severidad = 'CRITICA' AND min_transactions = 1")
    assert values(critical_df, "kpi_rows", "followed_rows", "later_tasa") == [
        (3, 2, 0.25)
    ]


def test_reversal_maturity_ignores_reversals_dated_before_payment(spark):
    rows = [
        make_transaction("P1"),
        make_transaction("P2"),
        make_reversal("R1", "P1", transaction_date="2024-12-31"),
        make_reversal("R2", "P2", transaction_date="2024-12-31"),
        make_reversal("R3", "P2", transaction_date="2025-01-05"),
    ]
    maturity_df = exposure.reversal_maturity(curated(spark, rows))
    assert values(maturity_df, "payments", "reversed_1d", "reversed_7d") == [(2, 0, 1)]


def test_identity_clusters_do_not_write_pii_to_scratch_storage(spark):
    users_df = curate(
        create_df(spark, "raw_users", [user(n, phone="555-0100") for n in "AB"]), USERS
    )
    with patch.object(
        networks, "materialize", wraps=networks.materialize
    ) as materialize_spy:
        assert values(networks.find_identity_clusters(users_df), "cluster_id") == [
            "A",
            "A",
        ]
    written = str([call.args[0].collect() for call in materialize_spy.call_args_list])
    assert "555-0100" not in written and "example.com" not in written
