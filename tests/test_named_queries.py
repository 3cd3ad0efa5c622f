"""Tests comparing the named queries with independent reference SQL queries."""

from __future__ import annotations

import json
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from functools import cache

import pytest
from backflow.operators.governance import MASK, PII_COLUMNS
from backflow.plans import discover_queries
from tests.support import (
    assert_approx_records,
    assert_same_records,
    records,
    run_duckdb_query,
    read_archive_records,
    without,
)

QUERIES = discover_queries()

# Queries that must exactly match the reference SQL query of the same name.
EXACT_MATCH_QUERIES = """
    amount_cleaning_audit anomaly_streaks clean_amounts curated_merchants curated_transactions
    curated_users daily_ingestion_trend dedup_by_key default_reversal_reference dim_channel dim_date
    dim_merchant dim_user domain_violations duplicate_conflicts enforce_rules etl_health_score
    event_counts fact_incremental_refresh fact_transactions fact_transactions_by_currency
    flow_metrics flow_run_summary flow_status_feed governed_users heavy_reversal_merchants
    late_arrival_profile latest_activity layer_reconciliation log_levels_by_status mask_pii
    merchant_daily_metrics merchant_history merchant_peer_outliers merchant_rolling_risk
    message_status_pairs normalize_text over_reversed_payments parse_dates quarantine_summary
    recover_corrected_transactions reference_chain_roots rejected_by_table repeated_charges
    reversal_matching reversal_rings risk_kpis risk_kpis_incremental_merge risk_score
    row_filter_users row_reports_by_message rows_by_minute segment_channel_report
    shared_identity_clusters standardize_country star_integrity_check star_monthly_rollup
    star_row_counts top_risk_merchants transactions_merchant_asof transactions_upsert_latest
    unreferenced_reversal_matching user_reversal_risk users_change_feed users_merge_extracts
    volume_by_layer blocked_merchant_payments flow_failure_causes flow_freshness
    merchant_net_settlement quarantine_resolution resent_files reversal_maturity severity_backtest
    dashboard_refresh publish_protected_tables severity_fraud_recall
""".split()

# Alternative implementations, mapped to the reference SQL query they must match.
EQUIVALENT_QUERIES = {
    "layer_sink_roundtrip": "curated_merchants",
    "star_refresh": "star_row_counts",
    "stream_anomaly_alerts": "anomaly_alerts",
    "stream_dedup": "curated_transactions",
    "stream_flow_health": "hourly_flow_health",
    "stream_reversal_matching": "reversal_pairs",
    "stream_risk_kpis": "risk_kpis",
}

# Expected ordering of sorted reports, as (sort columns, descending).
SORT_ORDERS = {
    "daily_ingestion_trend": (["fecha_ejecucion", "filas_procesadas"], True),
    "flow_failure_causes": (["incidents"], True),
    "flow_status_feed": (["timestamp"], True),
    "latest_activity": (["segundo"], True),
    "quarantine_summary": (["cantidad_registros"], True),
    "rejected_by_table": (["total_rechazados"], True),
    "star_refresh": (["vista"], False),
    "star_row_counts": (["vista"], False),
    "volume_by_layer": (["capa"], False),
}

ACTIVE_COUNT_COLUMNS = ("merchants_activos", "usuarios_activos")


@pytest.fixture(scope="module")
def rows_of(spark, archive, request):
    """Yield a lookup of records by query name, prefetching selected queries in a thread pool."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    pool = ThreadPoolExecutor(4)

    @cache
    def submit_query(name: str) -> Future:
        return pool.submit(lambda: records(QUERIES[name](spark, archive)))

    for case in cases:
        if "name" in case:
            submit_query(case["name"])
    yield lambda name: submit_query(name).result()
    pool.shutdown(cancel_futures=True)


def is_recent(timestamp: datetime) -> bool:
    return abs(datetime.now(timezone.utc) - timestamp) < timedelta(minutes=10)


@pytest.mark.parametrize(
    ("name", "statement", "estimated"),
    [
        ("channel_summary", "exact_channel_summary", ACTIVE_COUNT_COLUMNS),
        ("stream_channel_summary", "exact_channel_summary", ACTIVE_COUNT_COLUMNS),
        ("active_entities_approx", "exact_active_entities", ACTIVE_COUNT_COLUMNS),
        ("raw_column_profile", "exact_column_profile", ["distinct_estimate"]),
    ],
)
def test_estimates_are_close_to_exact_counts(
    rows_of, archive, name, statement, estimated
):
    rows = rows_of(name)
    assert_approx_records(rows, run_duckdb_query(archive, statement), *estimated)


def test_approx_quantiles_are_within_rank_tolerance(rows_of, archive):
    amounts_by_group = defaultdict(list)
    for row in run_duckdb_query(archive, "curated_transactions"):
        amounts_by_group[row["currency"], row["channel"]].append(row["amount"])
    rows = rows_of("amount_quantiles_approx")
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        amounts = sorted(amounts_by_group[row["currency"], row["channel"]])
        size = len(amounts)
        assert row["total_transactions"] == size
        for threshold in (1000, 5000):
            assert row[f"over_{threshold}"] == sum(
                amount > threshold for amount in amounts
            )
        for percentile in (50, 90, 99):
            ranks = [
                n
                for n, amount in enumerate(amounts, 1)
                if amount == row[f"p{percentile}"]
            ]
            assert (
                min(abs(n - size * percentile / 100) for n in ranks) <= 0.001 * size + 1
            )


def test_anomalies_include_run_timestamp(rows_of, archive):
    rows = rows_of("anomalies")
    assert_same_records(
        without(rows, "detected_at"), run_duckdb_query(archive, "anomalies")
    )
    assert all(is_recent(row["detected_at"]) for row in rows)


def test_audit_columns_are_identical_across_rows(rows_of, archive):
    rows = rows_of("audit_columns")
    audit_cols = ("_source_name", "_processed_timestamp")
    assert_same_records(
        without(rows, *audit_cols), run_duckdb_query(archive, "curated_merchants")
    )
    ((source, processed_at),) = {
        tuple(row[name] for name in audit_cols) for row in rows
    }
    assert source == "merchants" and is_recent(processed_at)


def test_quarantine_masks_pii_in_original_record(rows_of, archive):
    rows = rows_of("quarantine_masked")
    assert_same_records(
        without(rows, "registro_original"),
        run_duckdb_query(archive, "quarantine_masked"),
    )
    for row in rows:
        original = json.loads(row["registro_original"])
        assert [original[name] for name in PII_COLUMNS] == [MASK] * 4
        assert original["_source_system"] == original["fuente_origen"] == "users"


def test_bounded_dedup_emits_first_arrival_and_drops_duplicates_within_an_hour(
    rows_of, archive
):
    arrivals_by_id = defaultdict(list)
    for row in read_archive_records(archive, "raw_transactions"):
        arrivals_by_id[row["transaction_id"]].append(row["_ingestion_date"])
    del arrivals_by_id[None]
    rows = rows_of("stream_dedup_bounded_state")
    assert sorted(row["transaction_id"] for row in rows) == sorted(arrivals_by_id)
    for row in rows:
        arrival_times = sorted(arrivals_by_id[row["transaction_id"]])
        eligible_times = arrival_times[:1]
        for time in arrival_times:
            if time - eligible_times[-1] >= timedelta(hours=1):
                eligible_times.append(time)
        assert (row["copies"], row["first_passed"]) == (
            len(arrival_times),
            arrival_times[0],
        )
        assert 1 <= row["passed"] <= len(eligible_times)
