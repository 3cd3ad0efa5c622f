"""Test that incremental flows match batch results regardless of arrival pattern or failures."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest

from backflow import tables
from backflow.entities import MERCHANTS, TRANSACTIONS
from backflow.session import run_concurrently
from backflow.sources.archive import Archive
from backflow.sources.replay import in_deliveries
from backflow.sources.table import Table
from backflow.sources.warehouse import Warehouse
from backflow.streaming import gold, monitors, silver
from backflow.streaming.runner import RowCounts
from tests.support import (
    assert_same_records,
    at,
    create_df,
    inject_failure,
    merchant,
    records,
    make_reversal,
    run_duckdb_query,
    make_transaction,
    values,
    without,
)

update_silver_transactions = partial(silver.update_silver, entity=TRANSACTIONS)

SILVER_DOWNSTREAM_FLOWS = [
    gold.update_risk_kpis,
    gold.update_anomalies,
    gold.update_channel_summary,
    monitors.emit_alerts,
    monitors.pair_reversals,
]


@pytest.fixture
def deliver(spark, warehouse):
    """Return a function that appends raw transactions to bronze as a new batch."""
    batch_ids = iter(range(100))

    def append_batch(*rows) -> None:
        raw_df = create_df(spark, "raw_transactions", rows)
        warehouse.bronze(TRANSACTIONS.name).adopt(raw_df, next(batch_ids))

    return append_batch


@pytest.fixture(scope="module")
def survivor(spark, awkward):
    """Load a warehouse in three runs. In the second, each flow fails after writing and is rerun."""
    archive = Archive(spark, awkward)
    warehouse = Warehouse.scratch(spark)
    warehouse.store(tables.SILVER_MERCHANTS, archive.merchants())
    batches = zip(
        in_deliveries(archive.raw(TRANSACTIONS), "_ingestion_date", 3),
        in_deliveries(archive.event_log(), "sequence", 3),
    )
    stages = [
        ("append", [update_silver_transactions, silver.update_quarantine]),
        ("merge", [gold.update_channel_summary, gold.update_flow_health]),
        (
            "append",
            [gold.update_risk_kpis, monitors.emit_alerts, monitors.pair_reversals],
        ),
        ("replace_partitions", [gold.update_anomalies]),
    ]
    for batch_id, (transactions_df, events_df) in enumerate(batches):
        warehouse.bronze(TRANSACTIONS.name).adopt(transactions_df, batch_id)
        warehouse.table(tables.EVENT_LOG).append(events_df, batch_id)
        for write_method, flows in stages:
            steps = [partial(flow, warehouse) for flow in flows]
            if batch_id == 1:
                with inject_failure(Table, write_method, after=True):
                    run_concurrently(spark, steps)
            run_concurrently(spark, steps)
    return warehouse


@pytest.mark.parametrize(
    ("spec", "statement"),
    [
        (tables.SILVER_TRANSACTIONS, "curated_transactions"),
        (tables.RISK_KPIS, "risk_kpis"),
        (tables.ANOMALY_ALERTS, "anomaly_alerts"),
        (tables.REVERSAL_PAIRS, "reversal_pairs"),
        (tables.FLOW_HEALTH, "hourly_flow_health"),
    ],
)
def test_replayed_batch_does_not_lose_or_duplicate_rows(
    survivor, awkward, spec, statement
):
    assert_same_records(
        records(survivor.read(spec)), run_duckdb_query(awkward, statement)
    )


def test_incremental_anomalies_match_full_recompute(survivor, awkward):
    actual = without(records(survivor.read(tables.ANOMALIES)), "detected_at")
    assert_same_records(actual, run_duckdb_query(awkward, "anomalies"))


def test_last_anomaly_is_removed_when_day_returns_to_normal(warehouse, deliver):
    severities_per_run = []
    for rows in (
        [make_reversal("R")],
        [make_transaction(f"T{n}", 1) for n in range(30)],
    ):
        deliver(*rows)
        for flow in (
            update_silver_transactions,
            gold.update_risk_kpis,
            gold.update_anomalies,
        ):
            flow(warehouse)
        severities_per_run.append(values(warehouse.read(tables.ANOMALIES), "severidad"))
    assert severities_per_run == [["CRITICA"], []]


def test_run_without_new_data_writes_nothing(survivor):
    for flow in (
        update_silver_transactions,
        silver.update_quarantine,
        gold.update_flow_health,
        *SILVER_DOWNSTREAM_FLOWS,
    ):
        assert flow(survivor) == RowCounts()


def test_dedup_keys_never_expire_even_if_first_record_was_invalid(warehouse, deliver):
    deliver(
        make_transaction("kept"),
        make_transaction("kept", amount="9"),
        make_transaction("bad", amount="0"),
    )
    assert update_silver_transactions(warehouse) == RowCounts(
        1, dropped=1, failed_rules=Counter(monto_positivo=1)
    )
    deliver(
        make_transaction("kept", 9000),
        make_transaction("bad", 9000),
        make_transaction("new", 9000),
    )
    assert update_silver_transactions(warehouse) == RowCounts(written=1)
    silver_df = warehouse.read(tables.SILVER_TRANSACTIONS)
    assert values(silver_df, "transaction_id", "amount") == [("kept", 10), ("new", 10)]


def test_windowed_dedup_drops_duplicates_and_evicts_expired_keys(
    spark, warehouse, deliver
):
    batches = [
        [make_transaction("old", 0), make_transaction("recent", 9.9)],
        [
            make_transaction("old", 10),
            make_transaction("recent", 10.89),
            make_transaction("last", 50),
        ],
    ]
    for rows in batches:
        deliver(*rows)
        silver.deduplicate_within_window(warehouse, TRANSACTIONS)
    table = warehouse.table(silver.get_deduplicated_table_spec(TRANSACTIONS))
    actual = values(table.read(), "transaction_id", "_ingestion_date")
    assert actual == [
        ("last", at(50)),
        ("old", at(0)),
        ("old", at(10)),
        ("recent", at(9.9)),
    ]
    state_df = (
        spark.read.format("statestore")
        .load(table.checkpoint)
        .select("key.transaction_id")
    )
    assert set(values(state_df, "transaction_id")) == {"last"}


def test_late_arriving_merchant_name_is_backfilled_in_kpis(spark, warehouse, deliver):
    deliver(make_transaction("T1"))
    update_silver_transactions(warehouse)
    gold.update_risk_kpis(warehouse)
    assert values(warehouse.read(tables.RISK_KPIS), "merchant_name") == [None]
    warehouse.bronze(MERCHANTS.name).adopt(
        create_df(spark, "raw_merchants", [merchant("M1")]), 0
    )
    silver.update_silver(warehouse, MERCHANTS)
    gold.update_risk_kpis(warehouse)
    kpis_df = warehouse.read(tables.RISK_KPIS)
    assert values(kpis_df, "merchant_name", "total_transactions") == [("Shop", 1)]


def test_reversals_match_payments_across_runs_up_to_exactly_one_week(
    warehouse, deliver
):
    batches = [
        [make_transaction("P1"), make_reversal("ahead", "P2")],
        [
            make_reversal("in_time", "P1", 168),
            make_reversal("late", "P1", 168.001),
            make_transaction("P2", 168),
        ],
    ]
    for rows in batches:
        deliver(*rows)
        update_silver_transactions(warehouse)
        monitors.pair_reversals(warehouse)
    pairs = values(
        warehouse.read(tables.REVERSAL_PAIRS), "reversal_id", "payment_id", "matched_at"
    )
    assert pairs == [("ahead", "P2", at(168)), ("in_time", "P1", at(168))]
