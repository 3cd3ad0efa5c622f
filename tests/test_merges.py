"""Tests that batch merges are idempotent and independent of batch boundaries."""

from __future__ import annotations

from datetime import date
from operator import itemgetter

from pyspark.sql import functions as F

from backflow import tables
from backflow.entities import MERCHANTS, TRANSACTIONS
from backflow.jobs import history, maintenance
from backflow.jobs.star import refresh_fact
from backflow.operators.observability import get_load_metrics
from backflow.operators.risk import ADDITIVE_METRICS, KPI_KEYS
from backflow.plans.history import withdraw_bad_delivery
from backflow.sources.archive import Archive
from backflow.sources.replay import in_deliveries
from tests.support import (
    assert_same_records,
    at,
    records,
    run_duckdb_query,
    read_archive_records,
    write_archive,
)


def split_into_three_batches(raw) -> list:
    """Split raw rows by ingestion time, with the first boundary between loads minutes apart."""
    ingested_at = F.col("_ingestion_date")
    filters = [
        ingested_at < at(0.5),
        ingested_at.between(at(0.5), at(168)),
        ingested_at > at(168),
    ]
    return [raw.where(condition) for condition in filters]


def test_deliveries_contain_each_row_once_and_keep_equal_timestamps_together(
    spark, awkward
):
    raw_df = Archive(spark, awkward).raw(TRANSACTIONS)
    batches = [
        records(batch_df) for batch_df in in_deliveries(raw_df, "_ingestion_date", 7)
    ]
    assert_same_records([row for batch in batches for row in batch], records(raw_df))
    times = [
        time
        for batch in batches
        for time in sorted({row["_ingestion_date"] for row in batch})
    ]
    assert times == sorted(set(times))


def test_replaying_old_rows_leaves_history_unchanged(spark, awkward, warehouse):
    merges = [
        (TRANSACTIONS, history.merge_latest_transactions),
        (MERCHANTS, history.merge_merchant_history),
    ]
    for entity, merge in merges:
        raw_df = Archive(spark, awkward).raw(entity)
        for batch_id, batch_df in enumerate(
            [*split_into_three_batches(raw_df), raw_df]
        ):
            merge(warehouse, batch_df, batch_id)
    latest_df = warehouse.read(tables.LATEST_TRANSACTIONS).drop("first_stored_at")
    assert_same_records(
        records(latest_df), run_duckdb_query(awkward, "transactions_upsert_latest")
    )
    history_df = warehouse.read(tables.MERCHANT_HISTORY)
    assert_same_records(
        records(history_df), run_duckdb_query(awkward, "merchant_history")
    )


def test_risk_score_merge_is_idempotent_and_matches_full_recompute(
    spark, awkward, warehouse
):
    raw_df = Archive(spark, awkward).raw(TRANSACTIONS)
    prior_df = raw_df.limit(0)
    for batch_id, df in enumerate(split_into_three_batches(raw_df)):
        reports = []
        for _ in range(2):
            new_df = maintenance.append_new_records(
                warehouse, df, prior_df, TRANSACTIONS, batch_id
            )
            reports.append(
                records(maintenance.merge_risk_scores(warehouse, new_df, batch_id))
            )
        assert_same_records(*reports)
        prior_df = prior_df.union(df)
    assert_same_records(
        records(warehouse.read(tables.RISK_SCORES)),
        run_duckdb_query(awkward, "risk_score"),
    )


def test_fact_refresh_is_idempotent(spark, awkward, warehouse):
    warehouse.store(tables.SILVER_TRANSACTIONS, Archive(spark, awkward).transactions())
    for partition_dates in (None, [date(2025, 1, 1), date(1999, 1, 1)], []):
        refresh_fact(warehouse, partition_dates)
    fact_df = warehouse.read(tables.FACT_TRANSACTIONS)
    assert_same_records(
        records(fact_df), run_duckdb_query(awkward, "fact_transactions")
    )


def test_each_load_is_logged_once(spark, awkward, warehouse):
    raw_tables = Archive(spark, awkward).raw_tables()
    for _ in range(2):
        maintenance.rebuild_silver(warehouse, raw_tables)
        maintenance.log_silver_loads(warehouse, raw_tables)
    metrics_df = get_load_metrics(warehouse.read(tables.EVENT_LOG))
    assert_same_records(records(metrics_df), run_duckdb_query(awkward, "flow_metrics"))


def test_delivery_withdrawal_reports_kpi_changes(spark, awkward, tmp_path):
    delivery_date = date(2025, 1, 1)
    raw_rows = read_archive_records(awkward, "raw_transactions")
    remaining = [
        row for row in raw_rows if row["_ingestion_date"].date() != delivery_date
    ]
    before, after = (
        {
            itemgetter(*KPI_KEYS)(row): row
            for row in run_duckdb_query(archive, "risk_score")
        }
        for archive in (awkward, write_archive(tmp_path, raw_transactions=remaining))
    )
    expected = []
    metric_columns = (*ADDITIVE_METRICS, "tasa_reversa", "score_riesgo")
    for key in before | after:
        old, new = before.get(key, {}), after.get(key, {})
        if any(old.get(name) != new.get(name) for name in ADDITIVE_METRICS):
            row = {name: new.get(name) for name in metric_columns}
            row["change_type"] = (
                "update" if old and new else "insert" if new else "delete"
            )
            row["old_transactions"] = old.get("total_transactions")
            row["old_amount"] = old.get("total_amount")
            row["old_score_riesgo"] = old.get("score_riesgo")
            expected.append(dict(zip(KPI_KEYS, key)) | row)
    assert {row["change_type"] for row in expected} == {"insert", "update", "delete"}
    assert_same_records(
        records(withdraw_bad_delivery(spark, awkward, delivery_date)), expected
    )
