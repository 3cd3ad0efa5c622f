"""Test query plan efficiency and task balance when one hot key holds a third of the rows."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from backflow.operators import combine
from backflow.plans import discover_queries
from tests.support import (
    assert_same_records,
    merchant,
    get_physical_plan,
    records,
    make_reversal,
    settings,
    make_transaction,
    user,
    without,
    write_archive,
)
from tests.workload import simulate_large_cluster, measure_workloads

QUERIES = discover_queries()
NUM_ROWS = 36_000
STATUSES = ("activo", "inactivo", "suspendido")

SKEW_PRONE_QUERIES = """
    risk_kpis fact_transactions_by_currency duplicate_conflicts recover_corrected_transactions
    quarantine_resolution transactions_merchant_asof reversal_matching over_reversed_payments
    unreferenced_reversal_matching repeated_charges reference_chain_roots user_reversal_risk
    merchant_rolling_risk shared_identity_clusters stream_dedup blocked_merchant_payments
    late_arrival_profile stream_anomaly_alerts merchant_history
""".split()


def test_curation_shuffles_once_after_partial_deduplication(spark, typical):
    plan = get_physical_plan(QUERIES["merchant_daily_metrics"](spark, typical))
    assert (
        plan.count("Exchange") == 2
    ), "one shuffle to deduplicate and one to aggregate"
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)
    assert re.search(r"Exchange .*\n.*partial_sum", plan)
    assert plan.count("regexp_replace(amount") == 1
    assert "source_file" not in plan


def test_log_reports_push_down_filter_and_parse_json_once(spark, typical):
    plan = get_physical_plan(QUERIES["rejected_by_table"](spark, typical))
    assert "EqualTo(event_type,flow_progress)" in plan
    assert (
        "ReadSchema: struct<origin:struct<flow_name:string>,details:string,event_type"
        in plan
    )
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_distributes_hot_key_without_aqe(spark, monkeypatch, how):
    monkeypatch.setattr(combine, "ROWS_PER_PART", 10)
    monkeypatch.setattr(combine, "MAX_SALTED_KEYS", 2)
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN id % 50 END AS key"
    df = spark.range(3000).selectExpr(key_expr, "id")
    counts_df = df.groupBy("key", (F.col("id") % 4).alias("kind")).count()
    lookup_df = counts_df.where("key IS DISTINCT FROM 7")
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        joined_df = combine.salted_join(df, lookup_df, ["key"], "count", how)
        actual = records(joined_df.withColumn("task", F.spark_partition_id()))
    assert_same_records(
        without(actual, "task"), records(df.join(lookup_df, "key", how))
    )
    assert max(Counter(row["task"] for row in actual).values()) < len(actual) / 4


def make_skewed_transaction(index: int) -> dict:
    """Build a row of skewed data: a third share one ID, another third one account and day."""
    transaction_id = f"T{index}"
    amount = f"{1 + index / 100:.2f}"
    if index % 3 == 0:
        return make_transaction(
            "hot", index % 50, amount=amount if index % 50 < 25 else "0"
        )
    if index % 3 == 1:
        make_row = make_reversal if index % 2 else make_transaction
        return make_row(transaction_id, hour=index / 1000, amount=amount)
    day = f"2025-01-{1 + index % 28:02d}"
    party_ids = {"user_id": f"U{index}", "merchant_id": f"M{index % 999}"}
    return make_reversal(
        transaction_id, "hot", index % 50, transaction_date=day, **party_ids
    )


@pytest.fixture(scope="module")
def workloads(spark, tmp_path_factory):
    """Return workload metrics for each skew-prone query run against a skewed archive."""
    archive_dir = tmp_path_factory.mktemp("lopsided")
    write_archive(
        archive_dir,
        raw_transactions=[make_skewed_transaction(n) for n in range(NUM_ROWS)],
        raw_merchants=[
            *(merchant(f"M{n}") for n in range(999)),
            *(
                merchant("M1", n / 240, status=STATUSES[n % 3])
                for n in range(NUM_ROWS // 3)
            ),
        ],
        raw_users=[
            user(f"U{n}", phone=None if n % 3 else "shared") for n in range(NUM_ROWS)
        ],
    )
    for file in archive_dir.iterdir():
        pq.write_table(pq.read_table(file), file, row_group_size=NUM_ROWS // 48)
    session = simulate_large_cluster(spark)

    def run_query(name: str) -> None:
        QUERIES[name](session, str(archive_dir)).write.format("noop").mode(
            "append"
        ).save()

    return measure_workloads(
        session, {name: partial(run_query, name) for name in SKEW_PRONE_QUERIES}
    )


@pytest.mark.parametrize("name", SKEW_PRONE_QUERIES)
def test_no_single_task_reads_all_rows_of_hot_key(workloads, name):
    assert 0 < workloads[name].largest_task < NUM_ROWS / 3 / 2
