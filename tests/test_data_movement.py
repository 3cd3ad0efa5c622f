"""Tests that jobs avoid unnecessary shuffles and writes. All test data is synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from backflow import tables
from backflow.entities import ENTITIES, TRANSACTIONS
from backflow.jobs import maintenance
from backflow.jobs.maintenance import rebuild_silver
from backflow.jobs.star import refresh_fact
from backflow.operators import audits, combine
from backflow.operators.dedup import deduplicate
from backflow.operators.watchlists import detect_severity_changes
from backflow.plans import discover_queries
from backflow.sources import revisions
from backflow.sources.archive import Archive
from backflow.sources.warehouse import Warehouse
from backflow.streaming import silver
from tests.support import (
    assert_same_records,
    get_physical_plan,
    records,
    run_duckdb_query,
    make_transaction,
    values,
    write_archive,
)
from tests.workload import measure_workloads

QUERIES = discover_queries()
NUM_ROWS = 10_000


@pytest.fixture(scope="module")
def traffic(spark, tmp_path_factory):
    """Archive four days of payments with 1% duplicates, with automatic broadcast joins disabled."""

    def make_payment(index: int, hour: int) -> dict:
        day = f"2025-01-0{1 + index % 4}"
        return make_transaction(
            f"T{index}", hour, merchant_id=f"M{index % 25}", transaction_date=day
        )

    rows = [make_payment(n, n % 97) for n in range(NUM_ROWS)] + [
        make_payment(n, 99) for n in range(NUM_ROWS // 100)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    archive_dir = write_archive(
        tmp_path_factory.mktemp("traffic"), raw_transactions=rows
    )
    return Archive(session, archive_dir)


def measure_step(spark, step):
    return measure_workloads(spark, {"step": step})["step"]


def make_risk_scores(spark, num_merchants: int, measure_value: int):
    """Build one ``risk_scores`` row per merchant, with every measure set to ``measure_value``."""
    measures = (
        """total_transactions total_amount monto_aprobado avg_amount total_reversas
        tasa_reversa score_riesgo""".split()
    )
    key_exprs = (
        "id AS merchant_id",
        "NULL AS channel",
        "'PEN' AS currency",
        "DATE'2025-01-01' AS fecha",
    )
    return spark.range(num_merchants).selectExpr(
        *key_exprs, *(f"{measure_value} AS {name}" for name in measures)
    )


def test_table_written_once_is_compressed_and_read_without_shuffle(spark, warehouse):
    table = warehouse.table(tables.RISK_SCORES)
    table.revise(make_risk_scores(spark, 3, 1), 0)
    assert "Exchange" not in get_physical_plan(table.read())
    (file,) = table.read().inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    table.replace(make_risk_scores(spark, 3, 1))
    table.revise(make_risk_scores(spark, 1, 2), 0)
    assert values(table.read(), "total_transactions") == [1, 1, 2]


def test_large_table_read_shuffles_only_hashes_and_revised_rows(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(tables.RISK_SCORES)
    table.revise(make_risk_scores(spark, NUM_ROWS, 1), 0)
    table.revise(make_risk_scores(spark, 10, 2), 1)
    baseline_metrics = measure_step(spark, table.read().collect)
    monkeypatch.setattr(revisions, "LARGE_TABLE_BYTES", 0)
    assert (
        values(table.read(), "total_transactions") == [1] * (NUM_ROWS - 10) + [2] * 10
    )
    assert (
        measure_step(spark, table.read().collect).shuffled_bytes
        < 0.8 * baseline_metrics.shuffled_bytes
    )


@pytest.mark.parametrize("words", [1, 64, combine.BITMAP_WORDS])
def test_few_copies_optimization_matches_default_deduplication(
    spark, monkeypatch, words
):
    monkeypatch.setattr(combine, "BITMAP_WORDS", words)
    df = spark.range(2000).selectExpr(
        "nullif(id % 1700, 5) AS key", "id % 7 % 2 AS at", "id"
    )
    df = df.union(df.where("id % 100 = 0"))
    actual_df = deduplicate(df, ["key"], arrival="at", few_copies=True)
    assert_same_records(
        records(actual_df), records(deduplicate(df, ["key"], arrival="at"))
    )


def test_ledger_does_not_shuffle_days_without_anomalies(traffic):
    warehouse = Warehouse.scratch(traffic.spark)
    warehouse.store(tables.SILVER[TRANSACTIONS.name], traffic.transactions())
    specs = *tables.SILVER.values(), tables.QUARANTINE, tables.ANOMALIES
    table_dfs = {spec.name: warehouse.read(spec) for spec in specs}
    table_dfs |= {
        f"bronze_{e.name}": warehouse.bronze(e.name).table().read() for e in ENTITIES
    }
    table_dfs["anomalies"] = traffic.spark.sql(
        "SELECT 'M0' AS merchant_id, 'web' AS channel, DATE'2025-01-01' AS fecha"
    )
    ledger_df = audits.bronze_ledger(
        table_dfs, warehouse.read(tables.FACT_TRANSACTIONS)
    )
    assert measure_step(traffic.spark, ledger_df.collect).shuffled < NUM_ROWS / 10
    assert sum(values(ledger_df, "flagged_rows")) == NUM_ROWS / 100


def test_fact_refresh_shuffles_once_and_writes_one_file_per_day(traffic):
    warehouse = Warehouse.scratch(traffic.spark)
    warehouse.store(tables.SILVER_TRANSACTIONS, traffic.transactions())
    assert (
        measure_step(traffic.spark, lambda: refresh_fact(warehouse)).shuffled
        < 1.2 * NUM_ROWS
    )
    fact_df = warehouse.read(tables.FACT_TRANSACTIONS)
    assert (fact_df.count(), len(fact_df.inputFiles())) == (NUM_ROWS, 4)


@pytest.mark.parametrize(
    ("per_slice", "per_part"), [(100, 10), (100, 5000), (5000, 10)]
)
def test_salted_join_matches_plain_left_join(spark, monkeypatch, per_slice, per_part):
    monkeypatch.setattr(combine, "ROWS_PER_SLICE", per_slice)
    monkeypatch.setattr(combine, "ROWS_PER_PART", per_part)
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN id % 50 END AS key",
        "date_from_unix_date(nullif(int(id % 7), 0)) AS day",
        "id % 2100 AS id",
    )
    join_keys = ["key", "day"]
    counts_df = df.groupBy(*join_keys, (df.id % 4).alias("kind")).count()
    lookup_df = counts_df.where("key IS DISTINCT FROM 7").withColumn(
        "kind", counts_df.kind % 2
    )
    actual_df = combine.salted_join_by_day(df, lookup_df, join_keys, "count", "day")
    assert_same_records(
        records(actual_df), records(df.join(lookup_df, join_keys, "left").drop("count"))
    )


def test_stream_writes_one_silver_file_per_small_daily_partition(traffic):
    silver_df = QUERIES["stream_dedup"](traffic.spark, traffic.folder, runs=1)
    assert (silver_df.count(), len(silver_df.inputFiles())) == (NUM_ROWS, 4)


def test_large_batch_deduplication_matches_reference(spark, awkward, monkeypatch):
    monkeypatch.setattr(silver, "LARGE_BATCH_ROWS", 0)
    silver_df = QUERIES["stream_dedup"](spark, awkward)
    assert_same_records(
        records(silver_df), run_duckdb_query(awkward, "curated_transactions")
    )


def test_large_initial_load_uses_more_state_partitions(traffic, monkeypatch):
    monkeypatch.setattr(silver, "ENTRIES_PER_STATE_PARTITION", NUM_ROWS // 6)
    session = traffic.spark
    warehouse = Warehouse.scratch(traffic.spark)
    original_partitions = session.conf.get("spark.sql.shuffle.partitions")
    warehouse.bronze(TRANSACTIONS.name).adopt(traffic.raw(TRANSACTIONS), 0)
    assert silver.deduplicate_within_window(warehouse, TRANSACTIONS).written == NUM_ROWS
    checkpoint = warehouse.table(
        silver.get_deduplicated_table_spec(TRANSACTIONS)
    ).checkpoint
    assert values(
        session.read.format("state-metadata").load(checkpoint), "numPartitions"
    ) == [12]
    assert session.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_feeds_share_daily_files_and_preserve_lineage(traffic, monkeypatch):
    monkeypatch.setattr(silver, "LARGE_BATCH_ROWS", 0)
    warehouse = Warehouse.scratch(traffic.spark)
    raw_df = traffic.raw(TRANSACTIONS)
    is_wallet = raw_df.transaction_id.endswith("7")
    wallet_df = raw_df.withColumns(
        {"_source_system": F.lit("wallet"), "_metadata": F.lit("its own")}
    )
    warehouse.bronze(TRANSACTIONS.name).adopt(raw_df.where(~is_wallet), 0)
    warehouse.bronze("wallet").adopt(
        wallet_df.withColumnRenamed("transaction_id", "id"), 0
    )
    silver.update_silver(warehouse, TRANSACTIONS, {"wallet": {"transaction_id": "id"}})
    lineage_df = warehouse.read(silver.get_lineage_table_spec(TRANSACTIONS))
    assert (lineage_df.count(), len(lineage_df.inputFiles())) == (NUM_ROWS, 4)
    assert lineage_df.where("_source_system = 'wallet'").count() == NUM_ROWS / 10


def test_large_archive_file_import_is_split_across_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    split_conf = {"spark.sql.files.maxPartitionBytes": "8k"}
    monkeypatch.setattr(maintenance, "_SHORT_TASKS", split_conf)
    archive_dir = write_archive(
        tmp_path, raw_transactions=[make_transaction(f"T{n}") for n in range(NUM_ROWS)]
    )
    path = f"{archive_dir}/raw_transactions.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=1000)
    raw_df = Archive(spark, archive_dir).raw(TRANSACTIONS)
    maintenance.import_bronze(warehouse, {TRANSACTIONS.name: raw_df}, 0)
    bronze_df = warehouse.bronze(TRANSACTIONS.name).table().read()
    assert_same_records(records(bronze_df), records(raw_df))
    assert len(bronze_df.inputFiles()) > 5
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_alerts_sort_only_groups_with_reversals(traffic):
    warehouse = Warehouse.scratch(traffic.spark)
    transaction_type = F.when(F.col("transaction_id") == "T0", "reversa").otherwise(
        "pago"
    )
    df = traffic.transactions().withColumn("transaction_type", transaction_type)
    silver_df = warehouse.store(tables.SILVER_TRANSACTIONS, df)
    alerts = []

    def collect_alerts() -> None:
        alerts.extend(
            detect_severity_changes(
                warehouse.read(tables.ALERT_TALLIES), silver_df
            ).collect()
        )

    assert measure_step(traffic.spark, collect_alerts).shuffled < NUM_ROWS / 10
    severity_changes = sorted(
        (alert.total_transactions, alert.severidad) for alert in alerts
    )
    assert severity_changes == [
        (2, "CRITICA"),
        (4, "ALTA"),
        (7, "MEDIA"),
        (21, "NORMAL"),
    ]


def test_silver_rebuild_shuffles_unique_rows_only_once(traffic):
    warehouse = Warehouse.scratch(traffic.spark)
    table = warehouse.table(tables.SILVER_TRANSACTIONS)
    baseline_metrics = measure_step(
        traffic.spark, lambda: table.replace(traffic.transactions())
    )
    expected = records(table.read())
    rebuild_metrics = measure_step(
        traffic.spark, lambda: rebuild_silver(warehouse, traffic.raw_tables())
    )
    assert rebuild_metrics.shuffled_bytes < 0.8 * baseline_metrics.shuffled_bytes
    assert_same_records(records(table.read()), expected)


def test_fact_build_from_raw_shuffles_each_hash_and_row_once(traffic):
    build_fact = QUERIES["fact_transactions"]
    metrics = measure_step(
        traffic.spark, lambda: build_fact(traffic.spark, traffic.folder)
    )
    assert NUM_ROWS < metrics.shuffled < 2.3 * NUM_ROWS
