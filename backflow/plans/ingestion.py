"""Ingestion and medallion pipeline runs over the archived landing files.

The archive stores each file as a row. These queries first restore the files to directories in
shared scratch storage, so that ingestion reads real files as it does in production.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backflow import tables
from backflow.entities import ENTITIES, MERCHANTS, TRANSACTIONS, USERS
from backflow.jobs import layers
from backflow.jobs.maintenance import import_bronze
from backflow.jobs.run_log import logged_run
from backflow.jobs.settings import Settings
from backflow.jobs.star import get_star_tables
from backflow.operators import audits, intake
from backflow.operators.combine import union_all, union_labelled
from backflow.session import (
    create_literal_df,
    new_scratch_database_name,
    new_scratch_path,
)
from backflow.sources.archive import Archive
from backflow.sources.bronze import Bronze
from backflow.sources.manifest import Source
from backflow.sources.replay import DEFAULT_NUM_DELIVERIES, LandingReplay
from backflow.sources.warehouse import Warehouse
from backflow.streaming.ingest import ingest
from backflow.streaming.silver import get_lineage_table_spec


def _make_source(name: str, file_format: str, **options: bool) -> Source:
    entry = {
        "source_name": name,
        "source_path": f"landing/{name}/",
        "file_format": file_format,
    }
    return Source.from_entry(entry | options)


TRANSACTION_SOURCE = _make_source("transactions", "csv")
USER_SOURCE = _make_source("users", "text")
MERCHANT_SOURCE = _make_source("merchants", "json", multiline=True)
WALLET_SOURCE = _make_source("wallet", "json")

TRANSACTION_FEEDS = ("transactions", "wallet", "terminals")
LOSSLESS_SETTINGS = Settings(
    complete_quarantine=True, fact_by_currency=True, min_transactions=5
)


def _create_replay(
    spark: SparkSession, data_dir: str, sources: Sequence[Source]
) -> LandingReplay:
    return LandingReplay(Archive(spark, data_dir).table("landing_files"), sources)


def _ingest_source(
    spark: SparkSession, data_dir: str, source: Source, columns: Sequence[str]
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    ingest(warehouse, _create_replay(spark, data_dir, [source]).all_at_once(), source)
    return warehouse.bronze(source.name).select(columns)


def _ingest_all(spark: SparkSession, data_dir: str) -> list[Bronze]:
    """Ingest active sources and return their bronze tables, or one empty table if there are none."""
    sources = Archive(spark, data_dir).sources()
    warehouse = Warehouse.scratch(spark)
    with logged_run(warehouse, "ingest") as run:
        layers.update_bronze(
            run, _create_replay(spark, data_dir, sources).all_at_once()
        )
    return [warehouse.bronze(source.name) for source in sources or [TRANSACTION_SOURCE]]


def _create_entity_replay(spark: SparkSession, data_dir: str) -> LandingReplay:
    entity_names = {entity.name for entity in ENTITIES}
    sources = [
        source
        for source in Archive(spark, data_dir).sources()
        if source.name in entity_names
    ]
    return _create_replay(spark, data_dir, sources)


def _run_daily_jobs(
    spark: SparkSession, data_dir: str, runs: int, settings: Settings
) -> dict[str, DataFrame]:
    """Seed bronze from the archive, run the daily job per delivery and return its tables by name."""
    replay = _create_entity_replay(spark, data_dir)
    location = new_scratch_path(spark, "lake")
    warehouse = Warehouse.current(spark, location)
    import_bronze(warehouse, Archive(spark, data_dir).raw_tables(), "archive")
    for landing in replay.in_deliveries(runs):
        layers.run_daily(spark, landing, location, settings=settings)
    output_tables = [
        *layers.get_layer_tables(warehouse, replay.landing),
        *get_star_tables(warehouse),
    ]
    return {table.spec.name: table.read() for table in output_tables}


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction CSVs into bronze as strings, allowing reordered, new or missing columns."""
    return _ingest_source(
        spark, data_dir, TRANSACTION_SOURCE, [*TRANSACTIONS.columns, "terminal_id"]
    )


def ingest_delimited_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pipe-delimited user files into bronze as strings."""
    return _ingest_source(spark, data_dir, USER_SOURCE, [*USERS.columns, "language"])


def ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest merchant JSON into bronze as strings; a malformed document yields a row of nulls."""
    return _ingest_source(
        spark, data_dir, MERCHANT_SOURCE, [*MERCHANTS.columns, "verified"]
    )


def ingest_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest wallet JSON Lines into bronze as strings; a malformed line yields a row of nulls."""
    return _ingest_source(
        spark, data_dir, WALLET_SOURCE, [*TRANSACTIONS.columns, "app_build"]
    )


def lineage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested transaction's key with its ingestion time, file and source."""
    return _ingest_source(spark, data_dir, TRANSACTION_SOURCE, [TRANSACTIONS.key])


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every active source into its own bronze table and count records per file."""
    bronze_tables = _ingest_all(spark, data_dir)
    return union_all(
        intake.compute_file_totals(b.table().read(), b.columns()) for b in bronze_tables
    )


def ingest_discover_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and persist each active source's schema and report when each column first appeared."""
    inventories = {
        b.source_name: intake.build_column_inventory(
            b.table().read(), b.files(), b.columns()
        )
        for b in _ingest_all(spark, data_dir)
    }
    return union_labelled("source_name", inventories)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate landing files that were resent under a new path and so are ingested twice."""
    archive = Archive(spark, data_dir)
    return intake.resent_files(archive.table("landing_files"), archive.sources())


def stream_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transaction files with one run per day, and report what each run appended."""
    replay = _create_replay(spark, data_dir, [TRANSACTION_SOURCE])
    warehouse = Warehouse.scratch(spark)
    run_stats, total_records = [], 0
    for run_date in replay.day_by_day():
        appended_count = ingest(warehouse, replay.landing, TRANSACTION_SOURCE).written
        total_records += appended_count
        run_stats.append((run_date, appended_count, total_records))
    file_counts_df = intake.count_files_per_day(
        warehouse.bronze(TRANSACTION_SOURCE.name).table().read()
    )
    return (
        create_literal_df(
            spark, run_stats, "run_date date, records bigint, total_records bigint"
        )
        .join(file_counts_df, "run_date", "left")
        .select(
            "run_date", F.zeroifnull("files").alias("files"), "records", "total_records"
        )
    )


def stream_schema_evolution(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Ingest the user files over several runs and report the schema at each delivery."""
    replay = _create_replay(spark, data_dir, [USER_SOURCE])
    warehouse = Warehouse.scratch(spark)
    for landing in replay.in_deliveries(runs):
        ingest(warehouse, landing, USER_SOURCE)
    bronze = warehouse.bronze(USER_SOURCE.name)
    return intake.build_schema_history(
        bronze.table().read(), bronze.files(), replay.landing.arrivals, bronze.columns()
    )


def layer_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver merchants to a catalog table with comments and tags, then read it by name."""
    warehouse = Warehouse.scratch(spark)
    database = new_scratch_database_name()
    table = warehouse.table(tables.SILVER_MERCHANTS)
    table.replace(Archive(spark, data_dir).merchants())
    warehouse.register(database, [table])
    return spark.table(f"{database}.{table.spec.name}")


def files_to_risk_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh ten catalog tables from the landing files alone and return the risk KPIs."""
    landing = _create_entity_replay(spark, data_dir).all_at_once()
    location = new_scratch_path(spark, "lake")
    database = new_scratch_database_name()
    warehouse = layers.run_full_refresh(
        spark, landing, location, database, with_star=False
    )
    return warehouse.read(tables.RISK_KPIS)


def daily_ingestion_job(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Run the daily job per delivery on top of archived bronze; return its 15 tables' control totals."""
    return audits.compute_control_totals(
        _run_daily_jobs(spark, data_dir, runs, Settings())
    )


def daily_lossless_job(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Run the daily job with all rejected records quarantined, and reconcile every bronze row."""
    output_tables = _run_daily_jobs(spark, data_dir, runs, LOSSLESS_SETTINGS)
    return audits.bronze_ledger(
        output_tables, output_tables[LOSSLESS_SETTINGS.fact.name]
    )


def consolidate_transaction_feeds(
    spark: SparkSession, data_dir: str, feed_names: Sequence[str] = TRANSACTION_FEEDS
) -> DataFrame:
    """Consolidate archived transactions and the given feeds into one deduplicated silver table."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    sources = [source for source in archive.sources() if source.name in feed_names]
    feeds = {TRANSACTIONS.name: {}} | {
        s.name: s.sent_as(TRANSACTIONS.columns) for s in sources
    }
    import_bronze(warehouse, {TRANSACTIONS.name: archive.raw(TRANSACTIONS)}, "archive")
    layers.run_consolidation(
        warehouse, _create_replay(spark, data_dir, sources).all_at_once(), feeds
    )
    return warehouse.read(get_lineage_table_spec(TRANSACTIONS))
