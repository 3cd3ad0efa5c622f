"""Change data capture, upserts, SCD Type 2 history and incremental refreshes."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backflow import tables
from backflow.entities import MERCHANTS, TRANSACTIONS, USERS
from backflow.functions.times import is_in_dates
from backflow.jobs import history, layers, maintenance
from backflow.jobs.star import refresh_fact
from backflow.jobs.withdrawal import roll_back_delivery
from backflow.operators import changes, risk, star
from backflow.operators.combine import asof_join
from backflow.operators.curation import curate
from backflow.session import collect_distinct_dates
from backflow.sources.archive import Archive
from backflow.sources.manifest import LandingConfig
from backflow.sources.replay import in_deliveries
from backflow.sources.warehouse import Warehouse

KPI_MERGE_CUTOFF = datetime(2025, 1, 15, tzinfo=timezone.utc)
FACT_REFRESH_CUTOFF = datetime(2025, 1, 25, tzinfo=timezone.utc)
BAD_DELIVERY_DATE = date(2025, 1, 10)


def _split_transactions_at(
    archive: Archive, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split raw transactions into those ingested before ``cutoff`` and those at or after it."""
    raw_df = archive.raw(TRANSACTIONS)
    is_before_cutoff = F.col("_ingestion_date") < cutoff
    return raw_df.where(is_before_cutoff), raw_df.where(~is_before_cutoff)


def users_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of inserts, updates and deletes between consecutive user extracts."""
    changes_df = changes.build_change_feed(
        Archive(spark, data_dir).table("user_extracts"), USERS
    )
    return Warehouse.scratch(spark).store(tables.USER_CHANGES, changes_df)


def users_merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full user extracts, oldest first, and return the current users."""
    warehouse = Warehouse.scratch(spark)
    history.merge_user_extracts(
        warehouse, Archive(spark, data_dir).table("user_extracts")
    )
    return warehouse.read(tables.CURRENT_USERS)


def transactions_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transactions batch by batch, keeping the latest valid version of each."""
    raw_df = Archive(spark, data_dir).raw(TRANSACTIONS)
    warehouse = Warehouse.scratch(spark)
    for batch_id, batch_df in enumerate(in_deliveries(raw_df, "_ingestion_date")):
        history.merge_latest_transactions(warehouse, batch_df, batch_id)
    return warehouse.read(tables.LATEST_TRANSACTIONS).drop("first_stored_at")


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 merchant history batch by batch."""
    raw_df = Archive(spark, data_dir).raw(MERCHANTS)
    warehouse = Warehouse.scratch(spark)
    for batch_id, batch_df in enumerate(in_deliveries(raw_df, "_ingestion_date")):
        history.merge_merchant_history(warehouse, batch_df, batch_id)
    return warehouse.read(tables.MERCHANT_HISTORY)


def transactions_merchant_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its merchant's status and risk level as of ingestion time."""
    archive = Archive(spark, data_dir)
    history_df = changes.build_scd2_history(archive.raw(MERCHANTS), MERCHANTS).select(
        "merchant_id",
        "valid_from",
        "valid_to",
        F.col("version").alias("merchant_version"),
        F.col("status").alias("merchant_status"),
        "risk_level",
    )
    transactions_df = archive.transactions().select(
        "transaction_id", "merchant_id", "_ingestion_date"
    )
    return asof_join(transactions_df, history_df, "merchant_id", "_ingestion_date")


def risk_kpis_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = KPI_MERGE_CUTOFF
) -> DataFrame:
    """Write the KPIs as of ``cutoff``, merge later transactions and return the revisions."""
    initial_df, incremental_df = _split_transactions_at(
        Archive(spark, data_dir), cutoff
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.table(tables.RISK_SCORES).replace(
        risk.compute_daily_scores(curate(initial_df, TRANSACTIONS))
    )
    appended_df = maintenance.append_new_records(
        warehouse, incremental_df, initial_df, TRANSACTIONS, "arrivals"
    )
    revisions_df = maintenance.merge_risk_scores(warehouse, appended_df, batch=0)
    return revisions_df.drop("monto_aprobado", "avg_amount")


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = FACT_REFRESH_CUTOFF
) -> DataFrame:
    """Build the fact table as of ``cutoff``, refresh dates with new data and return daily totals."""
    initial_df, incremental_df = _split_transactions_at(
        Archive(spark, data_dir), cutoff
    )
    warehouse = Warehouse.scratch(spark)
    curated_df = curate(initial_df, TRANSACTIONS, few_copies=True)
    warehouse.table(tables.SILVER_TRANSACTIONS).append(curated_df, "earlier")
    refresh_fact(warehouse)
    appended_df = maintenance.append_new_records(
        warehouse, incremental_df, initial_df, TRANSACTIONS, "arrivals"
    )
    affected_dates = collect_distinct_dates(appended_df, "transaction_date")
    refresh_fact(warehouse, affected_dates)
    totals_df = star.compute_daily_fact_totals(warehouse.read(tables.FACT_TRANSACTIONS))
    is_refreshed = is_in_dates("transaction_date", affected_dates).alias("refreshed")
    return totals_df.select("transaction_date", is_refreshed, *totals_df.columns[1:])


def withdraw_bad_delivery(
    spark: SparkSession, data_dir: str, delivery_date: date = BAD_DELIVERY_DATE
) -> DataFrame:
    """Build all layers, roll back one day's transaction delivery and return the restated KPIs."""
    warehouse = Warehouse.scratch(spark)
    maintenance.import_bronze(
        warehouse, Archive(spark, data_dir).raw_tables(), "archive"
    )
    layers.run_daily(
        spark, LandingConfig(warehouse.location, sources=()), warehouse.location
    )
    return roll_back_delivery(spark, warehouse.location, delivery_date)
