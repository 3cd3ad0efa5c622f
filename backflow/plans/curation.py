"""Silver table builds and their individual cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backflow import tables
from backflow.entities import MERCHANTS, TRANSACTIONS, USERS, Entity
from backflow.functions.cleaning import clean_amount, to_country_code, parse_date
from backflow.jobs import maintenance
from backflow.operators.combine import union_all
from backflow.operators.curation import (
    clean_columns,
    get_earliest_records,
    with_audit_columns,
)
from backflow.sources.archive import Archive
from backflow.sources.warehouse import Warehouse


def _materialize_silver(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    curated_df = Archive(spark, data_dir).curated(entity)
    return Warehouse.scratch(spark).store(tables.SILVER[entity.name], curated_df)


def curated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver transactions: cast, normalize, deduplicate by ID, enforce five quality rules."""
    return _materialize_silver(spark, data_dir, TRANSACTIONS)


def curated_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver merchants: normalize, deduplicate by ID and require a name."""
    return _materialize_silver(spark, data_dir, MERCHANTS)


def curated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unmasked silver users: normalize, deduplicate by ID and require an email."""
    return _materialize_silver(spark, data_dir, USERS)


def recover_corrected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver with transactions that failed validation and were later resent corrected."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.store(tables.SILVER_TRANSACTIONS, archive.transactions())
    return maintenance.recover_corrected_records(
        warehouse, archive.raw(TRANSACTIONS), TRANSACTIONS
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest raw record per transaction ID, before cleaning or validation."""
    return get_earliest_records(
        Archive(spark, data_dir).raw(TRANSACTIONS), TRANSACTIONS
    )


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount with its cleaned value, both unsigned and signed."""
    raw_df = Archive(spark, data_dir).raw(TRANSACTIONS)
    raw_amount = F.col("amount")
    return raw_df.select(
        "transaction_id",
        raw_amount.alias("raw_amount"),
        clean_amount(raw_amount).alias("amount"),
        clean_amount(raw_amount, keep_sign=True).alias("signed_amount"),
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw transaction date string with its parsed date."""
    raw_df = Archive(spark, data_dir).raw(TRANSACTIONS)
    raw_date = F.col("transaction_date")
    return raw_df.select(
        "transaction_id",
        raw_date.alias("raw_date"),
        parse_date(raw_date).alias("transaction_date"),
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and normalize the case of the categorical columns in raw transactions."""
    categorical_columns = ["channel", "transaction_type", "currency", "status"]
    raw_df = Archive(spark, data_dir).raw(TRANSACTIONS)
    return clean_columns(raw_df, TRANSACTIONS, categorical_columns).select(
        "transaction_id", *categorical_columns
    )


def default_reversal_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw transaction's type and reference, defaulting missing reversal references."""
    columns = ["transaction_type", "reference_id"]
    raw_df = Archive(spark, data_dir).raw(TRANSACTIONS)
    return clean_columns(raw_df, TRANSACTIONS, columns).select(
        "transaction_id", *columns
    )


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country and two-letter ISO code of each curated merchant and user."""
    archive = Archive(spark, data_dir)
    countries_df = union_all(
        archive.curated(entity).select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.key).alias("entity_id"),
            "country",
        )
        for entity in (MERCHANTS, USERS)
    )
    return countries_df.withColumn("country_iso", to_country_code(F.col("country")))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add source name and run timestamp audit columns to the curated merchants."""
    return with_audit_columns(Archive(spark, data_dir).merchants(), MERCHANTS.name)
