"""Star schema tables and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backflow import tables
from backflow.jobs.access import apply_access_policies
from backflow.jobs.maintenance import rebuild_silver
from backflow.jobs.star import run_star_refresh
from backflow.operators import risk, star
from backflow.operators.governance import RISK, apply_user_policies
from backflow.session import materialize
from backflow.sources.archive import Archive
from backflow.sources.table import TableSpec
from backflow.sources.warehouse import Warehouse


def _build_star_schema(archive: Archive) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build the fact and dimension DataFrames without writing them."""
    transactions_df = materialize(archive.transactions(), "transactions")
    fact_df = star.fact_transactions(
        transactions_df, risk.compute_daily_scores(transactions_df)
    )
    return fact_df, star.build_dimensions(
        transactions_df, archive.merchants(), archive.users()
    )


def _materialize_fact(
    archive: Archive, spec: TableSpec, *, match_currency: bool
) -> DataFrame:
    transactions_df = materialize(archive.transactions(few_copies=True), "transactions")
    fact_df = star.fact_transactions(
        transactions_df,
        risk.compute_daily_scores(transactions_df),
        match_currency=match_currency,
    )
    return Warehouse.scratch(archive.spark).store(spec, fact_df, gathered=True)


def star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver, refresh the five star schema tables from it and return their row counts."""
    warehouse = Warehouse.scratch(spark)
    rebuild_silver(warehouse, Archive(spark, data_dir).raw_tables())
    return run_star_refresh(warehouse)


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts a star schema refresh would produce, without writing the tables."""
    fact_df, dimensions = _build_star_schema(Archive(spark, data_dir))
    return star.count_table_rows(dimensions | {tables.FACT_TRANSACTIONS.name: fact_df})


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its merchant's daily rate and score, fanning out across currencies."""
    return _materialize_fact(
        Archive(spark, data_dir), tables.FACT_TRANSACTIONS, match_currency=False
    )


def fact_transactions_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table that is safe to sum: one row per transaction, scored in its own currency."""
    archive = Archive(spark, data_dir)
    return _materialize_fact(
        archive, tables.FACT_TRANSACTIONS_BY_CURRENCY, match_currency=True
    )


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension."""
    dimension_df = star.build_merchant_dimension(Archive(spark, data_dir).merchants())
    return Warehouse.scratch(spark).store(tables.DIM_MERCHANT, dimension_df)


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension and read it as the risk role: all rows, with PII masked."""
    table = Warehouse.scratch(spark).table(tables.DIM_USER)
    table.replace(star.build_user_dimension(Archive(spark, data_dir).users()))
    return apply_access_policies(table, [RISK])


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel dimension from the distinct channels and their display names."""
    dimension_df = star.build_channel_dimension(Archive(spark, data_dir).transactions())
    return Warehouse.scratch(spark).store(tables.DIM_CHANNEL, dimension_df)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension and return it with daily transaction counts."""
    dimension_df = Warehouse.scratch(spark).store(
        tables.DIM_DATE, star.build_date_dimension(spark)
    )
    return star.compute_calendar_activity(
        dimension_df, Archive(spark, data_dir).transactions()
    )


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table for orphaned foreign keys and duplicate transactions."""
    return star.check_fact_integrity(*_build_star_schema(Archive(spark, data_dir)))


def star_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and reversals per currency by year, month and merchant category."""
    archive = Archive(spark, data_dir)
    # Read transactions directly: the per-currency fact only adds two scores the rollup doesn't use.
    return star.build_monthly_rollup(
        archive.transactions(),
        star.build_date_dimension(spark),
        star.build_merchant_dimension(archive.merchants()),
    )


def segment_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reversal and approval rates by user segment, country and channel for the risk role."""
    archive = Archive(spark, data_dir)
    users_df = apply_user_policies(star.build_user_dimension(archive.users()), [RISK])
    return star.segment_channel_report(archive.transactions(), users_df)
