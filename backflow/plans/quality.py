"""Quarantine queries and data quality audits between bronze and silver."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backflow import tables
from backflow.entities import ENTITIES, TRANSACTIONS
from backflow.jobs import maintenance
from backflow.operators import audits, estimates, observability, quarantine
from backflow.operators.combine import union_labelled
from backflow.session import run_concurrently, create_literal_df
from backflow.sources.archive import Archive
from backflow.sources.warehouse import Warehouse


def _materialize_quarantine(
    spark: SparkSession, data_dir: str, *, complete: bool
) -> DataFrame:
    rejected_df = quarantine.build_all_quarantine_records(
        Archive(spark, data_dir).raw_tables(), complete=complete
    )
    table = Warehouse.scratch(spark).table(tables.QUARANTINE)
    table.append(rejected_df, "archive")
    return quarantine.with_record_location(table.read())


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected raw transactions with their source, rejection reason and original payload."""
    raw_df = Archive(spark, data_dir).raw(TRANSACTIONS)
    return quarantine.with_record_location(
        quarantine.build_quarantine_records(raw_df, TRANSACTIONS)
    )


def quarantine_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rejected raw records from all three sources into one quarantine table."""
    return _materialize_quarantine(spark, data_dir, complete=False)


def quarantine_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw row that fails a quality rule, recording which rules it failed."""
    return _materialize_quarantine(spark, data_dir, complete=True)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and latest load time of quarantined records per source and reason."""
    raw_tables = Archive(spark, data_dir).raw_tables()
    return quarantine.summarize_quarantine(
        quarantine.build_all_quarantine_records(
            raw_tables, now=F.col("_ingestion_date")
        )
    )


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows resolved by another version, recoverable from one, or unresolved."""
    archive = Archive(spark, data_dir)
    tasks = {
        e.name: partial(audits.quarantine_resolution, archive.raw(e), e)
        for e in ENTITIES
    }
    return union_labelled(
        "source_name", dict(zip(tasks, run_concurrently(spark, tasks.values())))
    )


def enforce_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows that pass the nine quality rules to silver and report failure counts per rule."""
    raw_tables = Archive(spark, data_dir).raw_tables()
    rule_results = maintenance.rebuild_silver(Warehouse.scratch(spark), raw_tables)
    return create_literal_df(
        spark,
        [
            (source, *result)
            for source in rule_results
            for result in rule_results[source]
        ],
        "source_name string, rule_name string, checked bigint, failed bigint, failed_alone bigint",
    )


def flow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables and log input, written and dropped row counts per load."""
    raw_tables = Archive(spark, data_dir).raw_tables()
    warehouse = Warehouse.scratch(spark)
    maintenance.rebuild_silver(warehouse, raw_tables)
    maintenance.log_silver_loads(warehouse, raw_tables)
    return observability.get_load_metrics(warehouse.read(tables.EVENT_LOG))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated values outside the allowed currencies, channels, types, statuses and countries."""
    archive = Archive(spark, data_dir)
    violations = {
        entity.name: audits.domain_violations(
            archive.curated(entity), audits.ALLOWED_VALUES[entity.name]
        )
        for entity in ENTITIES
    }
    return union_labelled("entity", violations)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts by outcome to detect rows dropped without being quarantined."""
    archive = Archive(spark, data_dir)
    reconciliations = {
        entity.name: audits.reconcile_row_counts(archive.raw(entity), entity)
        for entity in ENTITIES
    }
    return union_labelled("source_name", reconciliations)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions with conflicting values, where keeping the first loses data."""
    return audits.duplicate_conflicts(
        Archive(spark, data_dir).raw(TRANSACTIONS), TRANSACTIONS
    )


def amount_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monetary impact of amount formats that cleaning misparses or discards."""
    return audits.audit_amount_formats(Archive(spark, data_dir).raw(TRANSACTIONS))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long late-arriving transactions keep changing each business day's metrics."""
    return audits.summarize_late_arrivals(Archive(spark, data_dir).transactions())


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw transaction column per ingestion date to detect data drift."""
    raw_df = Archive(spark, data_dir).raw(TRANSACTIONS)
    return estimates.profile_columns(raw_df, TRANSACTIONS.columns)
