"""Role-based PII masking and row-level security for users and quarantined user records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backflow import tables
from backflow.entities import USERS
from backflow.jobs import access
from backflow.operators import governance, quarantine, star
from backflow.operators.governance import AUDIT, PII_COLUMNS, RISK
from backflow.session import new_scratch_database_name
from backflow.sources.archive import Archive
from backflow.sources.warehouse import Warehouse


def governed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users visible to each principal after role-based masking and row filtering."""
    archive = Archive(spark, data_dir)
    return governance.create_users_by_principal_view(
        archive.users(), archive.table("role_members")
    )


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the risk role's PII mask to the user extracts table."""
    return governance.mask_columns(
        Archive(spark, data_dir).table("user_extracts"), [RISK]
    )


def row_filter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per principal, how many users pass the row filter and whether PII is masked."""
    archive = Archive(spark, data_dir)
    return governance.review_user_access(archive.users(), archive.table("role_members"))


def quarantine_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined user records with PII masked for the audit role."""
    rejected_df = quarantine.build_quarantine_records(
        Archive(spark, data_dir).raw(USERS), USERS
    )
    parsed_fields = quarantine.parse_original_fields(
        ["user_id", *PII_COLUMNS, "country", "source_file"]
    )
    return (
        governance.mask_quarantine(rejected_df, [AUDIT])
        .withColumn("shown", parsed_fields)
        .select("motivo_rechazo", "registro_original", "shown.*")
    )


def publish_protected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish secure user and quarantine views and count the rows visible to each principal."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    users_df = warehouse.store(tables.SILVER_USERS, archive.users())
    warehouse.store(tables.DIM_USER, star.build_user_dimension(users_df))
    warehouse.store(
        tables.QUARANTINE, quarantine.build_all_quarantine_records(archive.raw_tables())
    )
    database = new_scratch_database_name()
    access.publish_secure_views(warehouse, database, archive.table("role_members"))
    return access.audit_published_views(warehouse, database)
