"""Expose warehouse tables to SQL with role-based access control."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from backflow.functions.columns import quote_identifier
from backflow.operators import governance
from backflow.operators.combine import union_labelled
from backflow.operators.governance import AUDIT, ENGINEERING, PII_COLUMNS, RISK
from backflow.session import run_concurrently, create_literal_df
from backflow.sources.table import Table, TableSpec
from backflow.sources.warehouse import Warehouse
from backflow.tables import DIM_USER, QUARANTINE, ROLE_MEMBERS, SILVER_USERS

PUBLISHED_TABLES = (SILVER_USERS, DIM_USER, QUARANTINE)

# Layers that each role can read. Auditors can also read the quarantine table, with masking applied.
READABLE_LAYERS = {
    ENGINEERING: ("bronze", "silver", "gold", "observability"),
    RISK: ("silver", "gold"),
    AUDIT: ("gold", "observability"),
}


def register_authorized_views(
    warehouse: Warehouse, roles: Collection[str]
) -> list[str]:
    """Register a temp view for each table that ``roles`` can read, and return the view names.

    User tables and quarantined records are filtered and masked. Temp views are session-scoped, so
    use a separate session for each reader.
    """
    governance.register_policy_functions(warehouse.spark, roles)
    readable_tables = [
        table for table in warehouse.written_tables() if can_read(table.spec, roles)
    ]
    for table in readable_tables:
        apply_access_policies(table, roles).createOrReplaceTempView(
            quote_identifier(table.spec.name)
        )
    return [table.spec.name for table in readable_tables]


def can_read(spec: TableSpec, roles: Collection[str]) -> bool:
    """Return whether any of ``roles`` has read access to the table."""
    if spec == QUARANTINE and AUDIT in roles:
        return True
    return any(spec.layer in READABLE_LAYERS.get(role, ()) for role in roles)


def apply_access_policies(table: Table, roles: Collection[str]) -> DataFrame:
    """Return a table snapshot with the row filters and PII masks for ``roles`` applied."""
    df = table.read()
    if table.spec == QUARANTINE:
        return governance.mask_quarantine(df, roles)
    if set(PII_COLUMNS).issubset(df.columns):
        return governance.apply_user_policies(df, roles)
    return df


def publish_secure_views(
    warehouse: Warehouse, database: str, role_members_df: DataFrame
) -> None:
    """Store role memberships and register secure catalog views of the user and quarantine tables.

    The views resolve the reader's roles and the table files at query time, so later loads and
    membership changes take effect without republishing.
    """
    warehouse.table(ROLE_MEMBERS).replace(role_members_df)
    warehouse.register(database, map(warehouse.table, PUBLISHED_TABLES))


def audit_published_views(warehouse: Warehouse, database: str) -> DataFrame:
    """Report visible rows and PII exposure in each published view, querying as each principal."""
    spark = warehouse.spark

    def audit_principal(principal: str) -> list[tuple]:
        with impersonate(spark, principal):
            exposure_by_table = {
                spec.name: governance.summarize_pii_exposure(
                    spark.table(f"{quote_identifier(database)}.{spec.name}")
                )
                for spec in PUBLISHED_TABLES
            }
            return [
                (principal, *row)
                for row in union_labelled("tabla", exposure_by_table).collect()
            ]

    principals = (
        warehouse.read(ROLE_MEMBERS).select("principal_name").distinct().collect()
    )
    results = run_concurrently(
        spark, [partial(audit_principal, name) for (name,) in principals]
    )
    schema = """principal_name string, tabla string,
        visible_rows bigint, masked_values bigint, clear_values bigint"""
    return create_literal_df(spark, [row for rows in results for row in rows], schema)


@contextmanager
def impersonate(spark: SparkSession, principal: str) -> Iterator[None]:
    """Set ``current_user()`` to ``principal`` for this thread's queries, as a SQL server would."""
    current_user = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.CurrentUserContext"
    ).CURRENT_USER()
    previous_user = current_user.get()
    current_user.set(principal)
    try:
        yield
    finally:
        current_user.set(previous_user)
