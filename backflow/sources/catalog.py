"""Register persistent tables and views in the session catalog."""

from __future__ import annotations

from backflow.functions.columns import quote_identifier, quote_literal
from backflow.operators.governance import build_secure_view_sql
from backflow.sources.table import Table


def register(database: str, table: Table, role_members: Table) -> None:
    """Register a table with its comment and quality tag. Re-registering leaves data files intact.

    A table with PII is exposed only through a secure view that applies the reader's roles. A
    merge-on-read table is exposed as a view of its current rows. All others are external tables.
    """
    spark, spec = table.spark, table.spec
    qualified_name = f"{quote_identifier(database)}.{quote_identifier(spec.name)}"
    if spark.catalog.tableExists(qualified_name):
        table_type = spark.catalog.getTable(qualified_name).tableType
        if table_type == "EXTERNAL":
            spark.sql(f"DROP TABLE {qualified_name}")
        elif table_type != "VIEW":
            raise ValueError(f"{qualified_name} exists and is not an external table.")

    metadata = f"COMMENT {quote_literal(spec.comment)} TBLPROPERTIES (quality = {quote_literal(spec.layer)})"
    if spec.personal or spec.revised_by:
        query = table.as_sql()
        if spec.personal:
            members_query = role_members.as_sql()
            query = build_secure_view_sql(
                query, table.schema.names, members_query, raw=spec.layer == "bronze"
            )
        spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} {metadata} AS {query}")
        return

    table.create()
    is_partitioned = spec.by_day or spec.by_month_of
    layout_clause = "OPTIONS (recursiveFileLookup true)"
    if is_partitioned:
        layout_clause = f"PARTITIONED BY ({spec.partition})"
    spark.sql(
        f"CREATE TABLE {qualified_name} ({table.stored_schema.toDDL()}) USING parquet {layout_clause} "
        f"LOCATION {quote_literal(table.path)} {metadata}"
    )
    if is_partitioned:
        spark.catalog.recoverPartitions(qualified_name)
