"""Test data builders and assertion helpers."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backflow.entities import TRANSACTIONS
from backflow.operators.curation import curate
from backflow.plans import load_duckdb_sql
from backflow.session import create_literal_df
from backflow.sources.archive import SCHEMAS

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2025-01-01 00:00 UTC."""
    return BASE_TIMESTAMP + timedelta(hours=hours)


def _make_lineage(source: str, hour: float) -> dict:
    source_file = f"{source}-{hour}"
    return {
        "_ingestion_date": at(hour),
        "source_file": source_file,
        "_source_system": source,
    }


def make_transaction(transaction_id, hour=0, **fields) -> dict:
    """Build a raw payment record from valid defaults, overridden by ``fields``."""
    return {
        "transaction_id": transaction_id,
        "user_id": "U1",
        "merchant_id": "M1",
        "channel": "web",
        "transaction_type": "pago",
        "amount": "10.00",
        "currency": "PEN",
        "transaction_date": "2025-01-01",
        "status": "aprobado",
        "reference_id": None,
        **_make_lineage("transactions", hour),
        **fields,
    }


def make_reversal(transaction_id, reference_id=None, hour=0, **fields) -> dict:
    """Build a raw reversal record from valid defaults, overridden by ``fields``."""
    fields = {"transaction_type": "reversa", "reference_id": reference_id, **fields}
    return make_transaction(transaction_id, hour, **fields)


def merchant(merchant_id, hour=0, **fields) -> dict:
    """Build a raw merchant record from valid defaults, overridden by ``fields``."""
    defaults = {
        "merchant_id": merchant_id,
        "merchant_name": "Shop",
        "category": "retail",
    }
    return defaults | _make_lineage("merchants", hour) | fields


def user(user_id, hour=0, **fields) -> dict:
    """Build a raw user record from valid defaults, overridden by ``fields``. The PII is fake."""
    defaults = {
        "user_id": user_id,
        "full_name": "Test Person",
        "email": f"{user_id}@example.com",
    }
    return defaults | _make_lineage("users", hour) | fields


def create_df(spark, table: str, records):
    """Create a DataFrame from ``records`` using the schema of the given archive table."""
    columns = StructType.fromDDL(SCHEMAS[table]).names
    return create_literal_df(
        spark, [[r.get(name) for name in columns] for r in records], SCHEMAS[table]
    )


def curated(spark, transactions):
    """Curate raw transaction records and return the result."""
    return curate(create_df(spark, "raw_transactions", transactions), TRANSACTIONS)


def write_archive(folder: Path, **tables) -> str:
    """Write the given records as a Parquet archive; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_archive_records(archive: str, table: str) -> list[dict]:
    """Read an archive table as a list of dictionaries."""
    return pq.read_table(f"{archive}/{table}.parquet").to_pylist()


def records(df) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""

    def to_utc(value):
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    return [dict(zip(df.columns, map(to_utc, row))) for row in df.collect()]


def run_duckdb_query(archive: str, query_name: str) -> list[dict]:
    """Run one of the library's SQL queries in DuckDB and return records with UTC timestamps."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{archive}/{table}.parquet'"
            )
        result = connection.sql(load_duckdb_sql(query_name))
        columns, rows = result.columns, result.fetchall()

    def to_utc(value):
        return (
            value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value
        )

    return [dict(zip(columns, map(to_utc, row))) for row in rows]


def values(df, *columns) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = [tuple(record[name] for name in columns) for record in records(df)]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def without(rows: list[dict], *columns) -> list[dict]:
    """Return the records with the given columns dropped."""
    return [{k: v for k, v in row.items() if k not in columns} for row in rows]


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that both lists contain the same records, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(tuple(sorted(r.items())) for r in rows) for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def assert_approx_records(
    actual: list[dict], expected: list[dict], *approx_columns
) -> None:
    """Assert that ``approx_columns`` are close to the exact counts and all other columns match."""
    assert_same_records(
        without(actual, *approx_columns), without(expected, *approx_columns)
    )

    def get_row_key(row):
        return tuple(sorted(without([row], *approx_columns)[0].items()))

    expected_by_key = {get_row_key(row): row for row in expected}
    pairs = [
        (row[name], expected_by_key[get_row_key(row)][name])
        for row in actual
        for name in approx_columns
    ]
    assert all(
        abs(estimate - exact) <= max(3, 0.25 * exact) for estimate, exact in pairs
    )
    squared_errors = [(estimate / exact - 1) ** 2 for estimate, exact in pairs if exact]
    assert (sum(squared_errors) / len(squared_errors)) ** 0.5 <= 0.05


class Interrupted(Exception):
    """A failure deliberately injected by a test."""


@contextmanager
def inject_failure(
    target, method: str, when=lambda *args, **kwargs: True, *, after: bool = False
):
    """Raise ``Interrupted`` before or just after a method call and assert that the block raises it."""
    original = getattr(target, method)

    def call_with_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Interrupted(f"stopped at {method}")

    with patch.object(target, method, call_with_failure), pytest.raises(Interrupted):
        yield


@contextmanager
def settings(spark, overrides: dict):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan as text."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        with redirect_stdout(StringIO()) as plan:
            df.explain()
    return plan.getvalue()
