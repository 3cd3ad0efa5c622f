"""Test that table writes are idempotent, regardless of where they are interrupted."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from backflow.session import create_literal_df
from backflow.sources.filesystem import FileSystem
from backflow.sources.table import Table, TableSpec
from backflow.sources.warehouse import Warehouse
from tests.support import inject_failure, values

UNPARTITIONED_SPEC = TableSpec(
    "totals", "gold", "A merchant's totals", "key string, day date, total bigint"
)
MONTHLY_SPEC = replace(UNPARTITIONED_SPEC, by_month_of="day")
MERGE_ON_READ_SPEC = replace(
    UNPARTITIONED_SPEC,
    schema=f"{UNPARTITIONED_SPEC.schema}, revision bigint",
    by_day_of="day",
    revised_by=("key", "day"),
)
JANUARY, FEBRUARY, MARCH = (date(2025, month, 15) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *tuples: create_literal_df(spark, tuples, UNPARTITIONED_SPEC.schema)


def content(table: Table) -> list[tuple]:
    return values(table.read(), "key", "day", "total")


def merge_totals(table: Table, updates_df, batch_id) -> int:
    def sum_totals(existing_df):
        return (
            existing_df.union(updates_df)
            .groupBy("key", "day")
            .agg(F.sum("total").alias("total"))
        )

    return table.merge(
        batch_id, sum_totals, touching=updates_df if table.spec.partition else None
    )


def test_table_is_empty_before_first_write(warehouse):
    table = warehouse.table(MONTHLY_SPEC)
    assert content(table) == []
    assert table.read().dtypes == [
        ("key", "string"),
        ("day", "date"),
        ("total", "bigint"),
    ]


def test_replayed_append_does_not_rewrite_files(warehouse, rows):
    table = warehouse.table(UNPARTITIONED_SPEC)
    assert table.append(rows(("a", JANUARY, 1)), 0) == 1
    files = table.read().inputFiles()
    table.append(rows(("a", JANUARY, 1)), 0)
    assert table.read().inputFiles() == files
    table.append(rows(("a", JANUARY, 1)), 1)
    assert content(table) == [("a", JANUARY, 1)] * 2


def test_retried_append_overwrites_uncommitted_files(warehouse, rows):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(rows(("a", JANUARY, 1)), 0)
    (marker,) = Path(warehouse.files.absolute(table.path)).glob("*/_SUCCESS")
    marker.unlink()
    table.append(rows(("a", JANUARY, 1), ("b", JANUARY, 2)), 0)
    assert content(table) == [("a", JANUARY, 1), ("b", JANUARY, 2)]


def test_partition_overwrite_keeps_other_partitions_and_full_overwrite_drops_them(
    warehouse, rows
):
    table = warehouse.table(replace(UNPARTITIONED_SPEC, by_day="day"))
    table.replace(rows(("a", JANUARY, 1), ("b", MARCH, 2)))
    table.replace_partitions(rows(("c", MARCH, 3)))
    assert content(table) == [("a", JANUARY, 1), ("c", MARCH, 3)]
    table.replace(rows(("d", MARCH, 4)))
    assert content(table) == [("d", MARCH, 4)]


def test_upsert_matches_null_keys_and_does_not_rewrite_other_partitions(
    warehouse, rows
):
    table = warehouse.table(MONTHLY_SPEC)
    table.upsert(
        rows(("a", JANUARY, 1), (None, MARCH, 2), ("b", MARCH, 3)), ["key", "day"], 0
    )
    january_files = {
        file for file in table.read().inputFiles() if "month=2025-01-01" in file
    }
    table.upsert(rows((None, MARCH, 9)), ["key", "day"], 1)
    assert content(table) == [(None, MARCH, 9), ("a", JANUARY, 1), ("b", MARCH, 3)]
    assert january_files and january_files <= set(table.read().inputFiles())


@pytest.mark.parametrize(
    ("spec", "owner", "method", "after"),
    [
        pytest.param(MONTHLY_SPEC, Table, "_write", False, id="before staging"),
        pytest.param(MONTHLY_SPEC, Table, "_write", True, id="after staging"),
        pytest.param(MONTHLY_SPEC, FileSystem, "move", True, id="half published"),
        pytest.param(
            MONTHLY_SPEC, FileSystem, "touch", False, id="published but not noted"
        ),
        pytest.param(
            MONTHLY_SPEC, FileSystem, "touch", True, id="noted but not tidied"
        ),
        pytest.param(
            UNPARTITIONED_SPEC, FileSystem, "touch", False, id="without partitions"
        ),
    ],
)
def test_interrupted_merge_is_applied_exactly_once(
    warehouse, rows, spec, owner, method, after
):
    table = warehouse.table(spec)
    updates_df = rows(("a", FEBRUARY, 10), ("a", MARCH, 20))
    merge_totals(table, rows(("a", JANUARY, 1), ("a", FEBRUARY, 2)), 0)
    with inject_failure(owner, method, after=after):
        merge_totals(table, updates_df, 1)
    merge_totals(table, updates_df, 1)
    merge_totals(table, rows(("a", MARCH, 100)), 2)
    assert content(table) == [("a", JANUARY, 1), ("a", FEBRUARY, 12), ("a", MARCH, 120)]


def test_generation_becomes_current_only_after_publish(spark, warehouse, rows):
    persistent_spec = replace(UNPARTITIONED_SPEC, name="lasting", outlives_refresh=True)
    for spec in (UNPARTITIONED_SPEC, persistent_spec):
        warehouse.store(spec, rows(("old", JANUARY, 1)))
    next_generation = Warehouse.next_generation(spark, warehouse.location)
    next_generation.store(UNPARTITIONED_SPEC, rows(("new", JANUARY, 1)))
    assert values(
        Warehouse.current(spark, warehouse.location).read(UNPARTITIONED_SPEC), "key"
    ) == ["old"]
    next_generation.publish()
    current = Warehouse.current(spark, warehouse.location)
    assert [
        values(current.read(spec), "key")
        for spec in (UNPARTITIONED_SPEC, persistent_spec)
    ] == [["new"], ["old"]]


def test_register_adds_tables_to_catalog_with_comment_and_quality_property(
    spark, tmp_path, rows
):
    warehouse = Warehouse(spark, str(tmp_path / "a folder's name"))
    monthly_table = warehouse.table(MONTHLY_SPEC)
    append_table = warehouse.table(replace(UNPARTITIONED_SPEC, name="appended"))
    monthly_table.replace(rows(("a", JANUARY, 1)))
    append_table.append(rows(("b", JANUARY, 2)), 0)
    for _ in range(2):
        warehouse.register("tagged", [monthly_table, append_table])
    assert values(spark.table("tagged.totals"), "key") == ["a"]
    assert values(spark.table("tagged.appended"), "key") == ["b"]
    assert (
        spark.catalog.getTable("tagged.totals").description
        == UNPARTITIONED_SPEC.comment
    )
    assert values(spark.sql("SHOW TBLPROPERTIES tagged.totals (quality)"), "value") == [
        "gold"
    ]


def test_merge_on_read_table_returns_latest_rows_even_if_registered_empty(
    spark, warehouse, rows
):
    table = warehouse.table(MERGE_ON_READ_SPEC)
    warehouse.register("revised", [table])
    assert spark.table("revised.totals").isEmpty()
    table.revise(rows(("a", JANUARY, 1), (None, MARCH, 2)), 9)
    for total in (3, 4):
        table.revise(rows((None, MARCH, total)), 10)
    assert content(table) == [(None, MARCH, 3), ("a", JANUARY, 1)]
    assert values(spark.table("revised.totals"), "key", "day", "total") == content(
        table
    )
    assert values(table.before(10, rows((None, MARCH, 0))), "total") == [2]


def test_register_never_drops_managed_table(spark, warehouse):
    spark.sql("CREATE DATABASE taken")
    spark.range(1).write.saveAsTable("taken.totals")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.register("taken", [warehouse.table(UNPARTITIONED_SPEC)])
    assert values(spark.table("taken.totals"), "id") == [0]
