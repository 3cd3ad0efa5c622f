"""Tests for ingesting files on disk, checked against a simple reference reader."""

from __future__ import annotations

import gzip
import json
import os
from dataclasses import replace
from itertools import accumulate
from operator import itemgetter

import pytest

from backflow import tables
from backflow.entities import ENTITIES, MERCHANTS, TRANSACTIONS, USERS
from backflow.plans import ingestion
from backflow.sources import formats
from backflow.sources.bronze import LINEAGE_COLUMN_TYPES
from backflow.sources.manifest import (
    LandingConfig,
    Source,
    get_active_sources,
    sources_from_json,
    sources_from_table,
)
from backflow.sources.replay import write_landing_files
from backflow.streaming.ingest import ingest, list_skipped_files
from backflow.streaming.silver import update_silver
from tests.plain_reader import read_landing_records, read_landing_files
from tests.support import (
    assert_same_records,
    at,
    create_df,
    records,
    settings,
    run_duckdb_query,
    read_archive_records,
    values,
    without,
    write_archive,
)
from tests.workload import measure_workloads

FEED_SOURCE = Source.from_entry({"source_name": "feed", "source_path": "feed"})


@pytest.fixture
def feed(tmp_path):
    """Create an empty landing directory for a CSV source."""
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def landing(tmp_path):
    return LandingConfig(str(tmp_path), (FEED_SOURCE,))


@pytest.mark.parametrize(
    ("query", "source", "columns"),
    [
        (ingestion.ingest_csv, "transactions", [*TRANSACTIONS.columns, "terminal_id"]),
        (ingestion.ingest_delimited_text, "users", [*USERS.columns, "language"]),
        (ingestion.ingest_json, "merchants", [*MERCHANTS.columns, "verified"]),
        (ingestion.ingest_json_lines, "wallet", [*TRANSACTIONS.columns, "app_build"]),
        (ingestion.lineage_columns, "transactions", ["transaction_id"]),
    ],
)
def test_each_format_matches_reference_reader(spark, archive, query, source, columns):
    assert_same_records(
        records(query(spark, archive)), read_landing_records(archive, source, columns)
    )


def test_manifest_loads_every_active_source(spark, archive):
    expected = [
        file.rows([])[0]
        | {
            "records": len(file.records),
            "filled_values": sum(
                v is not None for record in file.records for v in record.values()
            ),
        }
        for file in read_landing_files(archive)
        if file.records
    ]
    assert_same_records(records(ingestion.ingest_manifest(spark, archive)), expected)


def count_non_null(files, column) -> int:
    return sum(
        record.get(column) is not None for file in files for record in file.records
    )


def test_schema_discovery_finds_every_column(spark, archive):
    files_by_column = {}
    for file in read_landing_files(archive):
        for column in file.columns:
            files_by_column.setdefault((file.source, column), []).append(file)
    expected = [
        {
            "source_name": source,
            "column_name": column,
            "data_type": "string",
            "files": len(files),
            "first_seen": min(file.landed_at for file in files),
            "filled_values": count_non_null(files, column),
        }
        for (source, column), files in files_by_column.items()
    ]
    assert_same_records(
        records(ingestion.ingest_discover_schema(spark, archive)), expected
    )


def test_schema_evolution_retains_existing_columns(spark, archive):
    files, known_columns, expected = read_landing_files(archive, "users"), set(), []
    for landed_at in sorted({file.landed_at for file in files}):
        batch_files = [file for file in files if file.landed_at == landed_at]
        new_columns = {
            column for file in batch_files for column in file.columns
        } - known_columns
        known_columns |= new_columns
        expected += [
            {
                "landed_at": landed_at,
                "column_name": column,
                "is_new": column in new_columns,
                "records": sum(len(file.records) for file in batch_files),
                "filled_values": count_non_null(batch_files, column),
            }
            for column in known_columns
        ]
    assert_same_records(
        records(ingestion.stream_schema_evolution(spark, archive, runs=3)), expected
    )


def test_daily_run_ingests_only_files_landed_that_day(spark, awkward):
    files = read_landing_files(awkward, "transactions")
    days = sorted({file.landed_at.date() for file in files})
    daily_record_counts = [
        [len(f.records) for f in files if f.landed_at.date() == day] for day in days
    ]
    expected = [
        {
            "run_date": day,
            "files": sum(map(bool, counts)),
            "records": sum(counts),
            "total_records": total,
        }
        for day, counts, total in zip(
            days, daily_record_counts, accumulate(map(sum, daily_record_counts))
        )
    ]
    assert_same_records(
        records(ingestion.stream_incremental_ingest(spark, awkward)), expected
    )


def read_landing_tables(archive) -> dict[str, list[dict]]:
    return {
        f"raw_{e.name}": read_landing_records(archive, e.name, e.columns)
        for e in ENTITIES
    }


def test_full_refresh_builds_kpis_from_landing_files_only(spark, archive, tmp_path):
    expected = run_duckdb_query(
        write_archive(tmp_path, **read_landing_tables(archive)), "risk_kpis"
    )
    assert_same_records(
        records(ingestion.files_to_risk_tables(spark, archive)), expected
    )


def test_lossless_job_accounts_for_every_bronze_row(spark, awkward, tmp_path):
    bronze = {
        name: read_archive_records(awkward, name) + new_rows
        for name, new_rows in read_landing_tables(awkward).items()
    }
    ledger = records(ingestion.daily_lossless_job(spark, awkward))
    assert_same_records(
        ledger, run_duckdb_query(write_archive(tmp_path, **bronze), "bronze_ledger")
    )
    count_columns = ("silver_rows", "quarantined_rows", "duplicate_rows")
    assert all(
        row["bronze_rows"] == sum(row[column] for column in count_columns)
        for row in ledger
    )


def test_consolidated_feeds_match_curated_union(spark, archive, tmp_path):
    columns = TRANSACTIONS.columns
    rows = read_archive_records(archive, "raw_transactions")
    rows += read_landing_records(
        archive, "transactions", columns
    ) + read_landing_records(archive, "wallet", columns)
    for row in read_landing_records(
        archive, "terminals", [f"_c{n}" for n in range(10)]
    ):
        rows.append(dict(zip([*columns, *LINEAGE_COLUMN_TYPES], row.values())))
    silver_rows = records(ingestion.consolidate_transaction_feeds(spark, archive))
    expected = run_duckdb_query(
        write_archive(tmp_path, raw_transactions=rows), "curated_transactions"
    )
    assert_same_records(without(silver_rows, "source_file", "_source_system"), expected)
    get_lineage = itemgetter("transaction_id", *LINEAGE_COLUMN_TYPES)
    assert set(map(get_lineage, silver_rows)) <= set(map(get_lineage, rows))
    assert {"wallet", "terminals"} <= {row["_source_system"] for row in silver_rows}


def test_ingests_only_new_files_regardless_of_modification_time(
    warehouse, landing, feed
):
    (feed / "a.csv").write_text("id\n1\n")
    assert ingest(warehouse, landing, FEED_SOURCE).written == 1
    assert ingest(warehouse, landing, FEED_SOURCE).written == 0
    (feed / "b.csv").write_text("id\n1\n")
    os.utime(feed / "b.csv", (0, 0))
    (feed / "c.csv.gz").write_bytes(gzip.compress(b"note,id\npacked,2\n"))
    assert ingest(warehouse, landing, FEED_SOURCE).written == 2
    assert values(
        warehouse.bronze("feed").table().read(), "source_file", "id", "note"
    ) == [
        ("feed/a.csv", "1", None),
        ("feed/b.csv", "1", None),
        ("feed/c.csv.gz", "2", "packed"),
    ]


def test_large_file_is_split_across_tasks_and_keeps_header(
    spark, warehouse, landing, feed
):
    (feed / "large.csv").write_text(
        "b,a\n" + "".join(f"b{n},a{n}\n" for n in range(5000))
    )
    (feed / "small.csv").write_text("a,b\nax,bx\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        ingest(warehouse, landing, FEED_SOURCE)
    bronze_df = warehouse.bronze("feed").table().read()
    assert values(bronze_df, "a", "b") == sorted(
        (f"a{n}", f"b{n}") for n in [*range(5000), "x"]
    )
    assert len(bronze_df.inputFiles()) > 5


def test_small_files_are_coalesced_into_fewer_bronze_files(
    spark, warehouse, landing, feed
):
    parallelism = spark.sparkContext.defaultParallelism
    file_indices = range(40 * parallelism)
    for n in file_indices:
        (feed / f"{n}.csv").write_text(
            f"a,b\na{n},b{n}\n" if n % 2 else f"b,a\nb{n},a{n}\n"
        )
    ingest(warehouse, landing, FEED_SOURCE)
    bronze_df = warehouse.bronze("feed").table().read()
    expected = sorted((f"feed/{n}.csv", f"a{n}", f"b{n}") for n in file_indices)
    assert values(bronze_df, "source_file", "a", "b") == expected
    assert len(bronze_df.inputFiles()) <= parallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_header_is_detected_after_leading_blank_lines(spark, warehouse, landing, feed):
    (feed / "padded.csv").write_text("\n" * 20_000 + "id\n" + "1\n" * 10_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        ingest(warehouse, landing, FEED_SOURCE)
    assert values(warehouse.bronze("feed").select(["id"]), "id") == ["1"] * 10_000


def test_files_beyond_batch_limit_are_ingested_in_same_run(
    warehouse, landing, feed, monkeypatch
):
    monkeypatch.setattr(formats, "MAX_FILES_PER_BATCH", 2)
    for index in range(3):
        (feed / f"{index}.csv").write_text(f"id\n{index}\n")
    ingest(warehouse, landing, FEED_SOURCE)
    assert values(warehouse.bronze("feed").table().read(), "id") == ["0", "1", "2"]


def test_source_supports_absolute_path(warehouse, feed):
    (feed / "a.csv").write_text("id\n1\n")
    source = replace(FEED_SOURCE, path=f"{feed}/")
    ingest(warehouse, LandingConfig("/unused", (source,)), source)
    assert values(warehouse.bronze("feed").table().read(), "source_file") == [
        f"{feed}/a.csv"
    ]


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_deduplication_prefers_older_file_regardless_of_batch_size(
    warehouse, feed, monkeypatch, files_per_batch
):
    monkeypatch.setattr(formats, "MAX_FILES_PER_BATCH", files_per_batch)
    for mtime, amount in enumerate((900, 200)):
        line = f"T1,U1,M1,web,pago,{amount},PEN,2025-01-01"
        (feed / f"{amount}.csv").write_text(f"{','.join(TRANSACTIONS.columns)}\n{line}")
        os.utime(feed / f"{amount}.csv", (0, mtime))
    source = replace(FEED_SOURCE, name=TRANSACTIONS.name)
    ingest(warehouse, LandingConfig(str(feed.parent), (source,)), source)
    update_silver(warehouse, TRANSACTIONS)
    assert values(warehouse.read(tables.SILVER_TRANSACTIONS), "amount") == [900]


def test_wide_and_narrow_files_are_ingested_together(warehouse, landing, feed):
    (feed / "wide.csv").write_text(
        "\n".join([",".join(f"c{n}" for n in range(2001))] * 2)
    )
    (feed / "narrow.csv").write_text("c2000\nlast\n")
    ingest(warehouse, landing, FEED_SOURCE)
    bronze_df = warehouse.bronze("feed").select(["c0", "c2000"])
    assert values(bronze_df, "c0", "c2000") == [(None, "last"), ("c0", "c2000")]


def test_only_in_progress_uploads_are_skipped_and_reported(warehouse, landing, feed):
    in_progress_files = [".a.csv", "_late", "day/_b.csv", "day/c.csv._COPYING_"]
    completed_files = ["_day=1/d.csv", "tx_2025-02-02T06:00:00.csv"]
    for name in (*in_progress_files, *completed_files):
        (feed / name).parent.mkdir(exist_ok=True)
        (feed / name).write_text("id\n1\n")
    ingest(warehouse, landing, FEED_SOURCE)
    ingested_files = values(warehouse.bronze("feed").table().read(), "source_file")
    assert ingested_files == [f"feed/{name}" for name in completed_files]
    assert list_skipped_files(warehouse, landing, FEED_SOURCE) == [
        f"feed/{name}" for name in in_progress_files
    ]


@pytest.mark.parametrize(
    ("file_format", "line"), [("csv", "id\n"), ("json", '{"id": 1}\n')]
)
def test_file_is_read_once(spark, warehouse, landing, feed, file_format, line):
    (feed / "lines").write_text(line * 3000)
    source = replace(FEED_SOURCE, file_format=file_format)
    metrics = measure_workloads(
        spark, {"ingest": lambda: ingest(warehouse, landing, source)}
    )["ingest"]
    assert 3000 <= metrics.read < 3100


def test_replay_prevents_path_traversal(spark, tmp_path):
    traversal_row = {"file_path": "feed/../../b", "landed_at": at(0), "content": ""}
    landing = LandingConfig(
        str(tmp_path / "landing"), (FEED_SOURCE,), hashed_names=True
    )
    write_landing_files(create_df(spark, "landing_files", [traversal_row]), landing)
    (file,) = (path for path in tmp_path.rglob("*") if path.is_file())
    assert str(file.parent) == landing.folder(FEED_SOURCE)


def test_large_manifest_table_is_not_truncated(spark):
    entries = [
        {"entry_no": n, "source_name": f"s{n}", "source_path": "a/", "active": True}
        for n in range(10_001)
    ]
    assert len(sources_from_table(create_df(spark, "source_manifest", entries))) == len(
        entries
    )


def test_manifest_defaults_and_precedence(spark, tmp_path):
    entries = [
        {
            "source_name": "a",
            "source_path": "old/",
            "file_format": "xml",
            "active": True,
        },
        {
            "source_name": "a",
            "source_path": "a/",
            "file_format": "TEXT",
            "active": True,
        },
        {"source_name": "a", "source_path": "off/", "active": False},
        {"source_name": "b", "source_path": "b", "active": True}
        | {"delimiter": None, "header": False},
        {"source_name": "c", "source_path": "c/"},
    ]
    (tmp_path / "manifest.json").write_text(json.dumps(entries))
    assert sources_from_json(spark, str(tmp_path / "manifest.json")) == (
        Source("a", "a/", "text", "|", header=True, multiline=False),
        Source("b", "b/", "csv", ",", header=False, multiline=False),
    )


def test_active_source_with_unsupported_format_is_rejected():
    entry = {
        "source_name": "a",
        "source_path": "a/",
        "file_format": "xml",
        "active": True,
    }
    with pytest.raises(ValueError, match="unsupported format 'xml'"):
        get_active_sources([entry])
