"""Tests that the cost of a daily increment depends on new data, not the three months of history."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial
from unittest.mock import patch

import pytest

from backflow import tables
from backflow.entities import TRANSACTIONS
from backflow.jobs import history, layers
from backflow.operators.observability import with_event_details
from backflow.session import run_concurrently
from backflow.sources.manifest import LandingConfig
from backflow.sources.table import Table
from backflow.sources.warehouse import Warehouse
from backflow.streaming import monitors
from tests.support import create_df, make_transaction, values
from tests.workload import measure_workloads

DAYS, PER_DAY, MERCHANTS = 90, 1000, 500
CALENDAR_ROWS = 2922


def business_day(number: int) -> str:
    return (date(2025, 1, 1) + timedelta(number)).isoformat()


def traffic(day: int) -> list[dict]:
    return [
        make_transaction(
            f"T{day}-{n}",
            24 * day,
            merchant_id=f"M{n % MERCHANTS}",
            transaction_date=business_day(day),
        )
        for n in range(PER_DAY)
    ]


class LastDayMetrics:
    """Workload metrics per job and date partitions read per table for the last day's run."""

    def __init__(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        self.warehouse = Warehouse.scratch(session)
        self.opened = {}
        bronze = self.warehouse.bronze(TRANSACTIONS.name)
        location = self.warehouse.location
        daily_job = partial(
            layers.run_daily, session, LandingConfig(location, ()), location
        )
        downstream_jobs = {
            "history": partial(history.run_history, self.warehouse),
            "alerts": partial(monitors.emit_alerts, self.warehouse),
            "pairs": partial(monitors.pair_reversals, self.warehouse),
        }
        for batch_id, days in enumerate((range(DAYS - 30), range(DAYS - 30, DAYS))):
            rows = [row for day in days for row in traffic(day)]
            bronze.adopt(create_df(session, "raw_transactions", rows), batch_id)
            daily_job()
            run_concurrently(session, downstream_jobs.values())

        late_row = make_transaction(
            "late", 24 * DAYS, transaction_date=business_day(40)
        )
        corrected_row = make_transaction("T10-0", 24 * DAYS, status="rechazado")
        bronze.adopt(
            create_df(
                session, "raw_transactions", [*traffic(DAYS), late_row, corrected_row]
            ),
            2,
        )
        with patch.object(Table, "read", self._noting(Table.read)):
            self.work = measure_workloads(
                session, {"daily": daily_job}
            ) | measure_workloads(session, downstream_jobs)

    def _noting(self, original_read):
        def read_and_track_partitions(table, partitions=None):
            df = original_read(table, partitions)
            days = {file.partition("of_day=")[2][:10] for file in df.inputFiles()}
            self.opened.setdefault(table.spec, set()).update(days)
            return df

        return read_and_track_partitions


@pytest.fixture(scope="module")
def last_day(spark):
    return LastDayMetrics(spark)


def test_daily_job_processes_fraction_of_stored_rows(last_day):
    metrics = last_day.work["daily"]
    assert PER_DAY < metrics.read < 20 * PER_DAY
    assert metrics.shuffled < 15 * PER_DAY
    assert metrics.written < 7 * PER_DAY + CALENDAR_ROWS


def test_event_log_reports_changed_group_count(last_day):
    event_log_df = with_event_details(last_day.warehouse.read(tables.EVENT_LOG))
    runs_df = event_log_df.where("flow_name = 'gold_risk_kpis' AND rows_written > 0")
    assert values(runs_df, "timestamp", "rows_written")[-1][1] == MERCHANTS + 1


def test_corrections_shuffle_and_rewrite_only_affected_partitions(last_day):
    metrics = last_day.work["history"]
    assert PER_DAY < metrics.shuffled < 10 * PER_DAY
    assert metrics.written < 5 * PER_DAY


@pytest.mark.parametrize(
    ("spec", "days"),
    [
        (tables.SILVER_TRANSACTIONS, [40, DAYS]),
        (tables.RISK_KPIS, [40, DAYS]),
        (tables.ALERT_TALLIES, [40]),
        (tables.AWAITING_MATCH, range(DAYS - 7, DAYS)),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_reads_are_pruned_to_required_partitions(last_day, spec, days):
    assert last_day.opened[spec] == set(map(business_day, days))
