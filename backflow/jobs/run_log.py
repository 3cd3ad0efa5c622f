"""Write the event log that :mod:`backflow.operators.observability` reports on."""

from __future__ import annotations

import traceback
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow.operators.observability import COMPLETED, FAILED, RUNNING
from backflow.session import run_concurrently, create_literal_df
from backflow.sources.warehouse import Warehouse
from backflow.streaming.runner import RowCounts
from backflow.tables import EVENT_LOG

Flow = Callable[[], RowCounts]

_REPORT_SCHEMA = """
    id string, timestamp timestamp, flow_name string, status string, warning string, error string,
    rows_read bigint, rows_written bigint, rows_dropped bigint, failed_rules map<string, bigint>"""


def _to_log_events(reports: DataFrame, job_name: str, run_id: str) -> DataFrame:
    """Convert flat status reports to log events. A null ``flow_name`` marks a run-level event."""
    is_flow_event = F.isnotnull("flow_name")
    metrics = F.struct(
        F.col("rows_read").alias("num_input_rows"),
        F.col("rows_written").alias("num_output_rows"),
    )
    quality = F.struct(F.col("rows_dropped").alias("dropped_records"), "failed_rules")
    flow_progress = F.struct(
        "status", metrics.alias("metrics"), quality.alias("data_quality")
    )
    details = F.struct(
        F.when(is_flow_event, flow_progress).alias("flow_progress"),
        F.when(~is_flow_event, F.struct(F.col("status").alias("state"))).alias(
            "update_progress"
        ),
    )
    origin = F.struct(
        "flow_name",
        F.lit(job_name).alias("pipeline_name"),
        F.lit(run_id).alias("update_id"),
    )
    message_prefix = F.nvl("flow_name", F.lit(job_name))
    level = F.when(F.col("status") == FAILED, "ERROR").when(
        F.isnotnull("warning"), "WARN"
    )
    return reports.withColumns(
        {
            "sequence": F.unix_micros("timestamp"),
            "origin": origin,
            "message": F.concat_ws(
                ": ", message_prefix, F.nvl("warning", F.lower("status"))
            ),
            "level": level.otherwise("INFO"),
            "maturity_level": F.lit("STABLE"),
            "details": F.to_json(details, {"ignoreNullFields": "true"}),
            "event_type": F.when(is_flow_event, "flow_progress").otherwise(
                "update_progress"
            ),
        }
    )


def _format_error(error: Exception) -> str:
    """Format an exception as its summary, then its stack trace. Reports group by the first line."""
    summary = traceback.format_exception_only(error)
    stack = traceback.format_tb(error.__traceback__)
    return "".join(summary + stack)


class JobRun:
    """A single job run that executes flows and logs their status and row counts."""

    def __init__(self, warehouse: Warehouse, job_name: str):
        self.warehouse = warehouse
        self._job_name = job_name
        self._id = uuid.uuid4().hex
        self._reports: deque[tuple] = deque()

    def stage(self, flows: Mapping[str, Flow]) -> None:
        """Run independent flows concurrently. The stage fails if any flow fails."""
        for name in flows:
            self.report(name, RUNNING)
        steps = [partial(self._run_flow, name, flow) for name, flow in flows.items()]
        run_concurrently(self.warehouse.spark, [self.flush, *steps])

    def report(
        self,
        flow_name: str | None,
        status: str,
        counts: RowCounts | None = None,
        error: Exception | None = None,
        warning: str | None = None,
    ) -> None:
        """Buffer a flow-level or run-level status report until the next :meth:`flush`."""
        metrics = (
            (counts.written, counts.dropped, counts.failed_rules)
            if counts
            else (None,) * 3
        )
        now = datetime.now(timezone.utc)
        trace = _format_error(error) if error else None
        event = uuid.uuid4().hex, now, flow_name, status, warning, trace
        self._reports.append((*event, None, *metrics))

    def flush(self) -> None:
        """Append the buffered reports to the event log. Flows may add reports concurrently."""
        reports = [self._reports.popleft() for _ in range(len(self._reports))]
        reports_df = create_literal_df(
            self.warehouse.spark, reports, _REPORT_SCHEMA
        ).coalesce(1)
        events = _to_log_events(reports_df, self._job_name, self._id)
        self.warehouse.table(EVENT_LOG).append(events, uuid.uuid4().hex)

    def _run_flow(self, name: str, flow: Flow) -> None:
        try:
            self.report(name, COMPLETED, flow())
        except Exception as error:
            self.report(name, FAILED, error=error)
            raise


@contextmanager
def logged_run(warehouse: Warehouse, job_name: str) -> Iterator[JobRun]:
    """Yield a :class:`JobRun` and log its final status on exit."""
    run = JobRun(warehouse, job_name)
    run.report(None, RUNNING)
    try:
        yield run
        run.report(None, COMPLETED)
    except Exception as error:
        run.report(None, FAILED, error=error)
        raise
    finally:
        run.flush()


def log_loads(warehouse: Warehouse, job_name: str, loads: DataFrame) -> None:
    """Log row counts for each (``flow_name``, ``loaded_at``) pair not already in the event log.

    Event ids are derived from the flow name and load time, which makes reruns idempotent.
    """
    event_log = warehouse.table(EVENT_LOG)
    reports = loads.withColumns(
        {
            "id": F.concat_ws(
                "@", "flow_name", F.unix_micros("loaded_at").cast("string")
            ),
            "timestamp": F.col("loaded_at"),
            "status": F.lit(COMPLETED),
            "warning": F.lit(None),
            "error": F.lit(None),
            "failed_rules": F.lit(None),
        }
    )
    run_id = uuid.uuid4().hex
    new_reports = reports.join(event_log.read().select("id"), "id", "left_anti")
    event_log.append(_to_log_events(new_reports, job_name, run_id), run_id)
