"""Measure the rows a workload reads, shuffles and writes using the Spark event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from time import monotonic, sleep

from backflow.session import run_concurrently

# Disable automatic broadcast joins, as if both sides were too large, and scale the size
# thresholds down to match the test data.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.files.minPartitionNum": "24",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@dataclass
class WorkloadMetrics:
    """Row and byte totals across all tasks, plus the maximum shuffle rows read by one task."""

    read: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0
    written: int = 0
    largest_task: int = 0


def simulate_large_cluster(spark):
    """Return a new session that plans queries on small data as it would on very large data."""
    session = spark.newSession()
    for key, value in LARGE_CLUSTER_SETTINGS.items():
        session.conf.set(key, value)
    return session


def measure_workloads(
    spark, steps: Mapping[str, Callable[[], object]]
) -> dict[str, WorkloadMetrics]:
    """Run the steps concurrently and return their workload metrics, keyed by step name."""

    def run_step(name: str) -> None:
        spark.sparkContext.setLocalProperty("step", name)
        steps[name]()

    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    start_offset = log_path.stat().st_size
    run_concurrently(spark, [partial(run_step, name) for name in steps])
    step_by_stage_id = {}
    workloads = defaultdict(WorkloadMetrics)
    for event in _read_events_since(spark, log_path, start_offset):
        if event["Event"] == "SparkListenerStageSubmitted":
            step_by_stage_id[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "step"
            )
        elif metrics := event.get("Task Metrics"):
            workload = workloads[step_by_stage_id.get(event["Stage ID"])]
            shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            workload.largest_task = max(workload.largest_task, shuffle_rows_read)
            workload.read += metrics["Input Metrics"]["Records Read"]
            workload.shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            workload.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            workload.written += metrics["Output Metrics"]["Records Written"]
    return workloads


def _read_events_since(spark, log_path: Path, start_offset: int) -> list[dict]:
    """Wait for the Spark event log to flush, then return the events after the given byte offset."""
    marker = f"last job to measure from {start_offset}"
    spark.sparkContext.setJobDescription(marker)
    spark.range(1).collect()
    spark.sparkContext.setJobDescription(None)
    with log_path.open() as file:
        file.seek(start_offset)
        text, deadline = file.read(), monotonic() + 60
        while marker not in text:
            assert monotonic() < deadline, "the event log has not caught up"
            sleep(0.1)
            text += file.read()
    return [json.loads(line) for line in text.splitlines()[1:-1]]
