"""Job monitoring reports built from an event log with the ``backflow.tables.EVENT_LOG`` schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backflow.functions.parsing import parse_long, with_parsed_json
from backflow.functions.scoring import success_percentage
from backflow.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    truncate_timestamp,
    to_utc_date,
)
from backflow.operators.combine import union_labelled

# Flow and run statuses.
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"

# Counts are read as strings because producers emit both quoted and unquoted numbers.
_DETAILS_SCHEMA = """struct<
    flow_progress: struct<
        status: string,
        metrics: struct<num_input_rows: string, num_output_rows: string>,
        data_quality: struct<dropped_records: string, failed_rules: map<string, string>>>,
    update_progress: struct<state: string>>"""

# Maps flow name LIKE patterns to layer labels. The first matching pattern is used.
LAYER_PATTERNS = {
    "%bronze_%": "1. Bronze",
    "%silver_%": "2. Silver",
    "%gold_%": "3. Gold",
}


def with_event_details(event_log: DataFrame) -> DataFrame:
    """Flatten ``origin`` and the JSON ``details`` into columns. Missing or malformed values are null."""
    progress = F.col("_details.flow_progress")
    parsed = with_parsed_json(
        event_log.select("*", "origin.*"), "_details", F.col("details"), _DETAILS_SCHEMA
    )
    return parsed.withColumns(
        {
            "flow_status": progress["status"],
            "rows_read": parse_long(progress["metrics"]["num_input_rows"]),
            "rows_written": parse_long(progress["metrics"]["num_output_rows"]),
            "rows_dropped": parse_long(progress["data_quality"]["dropped_records"]),
            "failed_rules": progress["data_quality"]["failed_rules"],
            "run_state": F.col("_details.update_progress.state"),
        }
    ).drop("origin", "_details")


def _is_progress_event() -> Column:
    return F.col("event_type") == "flow_progress"


def _has_failed() -> Column:
    return F.col("flow_status") == FAILED


def _sum_or_zero(column: Column | str) -> Column:
    return F.zeroifnull(F.sum(column))


def get_progress_events(event_log: DataFrame) -> DataFrame:
    """Return flow progress events, flattened by :func:`with_event_details`."""
    return with_event_details(event_log.where(_is_progress_event()))


def volume_by_layer(event_log: DataFrame) -> DataFrame:
    """Sum the rows written per layer, excluding flows whose name matches no layer pattern."""
    flow_name = F.col("origin.flow_name")
    layer = F.coalesce(
        *(
            F.when(flow_name.like(pattern), label)
            for pattern, label in LAYER_PATTERNS.items()
        )
    )
    return (
        get_progress_events(
            event_log.withColumn("capa", layer).where(F.isnotnull("capa"))
        )
        .groupBy("capa")
        .agg(_sum_or_zero("rows_written").alias("registros_exitosos"))
        .orderBy("capa")
    )


def rejected_by_table(event_log: DataFrame) -> DataFrame:
    """Sum the rows dropped by data quality rules per target table, in descending order."""
    return (
        get_progress_events(event_log)
        .where(F.col("rows_dropped") > 0)
        .groupBy(F.col("flow_name").alias("tabla_destino"))
        .agg(F.sum("rows_dropped").alias("total_rechazados"))
        .orderBy(F.desc("total_rechazados"))
    )


def count_rule_failures(event_log: DataFrame) -> DataFrame:
    """Count failed rows per day, table and quality rule, sorted by date and count descending."""
    return (
        get_progress_events(event_log)
        .select(
            "timestamp",
            "flow_name",
            F.explode("failed_rules").alias("rule_name", "rows"),
        )
        .groupBy(
            to_utc_date("timestamp").alias("fecha_ejecucion"), "flow_name", "rule_name"
        )
        .agg(_sum_or_zero(parse_long(F.col("rows"))).alias("failed"))
        .orderBy(F.desc("fecha_ejecucion"), F.desc("failed"))
    )


def daily_ingestion_trend(event_log: DataFrame) -> DataFrame:
    """Sum the rows written per day and table, sorted by date and row count descending."""
    return (
        get_progress_events(event_log)
        .where(F.isnotnull("flow_name"))
        .groupBy(
            to_utc_date("timestamp").alias("fecha_ejecucion"),
            F.col("flow_name").alias("tabla"),
        )
        .agg(_sum_or_zero("rows_written").alias("filas_procesadas"))
        .orderBy(F.desc("fecha_ejecucion"), F.desc("filas_procesadas"))
    )


def compute_health_score(event_log: DataFrame) -> DataFrame:
    """Compute the percentage of rows written rather than dropped, counting a record once per layer.

    The result is null unless the log reports both written and dropped row counts.
    """
    rows_written, rows_dropped = (
        F.sum(F.col(name).cast("decimal(19,0)"))
        for name in ("rows_written", "rows_dropped")
    )
    return get_progress_events(event_log).agg(
        success_percentage(rows_written, rows_dropped).alias("tasa_exito_pct")
    )


def hourly_flow_health(event_log: DataFrame) -> DataFrame:
    """Aggregate written rows, dropped rows and failures per flow and hour (batch or streaming)."""
    return (
        get_progress_events(event_log)
        .where(F.isnotnull("flow_name"))
        .groupBy("flow_name", truncate_timestamp("timestamp", HOUR).alias("hour_start"))
        .agg(
            _sum_or_zero("rows_written").alias("rows_written"),
            _sum_or_zero("rows_dropped").alias("rows_dropped"),
            F.count_if(_has_failed()).alias("failures"),
        )
        .withColumn(
            "tasa_exito_pct",
            success_percentage(F.col("rows_written"), F.col("rows_dropped")),
        )
    )


def summarize_runs(event_log: DataFrame) -> DataFrame:
    """Summarize each run's timing, final state and row counts to find failed, stalled or slow runs."""
    state = F.when(F.isnotnull("run_state"), F.struct("timestamp", "id", "run_state"))
    flow_stats = (
        with_event_details(event_log.where(F.isnotnull("origin.update_id")))
        .groupBy(
            "update_id", F.when(_is_progress_event(), F.col("flow_name")).alias("flow")
        )
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.max(state).alias("state"),
            F.bool_or(_has_failed()).alias("failed"),
            _sum_or_zero(F.when(_is_progress_event(), F.col("rows_written"))).alias(
                "rows_written"
            ),
            _sum_or_zero(F.when(_is_progress_event(), F.col("rows_dropped"))).alias(
                "rows_dropped"
            ),
        )
    )
    return flow_stats.groupBy("update_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max("state")["run_state"].alias("final_state"),
        F.count("flow").alias("flows"),
        F.count_if(F.isnotnull("flow") & F.col("failed")).alias("failed_flows"),
        F.sum("rows_written").alias("rows_written"),
        F.sum("rows_dropped").alias("rows_dropped"),
    )


def count_failure_causes(event_log: DataFrame) -> DataFrame:
    """Count each flow's errors by the first line of the stack trace, most frequent first."""
    cause = F.rtrim(F.substring_index("error", "\n", 1), F.lit("\r "))
    return (
        event_log.where(F.isnotnull("error"))
        .groupBy("origin.flow_name", cause.alias("cause"))
        .agg(
            F.count("*").alias("incidents"),
            F.count_distinct("origin.update_id").alias("runs"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .orderBy(F.desc("incidents"))
    )


def freshness(event_log: DataFrame) -> DataFrame:
    """Report the last completion time per job and flow to detect stale tables.

    ``seconds_behind`` is measured against the job's most recently completed flow.
    ``is_failing`` is true if the flow has not completed since its last failure.
    """
    completed_at = F.col("last_completed_at")
    failed_at = F.col("last_failed_at")
    latest_completion = F.max(completed_at).over(Window.partitionBy("job_name"))

    def get_latest_timestamp(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("timestamp")))

    return (
        get_progress_events(event_log)
        .where(F.isnotnull("flow_name"))
        .groupBy(F.col("pipeline_name").alias("job_name"), "flow_name")
        .agg(
            get_latest_timestamp(F.col("flow_status") == COMPLETED).alias(
                "last_completed_at"
            ),
            get_latest_timestamp(_has_failed()).alias("last_failed_at"),
        )
        .withColumn(
            "seconds_behind",
            F.unix_seconds(latest_completion) - F.unix_seconds(completed_at),
        )
        .withColumn(
            "is_failing", F.coalesce(failed_at >= completed_at, failed_at.isNotNull())
        )
    )


def get_load_metrics(event_log: DataFrame) -> DataFrame:
    """Return the row counts logged for individual loads, the only events that report input rows."""
    return (
        get_progress_events(event_log)
        .where(F.isnotnull("rows_read"))
        .select(
            "flow_name",
            F.col("timestamp").alias("loaded_at"),
            F.col("rows_read").alias("input_rows"),
            F.col("rows_written").alias("num_output_rows"),
            F.col("rows_dropped").alias("dropped_records"),
        )
    )


def event_counts(
    event_log: DataFrame,
    group_by: Sequence[str] = ("event_type", "level", "maturity_level"),
) -> DataFrame:
    """Count events grouped by the given event log columns."""
    return event_log.groupBy(*group_by).agg(F.count("*").alias("eventos"))


def _get_status_events(event_log: DataFrame) -> DataFrame:
    return (
        with_event_details(event_log)
        .where(F.isnotnull("flow_status"))
        .select(
            "id",
            "timestamp",
            F.col("pipeline_name").alias("job_name"),
            F.col("level").alias("nivel_log"),
            "message",
            F.col("rows_written").alias("filas_procesadas"),
            F.col("flow_status").alias("estado_flujo"),
        )
    )


def build_status_feed(event_log: DataFrame) -> DataFrame:
    """Return flattened events of any type that have a flow status, newest first."""
    # A global sort reads its input twice, first to sample range boundaries. Rebalancing avoids
    # parsing the JSON twice. Sorting by id lets events with the same timestamp span partitions.
    return (
        _get_status_events(event_log)
        .hint("rebalance")
        .orderBy(F.desc("timestamp"), "id")
        .drop("id")
    )


def rows_by_minute(event_log: DataFrame, *, summed: bool = False) -> DataFrame:
    """Return each status event's minute and rows written, or per-minute totals if ``summed``."""
    row_counts = _get_status_events(event_log).select(
        truncate_timestamp("timestamp", MINUTE).alias("minuto"), "filas_procesadas"
    )
    if summed:
        return row_counts.groupBy("minuto").agg(
            F.sum("filas_procesadas").alias("filas_procesadas")
        )
    return row_counts


def status_levels(event_log: DataFrame) -> DataFrame:
    """Return the distinct combinations of flow status and log level."""
    return _get_status_events(event_log).select("estado_flujo", "nivel_log").distinct()


def count_log_levels_by_status(status_level_pairs: DataFrame) -> DataFrame:
    """Count log levels per flow status, given the output of :func:`status_levels`."""
    return status_level_pairs.groupBy("estado_flujo").agg(
        F.count("nivel_log").alias("niveles")
    )


def log_levels_by_status(event_log: DataFrame) -> DataFrame:
    """Count the distinct log levels per flow status."""
    return count_log_levels_by_status(status_levels(event_log))


def row_reports_by_message(event_log: DataFrame) -> DataFrame:
    """Count the status events that report a row count, grouped by message."""
    return (
        _get_status_events(event_log)
        .groupBy("message")
        .agg(F.count("filas_procesadas").alias("reportes"))
    )


def latest_activity(event_log: DataFrame) -> DataFrame:
    """Return the distinct status event timestamps, truncated to the second, newest first."""
    timestamps = _get_status_events(event_log).select(
        truncate_timestamp("timestamp", SECOND).alias("segundo")
    )
    return timestamps.distinct().orderBy(F.desc("segundo"))


def message_status_pairs(event_log: DataFrame) -> DataFrame:
    """Return the distinct combinations of message and flow status."""
    return _get_status_events(event_log).select("message", "estado_flujo").distinct()


def compute_dataset_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each dataset's row count and, where available, its measure total and latest timestamp."""

    def compute_totals(df: DataFrame) -> DataFrame:
        def get_first_column_of_type(target_type: str) -> Column:
            matching_columns = (
                F.col(name) for name, data_type in df.dtypes if data_type == target_type
            )
            return next(matching_columns, F.lit(None).cast(target_type))

        return df.agg(
            F.count("*").alias("total_filas"),
            F.sum(get_first_column_of_type("bigint")).alias("measure_total"),
            F.max(get_first_column_of_type("timestamp")).alias("latest_at"),
        )

    return union_labelled(
        "dataset", {name: compute_totals(df) for name, df in datasets.items()}
    )
