"""Flows that monitor silver transactions and append each alert or reversal pair exactly once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow.functions.times import to_microseconds, to_utc_date
from backflow.functions.transactions import is_payment, is_reversal, reversal_counts
from backflow.operators import risk
from backflow.operators.combine import prefilter_by_keys, union_all
from backflow.operators.reversals import match_by_arrival_time
from backflow.operators.watchlists import detect_severity_changes
from backflow.session import collect_distinct_dates
from backflow.sources.warehouse import Warehouse
from backflow.streaming.runner import RowCounts, process_available_batches
from backflow.tables import (
    ALERT_TALLIES,
    ANOMALY_ALERTS,
    AWAITING_MATCH,
    REVERSAL_PAIRS,
    SILVER_TRANSACTIONS,
)

MATCH_WINDOW = timedelta(hours=168)


def emit_alerts(warehouse: Warehouse) -> RowCounts:
    """Append an alert when a load changes a merchant's daily severity, including back to normal.

    Each batch appends its counts to a state table. A batch reads only the counts that earlier
    batches wrote for its business dates, so replaying it produces the same result.
    """
    alerts_table = warehouse.table(ANOMALY_ALERTS)
    counts_table = warehouse.table(ALERT_TALLIES)

    def emit_batch_alerts(batch_df: DataFrame, batch_id: int) -> RowCounts:
        dated_df = risk.with_business_date(batch_df)
        history_df = counts_table.read(counts_table.partitions_of(dated_df)).where(
            F.col("batch") < batch_id
        )
        previous_counts_df = prefilter_by_keys(history_df, dated_df, risk.KPI_KEYS)
        alert_count = alerts_table.append(
            detect_severity_changes(previous_counts_df, batch_df), batch_id
        )
        counts_df = dated_df.groupBy(*risk.KPI_KEYS).agg(*reversal_counts())
        counts_table.append(counts_df.withColumn("batch", F.lit(batch_id)), batch_id)
        return RowCounts(alert_count)

    return process_available_batches(
        warehouse.table(SILVER_TRANSACTIONS).stream(),
        alerts_table.checkpoint,
        emit_batch_alerts,
    )


def pair_reversals(
    warehouse: Warehouse, match_window: timedelta = MATCH_WINDOW
) -> RowCounts:
    """Append each reversal with its original payment if they arrive within ``match_window``.

    Whichever arrives first is buffered in a table, and each batch reads only the date partitions
    that overlap its match window. A stream-stream join would send every reversal of one payment
    to a single state partition, whereas batch joins can split skewed partitions.
    """
    pairs_table = warehouse.table(REVERSAL_PAIRS)
    buffer_table = warehouse.table(AWAITING_MATCH)
    arrival_micros = F.unix_micros("_ingestion_date")
    window_micros = to_microseconds(match_window)
    start_date, end_date = (
        to_utc_date(F.timestamp_micros(arrival_micros + offset))
        for offset in (-window_micros, window_micros)
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> RowCounts:
        date_ranges_df = batch_df.select(
            F.sequence(start_date, end_date).alias("days")
        ).distinct()
        partition_dates = collect_distinct_dates(date_ranges_df, F.explode("days"))
        buffered_df = buffer_table.read(partition_dates).where(
            F.col("batch") < batch_id
        )
        new_pairs_df = union_all(
            [
                match_by_arrival_time(buffered_df, batch_df, match_window),
                match_by_arrival_time(
                    batch_df, union_all([buffered_df, batch_df]), match_window
                ),
            ]
        )
        rows_written = pairs_table.append(new_pairs_df, batch_id)
        (max_arrival_micros,) = batch_df.agg(
            F.zeroifnull(F.max(arrival_micros))
        ).first()
        unexpired_df = batch_df.where(
            arrival_micros >= max_arrival_micros - window_micros
        )
        buffer_table.append(unexpired_df.withColumn("batch", F.lit(batch_id)), batch_id)
        return RowCounts(rows_written)

    transactions_df = warehouse.table(SILVER_TRANSACTIONS).stream()
    return process_available_batches(
        transactions_df.where(is_payment() | is_reversal()),
        pairs_table.checkpoint,
        match_batch,
    )
