"""Incrementally update gold aggregates. There is no watermark, so late rows update their groups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow.operators import observability, risk
from backflow.operators.combine import prefilter_by_keys, union_all
from backflow.session import collect_distinct_dates, materialize
from backflow.sources.table import Table
from backflow.sources.warehouse import Warehouse
from backflow.streaming.runner import RowCounts, process_available_batches
from backflow.tables import (
    ANOMALIES,
    CHANNEL_SUMMARY,
    EVENT_LOG,
    FLOW_HEALTH,
    RISK_KPIS,
    SILVER_MERCHANTS,
    SILVER_TRANSACTIONS,
)


def update_risk_kpis(warehouse: Warehouse) -> RowCounts:
    """Merge new silver transactions into the risk KPIs, enriched from a merchant snapshot.

    There is one group per merchant and day, too many to duplicate in the state store. The counts
    and sums are additive, so the table itself serves as the state. Each batch looks up and writes
    only the changed groups: those with new transactions and those of late-arriving merchants.
    """
    kpi_table = warehouse.table(RISK_KPIS)
    merchant_table = warehouse.table(SILVER_MERCHANTS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> RowCounts:
        # Materialize to read the batch only once. Merchant rows have a null business date.
        metrics_df = materialize(risk.compute_daily_metrics(batch_df), "added-metrics")
        increments_df = metrics_df.where(F.isnotnull("fecha"))
        new_merchants_df = metrics_df.where(F.isnull("fecha")).select("merchant_id")
        if batch_id and not new_merchants_df.isEmpty():
            unenriched_df = (
                kpi_table.history(batch_id)
                .where(F.isnull("merchant_name"))
                .select(*risk.KPI_KEYS)
            )
            unenriched_df = prefilter_by_keys(
                unenriched_df, new_merchants_df, ["merchant_id"]
            )
            increments_df = risk.merge_metrics(
                unenriched_df.join(new_merchants_df, "merchant_id"), increments_df
            )
            increments_df = materialize(increments_df, "added-metrics")
        revisions_df = risk.compute_kpi_revisions(
            kpi_table.before(batch_id, increments_df), increments_df
        )
        merchants_df = prefilter_by_keys(
            merchant_table.read(), increments_df, ["merchant_id"]
        )
        return RowCounts(
            kpi_table.revise(
                risk.with_merchant_attributes(revisions_df, merchants_df), batch_id
            )
        )

    transactions_df = warehouse.table(SILVER_TRANSACTIONS).stream()
    stream_df = union_all(
        [merchant_table.stream().select("merchant_id"), transactions_df]
    )
    return process_available_batches(stream_df, kpi_table.checkpoint, merge_batch)


def refresh_anomalies(
    warehouse: Warehouse,
    dates: Sequence[date] | None = None,
    *,
    min_transactions: int = 1,
) -> RowCounts:
    """Recompute and overwrite the anomalies for ``dates`` (default: all) from a KPI snapshot."""
    table = warehouse.table(ANOMALIES)
    kpis_df = warehouse.table(RISK_KPIS).read(dates)
    anomalies_df = risk.anomalies(kpis_df, min_transactions=min_transactions)
    rows_written = (
        table.replace(anomalies_df)
        if dates is None
        else table.replace_partitions(anomalies_df, dates)
    )
    return RowCounts(rows_written)


def update_anomalies(warehouse: Warehouse, *, min_transactions: int = 1) -> RowCounts:
    """Recompute the anomalies for dates whose risk KPIs have changed since the last run."""

    def refresh_changed_dates(revisions_df: DataFrame, _batch_id: int) -> RowCounts:
        dates = collect_distinct_dates(revisions_df, "fecha")
        return refresh_anomalies(warehouse, dates, min_transactions=min_transactions)

    stream_df = warehouse.table(RISK_KPIS).stream().select("fecha")
    return process_available_batches(
        stream_df, warehouse.table(ANOMALIES).checkpoint, refresh_changed_dates
    )


def update_channel_summary(warehouse: Warehouse) -> RowCounts:
    """Aggregate new silver transactions into the channel summary.

    The state holds a sketch per channel and day, so an ID repeated in a later run is counted once.
    """
    summary_df = risk.channel_summary(warehouse.table(SILVER_TRANSACTIONS).stream())
    return _upsert_aggregate_stream(
        summary_df, warehouse.table(CHANNEL_SUMMARY), ["channel", "fecha"]
    )


def update_flow_health(warehouse: Warehouse) -> RowCounts:
    """Aggregate new event log entries into hourly health metrics for each flow."""
    health_df = observability.hourly_flow_health(warehouse.table(EVENT_LOG).stream())
    return _upsert_aggregate_stream(
        health_df, warehouse.table(FLOW_HEALTH), ["flow_name", "hour_start"]
    )


def _upsert_aggregate_stream(
    aggregate_df: DataFrame, table: Table, keys: Sequence[str]
) -> RowCounts:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> RowCounts:
        return RowCounts(table.upsert(batch_df, keys, batch_id))

    return process_available_batches(aggregate_df, table.checkpoint, upsert_batch)
