"""Semantic layer job that publishes the star schema from the silver and gold tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow import tables
from backflow.jobs.run_log import JobRun, logged_run
from backflow.jobs.settings import Settings
from backflow.operators import risk, star
from backflow.operators.combine import prefilter_by_keys
from backflow.session import cached, collect_distinct_dates
from backflow.sources.table import Table, TableSpec
from backflow.sources.warehouse import Warehouse
from backflow.streaming.runner import RowCounts, process_available_batches

# Maps each dimension to its builder function and its source silver table, if any.
DIMENSIONS = {
    tables.DIM_CHANNEL: (star.build_channel_dimension, tables.SILVER_TRANSACTIONS),
    tables.DIM_DATE: (star.build_date_dimension, None),
    tables.DIM_MERCHANT: (star.build_merchant_dimension, tables.SILVER_MERCHANTS),
    tables.DIM_USER: (star.build_user_dimension, tables.SILVER_USERS),
}


def run_star_refresh(warehouse: Warehouse, database: str | None = None) -> DataFrame:
    """Create or replace all five tables and return their row counts, sorted by table name.

    Run after the medallion job succeeds. Output from earlier or failed refreshes is fully replaced.
    """
    with logged_run(warehouse, "star_refresh") as run:
        update_star(run, incremental=False)
    if database:
        warehouse.register(database, get_star_tables(warehouse))
    return star.count_table_rows(
        {table.spec.name: table.read() for table in get_star_tables(warehouse)}
    )


def update_star(run: JobRun, *, incremental: bool) -> None:
    """Update the dimension tables, then the fact table.

    An ``incremental`` update requires up-to-date risk KPIs. It appends new silver rows to the
    dimensions and rebuilds only the fact table's date partitions that have new transactions.
    """
    warehouse = run.warehouse
    update_dimension = _append_dimension_members if incremental else _refresh_dimension
    update_fact = _refresh_changed_days if incremental else refresh_fact
    run.stage(
        {
            spec.flow_name: partial(update_dimension, warehouse, spec)
            for spec in DIMENSIONS
        }
    )
    run.stage({Settings.of(warehouse).fact.flow_name: partial(update_fact, warehouse)})


def refresh_fact(
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    scores: DataFrame | None = None,
) -> RowCounts:
    """Rebuild the fact table from silver transactions, in full or for the given business dates.

    Daily rates and scores depend only on that day's transactions, so other partitions are left
    unchanged. Rates and scores are recomputed unless ``scores`` is provided.
    """
    settings = Settings.of(warehouse)
    fact = warehouse.table(settings.fact)
    silver = warehouse.table(tables.SILVER_TRANSACTIONS)
    transactions = silver.read(days)
    if scores is None:
        scores = risk.compute_daily_scores(transactions)
    fact_df = star.fact_transactions(
        transactions, scores, match_currency=settings.fact_by_currency
    )
    if days is None:
        return RowCounts(fact.replace(fact_df, gathered=True))
    return RowCounts(fact.replace_partitions(fact_df, days, gathered=True))


def get_star_tables(warehouse: Warehouse) -> list[Table]:
    """Return the four dimension tables and the fact table."""
    return [
        warehouse.table(spec) for spec in (*DIMENSIONS, Settings.of(warehouse).fact)
    ]


def _refresh_dimension(warehouse: Warehouse, spec: TableSpec) -> RowCounts:
    build, silver = DIMENSIONS[spec]
    dimension_df = build(warehouse.read(silver) if silver else warehouse.spark)
    return RowCounts(warehouse.table(spec).replace(dimension_df))


def _append_dimension_members(warehouse: Warehouse, spec: TableSpec) -> RowCounts:
    """Append new dimension members, first rebuilding the table if a rebuild was interrupted."""
    (build, silver), table = DIMENSIONS[spec], warehouse.table(spec)
    if not silver:
        return _refresh_dimension(warehouse, spec)
    key = table.schema.names[0]

    def append_batch(batch_df: DataFrame, _batch_id: int) -> RowCounts:
        # Anti-join to skip members already written by a rebuild or an earlier attempt.
        with cached(build(batch_df)) as members:
            existing_keys = prefilter_by_keys(table.read(), members, [key]).select(
                F.col(key).alias("known")
            )
            new_members = members.join(
                existing_keys, F.col(key).eqNullSafe(F.col("known")), "left_anti"
            )
            return RowCounts(
                table.append(new_members.hint("rebalance"), uuid.uuid4().hex)
            )

    rebuild_counts = (
        RowCounts() if table.is_whole() else _refresh_dimension(warehouse, spec)
    )
    return rebuild_counts + process_available_batches(
        warehouse.table(silver).stream(), table.checkpoint, append_batch
    )


def _refresh_changed_days(warehouse: Warehouse) -> RowCounts:
    """Rebuild fact partitions with new transactions, or all of them after an interrupted rebuild."""

    def refresh_partitions(batch_df: DataFrame, _batch_id: int) -> RowCounts:
        days = collect_distinct_dates(batch_df, "transaction_date")
        return refresh_fact(
            warehouse, days, warehouse.table(tables.RISK_KPIS).read(days)
        )

    fact = warehouse.table(Settings.of(warehouse).fact)
    rebuild_counts = RowCounts() if fact.is_whole() else refresh_fact(warehouse)
    date_stream = (
        warehouse.table(tables.SILVER_TRANSACTIONS).stream().select("transaction_date")
    )
    return rebuild_counts + process_available_batches(
        date_stream, fact.checkpoint, refresh_partitions
    )
