"""Curate raw text records: cast, normalize, deduplicate and validate them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow.entities import Entity
from backflow.functions.columns import prevent_filter_pushdown
from backflow.functions.times import processing_time
from backflow.operators.combine import prefilter_by_keys, salted_join
from backflow.operators.dedup import (
    deduplicate,
    deduplicate_new_keys,
    add_known_key_markers,
)
from backflow.operators.rules import passes_all
from backflow.session import materialize


def clean_columns(
    raw: DataFrame, entity: Entity, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace the business columns, or just ``columns``, with cleaned values, keeping all rows."""
    column_names = entity.columns if columns is None else columns
    return raw.withColumns(
        {name: entity.cleaners[name](F.col(name)) for name in column_names}
    )


def clean_and_validate(raw: DataFrame, entity: Entity) -> DataFrame:
    """Clean the rows and keep those that pass every rule, parsing each amount and date once."""
    cleaned = clean_columns(raw, entity)
    dtypes = dict(cleaned.dtypes)
    for name in entity.columns:
        if dtypes[name] != "string":
            cleaned = cleaned.withColumn(name, prevent_filter_pushdown(F.col(name)))
    return cleaned.where(passes_all(entity.rules))


def copies(raw: DataFrame, entity: Entity) -> DataFrame:
    """Select the columns that distinguish duplicates: the business columns and ingestion time."""
    return raw.select(*entity.columns, "_ingestion_date")


def filter_valid_records(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the records that would pass every rule once cleaned, keeping their raw values."""
    with_original = copies(raw, entity).withColumn("_raw", F.struct("*"))
    return clean_and_validate(with_original, entity).select("_raw.*")


def get_earliest_records(
    raw: DataFrame, entity: Entity, *, few_copies: bool = False
) -> DataFrame:
    """Return the earliest ingested raw record for each key. Null keys form a single group."""
    return deduplicate(copies(raw, entity), [entity.key], few_copies=few_copies)


def curate(raw: DataFrame, entity: Entity, *, few_copies: bool = False) -> DataFrame:
    """Build the curated table by cleaning and validating the earliest record for each key.

    Rules run after deduplication, so an invalid first record masks later valid ones. See
    :func:`find_corrected_records` to recover those, and :func:`deduplicate` for ``few_copies``.
    """
    keyed_records = raw.where(F.isnotnull(entity.key))
    return clean_and_validate(
        get_earliest_records(keyed_records, entity, few_copies=few_copies), entity
    )


def curate_incremental(
    new_raw: DataFrame, existing_raw: DataFrame, entity: Entity
) -> DataFrame:
    """Curate the records in ``new_raw`` whose keys do not appear in ``existing_raw``."""
    known_keys = prefilter_by_keys(
        existing_raw.select(entity.key), new_raw, [entity.key]
    )
    with_markers = add_known_key_markers(copies(new_raw, entity), known_keys)
    return clean_and_validate(deduplicate_new_keys(with_markers, [entity.key]), entity)


def deduplicate_valid_records(
    raw: DataFrame, entity: Entity, keep: Literal["first", "last"]
) -> DataFrame:
    """Return the first or last valid record for each key, cleaned. Invalid records are ignored."""
    return clean_columns(
        deduplicate(filter_valid_records(raw, entity), [entity.key], keep=keep), entity
    )


def find_corrected_records(
    raw: DataFrame, curated: DataFrame, entity: Entity
) -> DataFrame:
    """Return the earliest valid record, cleaned, for each key missing from ``curated``.

    ``first_seen`` is the ingestion time of the key's first record, valid or not. A key-only
    anti join finds the missing keys, so only their records are processed.
    """
    key = entity.key
    missing_keys = (
        raw.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("copies"), F.min("_ingestion_date").alias("first_seen"))
        .join(curated.select(key), key, "left_anti")
    )
    candidates = salted_join(
        copies(raw, entity), missing_keys, [key], "copies", "inner"
    )
    # Materialize so that the rules are evaluated only on these few records.
    candidates = materialize(candidates, "uncurated")
    first_seen = candidates.select(key, "first_seen").distinct()
    return deduplicate_valid_records(candidates, entity, "first").join(first_seen, key)


def with_audit_columns(
    df: DataFrame, source_name: str, now: datetime | None = None
) -> DataFrame:
    """Add the source name and processing timestamp to a table in any layer."""
    audit_cols = {
        "_source_name": F.lit(source_name),
        "_processed_timestamp": processing_time(now),
    }
    return df.withColumns(audit_cols)
