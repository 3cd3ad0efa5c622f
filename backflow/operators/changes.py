"""Change data capture: snapshot diffs, merges and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.entities import Entity
from backflow.operators.combine import lookup_join, prefilter_by_keys, union_all
from backflow.operators.curation import (
    deduplicate_valid_records,
    clean_columns,
    clean_and_validate,
    filter_valid_records,
)
from backflow.operators.dedup import deduplicate
from backflow.operators.running import RangePartitions
from backflow.session import collect_distinct_dates, create_literal_df

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row-level changes between two snapshots of a table with one row per key.

    An update produces a preimage row and a postimage row. Value comparison is null-safe.
    """
    values = F.struct(*(name for name in after.columns if name not in keys))
    old, new = F.col("old"), F.col("new")

    def build_change(change_type: str, image: Column) -> Column:
        return F.struct(F.lit(change_type).alias("change_type"), image.alias("image"))

    changes = (
        F.when(old.isNull(), F.array(build_change(INSERT, new)))
        .when(new.isNull(), F.array(build_change(DELETE, old)))
        .when(
            old != new,
            F.array(build_change(PREIMAGE, old), build_change(POSTIMAGE, new)),
        )
    )
    return (
        before.select(*keys, values.alias("old"))
        .join(after.select(*keys, values.alias("new")), list(keys), "full")
        .select(*keys, F.inline(changes))
        .select(*keys, "change_type", "image.*")
    )


def build_extract_snapshots(extracts: DataFrame, entity: Entity) -> DataFrame:
    """Build a curated snapshot of each full extract, identified by ``extract_date``."""
    records = extracts.select("extract_date", *entity.columns).where(
        F.isnotnull(entity.key)
    )
    deduplicated = deduplicate(
        records, ["extract_date", entity.key], arrival="extract_date"
    )
    return clean_and_validate(deduplicated, entity)


def build_change_feed(extracts: DataFrame, entity: Entity) -> DataFrame:
    """Return the changes between consecutive extracts. The first extract yields only inserts.

    Each snapshot is shifted to the next extract date, so a single join compares all pairs.
    """
    snapshots = build_extract_snapshots(extracts, entity)
    dates = collect_distinct_dates(extracts, "extract_date")
    next_dates = create_literal_df(
        extracts.sparkSession, pairwise(dates), "extract_date date, next date"
    )
    previous_snapshots = lookup_join(
        snapshots, next_dates, ["extract_date"], "inner"
    ).select(F.col("next").alias("extract_date"), *entity.columns)
    return diff_snapshots(previous_snapshots, snapshots, ["extract_date", entity.key])


def merge_extract(target: DataFrame, state: DataFrame, entity: Entity) -> DataFrame:
    """Merge ``state``, one snapshot from :func:`build_extract_snapshots`, into ``target``.

    New keys are inserted, changed keys are updated, and keys missing from the extract are deleted.
    Each row tracks its insert date, last change date and number of updates since insertion.
    """
    values = F.struct(*entity.attributes)
    existing = target.select(
        entity.key, values.alias("old"), "inserted_on", "changed_on", "updates"
    )
    unchanged = F.col("old") == values
    return state.join(existing, entity.key, "left").select(
        *entity.columns,
        F.coalesce("inserted_on", "extract_date").alias("inserted_on"),
        F.when(unchanged, F.col("changed_on"))
        .otherwise(F.col("extract_date"))
        .alias("changed_on"),
        F.zeroifnull(F.col("updates") + (~unchanged).cast("long")).alias("updates"),
    )


def find_upserts(target: DataFrame, raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest valid ``raw`` record for each key missing or outdated in ``target``.

    ``first_stored_at`` keeps the ingestion time of the version that first inserted the key.
    The target is prefiltered by the keys in ``raw``, so few unrelated rows are shuffled.
    """
    existing = prefilter_by_keys(target, raw, [entity.key]).select(
        entity.key, "first_stored_at", F.col("_ingestion_date").alias("stored_version")
    )
    return (
        deduplicate_valid_records(raw, entity, "last")
        .join(existing, entity.key, "left")
        .where(
            F.isnull("stored_version")
            | (F.col("_ingestion_date") > F.col("stored_version"))
        )
        .withColumn("first_stored_at", F.coalesce("first_stored_at", "_ingestion_date"))
        .drop("stored_version")
    )


def build_scd2_history(raw: DataFrame, entity: Entity) -> DataFrame:
    """Build an SCD Type 2 history, with validity periods and versions numbered from 1.

    A valid record that differs from the previous one closes the current version and opens the next.
    Records are first deduplicated to at most one row per key and load.
    """
    return _build_versions(
        _get_valid_records_per_load(raw, entity).withColumn("version", F.lit(1)), entity
    )


def extend_scd2_history(
    history: DataFrame, raw: DataFrame, entity: Entity
) -> DataFrame:
    """Apply newer loads to a history built by :func:`build_scd2_history`.

    Loads that are not newer than a record's current version are ignored.
    """
    current = history.where("is_current")
    current_starts = current.select(
        entity.key, F.col("valid_from").alias("current_since")
    )
    newer_records = (
        lookup_join(
            _get_valid_records_per_load(raw, entity), current_starts, [entity.key]
        )
        .where(
            F.isnull("current_since") | (F.col("valid_from") > F.col("current_since"))
        )
        .withColumn("version", F.lit(1))
    )
    updated_versions = _build_versions(union_all([current, newer_records]), entity)
    return history.where(~F.col("is_current")).unionByName(updated_versions)


def _get_valid_records_per_load(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return one cleaned, valid record per key and load."""
    deduplicated = deduplicate(
        filter_valid_records(raw, entity), [entity.key, "_ingestion_date"]
    )
    return clean_columns(deduplicated, entity).withColumnRenamed(
        "_ingestion_date", "valid_from"
    )


def _build_versions(records: DataFrame, entity: Entity) -> DataFrame:
    """Build SCD2 versions from the changed rows, numbered by a running sum of ``version``."""
    values = F.struct(*entity.attributes)
    loads = records.select(*entity.columns, "version", "valid_from")
    return (
        RangePartitions.of(loads, [entity.key], "valid_from")
        .with_neighbour("previous", values)
        .where(~values.eqNullSafe(F.col("previous")))
        .with_sums({"earlier": "version"})
        .with_neighbour("valid_to", "valid_from", following=True)
        .rows()
        .withColumn("version", (F.col("earlier") + F.col("version")).cast("int"))
        .select(*loads.columns, "valid_to", F.isnull("valid_to").alias("is_current"))
    )
