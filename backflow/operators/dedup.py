"""Deterministic deduplication, independent of how the data is partitioned."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backflow.operators.combine import split_duplicate_candidates


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    *,
    keep: Literal["first", "last"] = "first",
    arrival: str = "_ingestion_date",
    few_copies: bool = False,
) -> DataFrame:
    """Keep the first or last record per key by ``arrival``. Null is treated as a regular key value.

    Ties are broken by the remaining columns in column order, ascending with nulls last.

    Spark runs a top-1 window as a group limit on both sides of the shuffle. Each input task emits
    at most one row per key, so even a key with billions of duplicates cannot overload a task. The
    hash leads the sort because IDs share their first bytes, which are all the sort prefix holds.

    Use ``few_copies`` for large stored tables in which most keys are unique. The result is the
    same, but only possible duplicates are sorted and shuffled, at the cost of two extra scans.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}.")
    if few_copies:
        candidates, unique_rows = split_duplicate_candidates(df, keys)
        return unique_rows.unionByName(
            deduplicate(candidates, keys, keep=keep, arrival=arrival)
        )
    arrival_order = F.asc(arrival) if keep == "first" else F.desc(arrival)
    tiebreakers = [
        F.asc_nulls_last(name) for name in df.columns if name not in (*keys, arrival)
    ]
    key_window = Window.partitionBy("_key_hash", *keys).orderBy(
        arrival_order, *tiebreakers
    )
    return (
        df.withColumn("_key_hash", F.xxhash64(*keys))
        .withColumn("_copy", F.row_number().over(key_window))
        .where(F.col("_copy") == 1)
        .drop("_key_hash", "_copy")
    )


def add_known_key_markers(df: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Append marker rows for ``known_keys``, which may contain duplicates. Supports streaming."""
    return df.unionByName(
        known_keys.withColumn("_known", F.lit(True)), allowMissingColumns=True
    )


def deduplicate_new_keys(
    df: DataFrame, keys: Sequence[str], *, few_copies: bool = False
) -> DataFrame:
    """Return the earliest record for each key not marked by :func:`add_known_key_markers`.

    Marker rows have a null ingestion time, so they sort first. Known keys are therefore dropped
    using the shuffle that deduplication already needs, without a join.
    """
    deduplicated = deduplicate(df, keys, few_copies=few_copies)
    return deduplicated.where(F.isnull("_known")).drop("_known")
