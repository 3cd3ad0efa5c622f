"""Join and union helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from backflow.functions.columns import any_null
from backflow.session import materialize

# Target rows per salt bucket and maximum buckets per key. Only the largest keys are salted; any
# key beyond the limit holds at most 1/10,000 of the rows and is joined unsalted.
ROWS_PER_PART = 5_000
MAX_SALT_BUCKETS = 65_536
MAX_SALTED_KEYS = 10_000
SALT_BUCKETS_COLUMN = "_parts"

# Target rows per slice when salted_join_by_day splits a day.
ROWS_PER_SLICE = 200_000

# Number of 64-bit words in the prefilter_by_keys bitmap. It stays sparse up to about 10M keys.
BITMAP_WORDS = 1 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join potentially skewed ``rows`` to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size allows, and otherwise
    splits the skewed partitions of ``rows`` across tasks. Splitting requires that both sides come
    directly from a shuffle and that nothing downstream relies on the join's partitioning, so an
    aggregation on the same keys before or after the join would prevent it. Adding a hash to the
    join keys gives the join its own partitioning, so the skew join optimization can still apply.
    """
    key_hash = F.xxhash64(*keys)
    return (
        rows.withColumn("_join_hash", key_hash)
        .join(lookup.withColumn("_join_hash", key_hash), ["_join_hash", *keys], how)
        .drop("_join_hash")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "left",
    *,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Run a salted :func:`lookup_join` to an aggregate of ``rows`` with row counts in ``size``.

    AQE detects skew from a join's input bytes, so it misses keys whose rows fan out or are
    expensive to process. The row counts identify skewed keys up front. Their rows are distributed
    across salt buckets by a hash of the ``deal_by`` columns (all columns by default), and their
    lookup rows are replicated to every bucket.
    """
    lookup = materialize(lookup, "lookup")
    if lookup.where(F.col(size) > ROWS_PER_PART).isEmpty():
        return lookup_join(rows, lookup, keys, how)
    num_buckets = F.col(SALT_BUCKETS_COLUMN)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return mark_skewed_keys(df, lookup, keys, size).select(
            *df.columns, salt.alias("_part")
        )

    # The partition ID spreads identical rows and, unlike a random salt, is stable across retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *(deal_by or rows.columns))
    row_salt = F.coalesce(F.pmod(row_hash, num_buckets), F.lit(0))
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(num_buckets - 1, F.lit(0))))
    salted_dfs = with_salt(rows, row_salt), with_salt(lookup, all_salts)
    return lookup_join(*salted_dfs, [*keys, "_part"], how).drop("_part")


def salted_join_by_day(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], size: str, day: str
) -> DataFrame:
    """Left-join like :func:`salted_join`, clustering the result by the date join key ``day``.

    A regular join spreads each day across all tasks, so writing by day needs a second shuffle after
    the join has fanned out the rows. Here both sides are shuffled once, by day and slice, and
    matched in a window. A high-volume day has many slices, and a skewed key spans several.
    """
    spark, stats = rows.sparkSession, Observation()
    lookup = lookup.observe(
        stats, F.sum(size).alias("total"), F.max(size).alias("largest")
    )
    lookup = materialize(lookup, "lookup")
    total_rows = stats.get["total"] or 0
    max_key_rows = stats.get["largest"] or 0
    lookup_values = F.struct(*lookup.drop(*keys, size).columns).alias("_found")
    combined = union_all(
        [rows, lookup.where(~any_null(*keys)).select(*keys, lookup_values)]
    )
    is_left_row = F.isnull("_found")
    base_slice = F.lit(0)
    salt = F.lit(0)

    if total_rows > ROWS_PER_SLICE:
        # Safe to broadcast: there is at most one row per day.
        num_slices = F.ceil(F.sum(size) / ROWS_PER_SLICE).alias("_slices")
        large_days = (
            lookup.groupBy(F.col(day).alias("_day"))
            .agg(num_slices)
            .where("_slices > 1")
        )
        combined = combined.join(
            F.broadcast(large_days), F.col(day) == F.col("_day"), "left"
        )
        base_slice = F.zeroifnull(F.pmod(F.xxhash64(*keys), F.col("_slices")))
    if max_key_rows > ROWS_PER_PART:
        num_buckets = F.coalesce(SALT_BUCKETS_COLUMN, F.lit(1))
        salt = F.col("_part")
        row_salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *rows.columns), num_buckets
        )
        salts = F.when(is_left_row, F.array(row_salt)).otherwise(
            F.sequence(F.lit(0), num_buckets - 1)
        )
        combined = mark_skewed_keys(combined, lookup, keys, size).withColumn(
            "_part", F.explode(salts)
        )

    combined = combined.select(
        *rows.columns, "_found", (base_slice + salt).alias("_slice")
    )
    num_partitions = ceil(total_rows / ROWS_PER_SLICE)
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        combined = combined.repartition(num_partitions, day, "_slice")
    else:
        combined = combined.repartition(day, "_slice")
    key_window = Window.partitionBy(F.xxhash64(*keys), *keys, "_slice")
    return (
        combined.withColumn("_matches", F.collect_list("_found").over(key_window))
        .where(is_left_row)
        .select(*rows.columns, F.inline_outer("_matches"))
    )


def mark_skewed_keys(
    rows: DataFrame, key_counts: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Add each skewed key's salt bucket count as :data:`SALT_BUCKETS_COLUMN` (null for other keys).

    The ``size`` column of ``key_counts`` holds the row count per key. ``rows`` is not shuffled.
    """
    key_hash = F.xxhash64(*keys)
    skewed_keys = (
        key_counts.where(F.col(size) > ROWS_PER_PART)
        .groupBy(key_hash.alias("_salted"))
        .agg(
            F.least(F.ceil(F.sum(size) / ROWS_PER_PART), F.lit(MAX_SALT_BUCKETS)).alias(
                SALT_BUCKETS_COLUMN
            )
        )
        .orderBy(F.desc(SALT_BUCKETS_COLUMN), "_salted")
        .limit(MAX_SALTED_KEYS)
    )
    return rows.join(
        F.broadcast(skewed_keys), key_hash == F.col("_salted"), "left"
    ).drop("_salted")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most ``rows`` whose key is not in ``keys_df``, without shuffling them. Null keys match.

    Each key in ``keys_df`` sets a bit in a fixed-size broadcast bitmap. As with a Bloom filter, the
    false positive rate grows with the number of keys, so an exact join must follow.
    """
    bitmap, word_matches, is_bit_set = _build_bitmap_filter(
        keys_df, F.xxhash64(*keys), keys
    )
    return rows.join(bitmap, word_matches & is_bit_set, "left_semi")


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows whose key is guaranteed to be unique.

    Only hashes are shuffled. Duplicate hashes set bits as in :func:`prefilter_by_keys`, so all rows
    of a key go to the same output. ``rows`` is evaluated three times and must be deterministic.
    """
    counts = rows.groupBy(F.xxhash64(*keys).alias("_hash")).count()
    bitmap, word_matches, is_bit_set = _build_bitmap_filter(
        counts.where("count > 1"), F.col("_hash"), keys
    )
    joined = rows.join(bitmap, word_matches, "left")
    is_candidate = F.coalesce(is_bit_set, F.lit(False))
    return tuple(
        joined.where(condition).drop(*bitmap.columns)
        for condition in (is_candidate, ~is_candidate)
    )


def _build_bitmap_filter(
    keys_df: DataFrame, key_hash: Column, keys: Sequence[str]
) -> tuple[DataFrame, Column, Column]:
    """Return a broadcast bitmap of hashes, its word join condition and its bit test predicate."""
    word_index, bit_mask = _bitmap_position(key_hash)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = _bitmap_position(F.xxhash64(*keys))
    return (
        F.broadcast(bitmap),
        word_index == F.col("_word"),
        F.col("_bits").bitwiseAND(bit_mask) != 0,
    )


def _bitmap_position(key_hash: Column) -> tuple[Column, Column]:
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return word_index, bit_mask


def asof_join(
    rows: DataFrame, versions: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Left-join each row to the attributes of its key's version valid at ``timestamp_col``.

    A version covers ``[valid_from, valid_to)`` and is open-ended if ``valid_to`` is null. Each
    key's time range is split into as many equal-width bins as it has versions. A row is compared
    only with the versions in its bin: two on average, regardless of the key's row or version count.
    """
    versions = materialize(versions, "versions")
    start_micros = F.unix_micros("valid_from")
    num_versions = F.count("*")
    bin_specs = versions.groupBy(key).agg(
        F.min(start_micros).alias("_origin"),
        ((F.max(start_micros) - F.min(start_micros)) / num_versions + 1).alias(
            "_width"
        ),
        (num_versions - 1).alias("_last_slot"),
    )

    def get_bin(column_name: str) -> Column:
        elapsed = F.unix_micros(column_name) - F.col("_origin")
        return F.least(F.floor(elapsed / F.col("_width")), "_last_slot")

    covered_bins = F.explode(F.sequence(get_bin("valid_from"), get_bin("valid_to")))
    binned_versions = lookup_join(versions, bin_specs, [key], "inner").select(
        F.struct(*versions.columns).alias("_version"), covered_bins.alias("_covered")
    )
    version = F.col("_version")
    timestamp = F.col(timestamp_col)
    same_bin = (F.col(key) == version[key]) & (F.col("_slot") == F.col("_covered"))
    is_expired = F.coalesce(version["valid_to"] <= timestamp, F.lit(False))
    attributes = versions.drop(key, "valid_from", "valid_to").columns
    return (
        lookup_join(rows, bin_specs, [key])
        .withColumn("_slot", get_bin(timestamp_col))
        .join(
            binned_versions,
            same_bin & (version["valid_from"] <= timestamp) & ~is_expired,
            "left",
        )
        .select(*rows.columns, *(version[name].alias(name) for name in attributes))
    )
