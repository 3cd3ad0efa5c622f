"""Mergeable distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**12 registers: at most 4 KiB per sketch, for a relative standard error of about 1.6%.
_HLL_LG_CONFIG_K = 12


def distinct_count_sketch(name: str) -> Column:
    """Aggregate the non-null values of a column into a HyperLogLog sketch.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(name), F.xxhash64(name)), _HLL_LG_CONFIG_K
    )


def distinct_estimate(name: str) -> Column:
    """Estimate the number of distinct non-null values of a column."""
    return F.hll_sketch_estimate(distinct_count_sketch(name))
