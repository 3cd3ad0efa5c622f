"""Test that running values over range partitions match standard window functions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from backflow.operators.running import RangePartitions
from tests.support import assert_same_records, records, settings


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("following", [False, True])
def test_running_sum_and_lag_match_window_across_range_partitions(
    spark, keys, following
):
    key_expr = "CASE id % 3 WHEN 0 THEN 20 WHEN 1 THEN id % 40 END AS key"
    df = spark.range(300).selectExpr("id", key_expr)
    predicate = ~F.col("id").between(60, 240)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranges = RangePartitions.of(df, keys, "id").where(predicate)
    summed_ranges = ranges.with_sums({"total": "id"}, following=following)
    actual_df = summed_ranges.with_neighbour(
        "neighbour", "id", following=following
    ).rows()

    window = Window.partitionBy(*keys).orderBy(F.desc("id") if following else "id")
    total = F.sum("id").over(window) - F.col("id")
    expected_df = df.where(predicate).withColumns(
        {"total": total, "neighbour": F.lag("id").over(window)}
    )
    assert_same_records(records(actual_df), records(expected_df))
