"""Skew-resistant running totals and lag/lead values.

A plain window sorts each group in a single task. Here rows are range-partitioned, so a large group
spans many partitions. Each partition is processed locally and combined with a summary of the
preceding partitions. Only the first and last group in a partition need a summary, so the summaries
do not grow with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from backflow.session import materialize


@dataclass(frozen=True)
class RangePartitions:
    """A DataFrame range-partitioned by nullable grouping ``keys``, then by ``order``."""

    ranged: DataFrame
    keys: Sequence[str]
    order: str

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> RangePartitions:
        """Range-partition ``df`` and materialize it so retries cannot change the boundaries."""
        partitioned = df.repartitionByRange(*keys, order_col).withColumn(
            "_range", F.spark_partition_id()
        )
        return cls(materialize(partitioned, "ranges"), keys, order_col)

    def rows(self) -> DataFrame:
        """Return the DataFrame with any added columns, without the internal partition id."""
        return self.ranged.drop("_range")

    def where(self, condition: Column) -> RangePartitions:
        """Filter rows by ``condition``, preserving their partition ids."""
        return replace(self, ranged=materialize(self.ranged.where(condition), "ranges"))

    def with_sums(
        self, values: Mapping[str, Column | str], *, following: bool = False
    ) -> RangePartitions:
        """Add a running sum of each named value over the group's preceding or ``following`` rows."""

        def preceding_sum(value: Column | str, window: WindowSpec) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            return F.coalesce(F.sum(value).over(frame), F.lit(0))

        summary_window, local_window = self._windows(following)
        return self._extend(
            {
                f"_{name}": preceding_sum(F.sum(value), summary_window)
                for name, value in values.items()
            },
            {
                name: F.zeroifnull(f"_{name}")
                + preceding_sum(values[name], local_window)
                for name in values
            },
        )

    def with_neighbour(
        self, name: str, value: Column | str, *, following: bool = False
    ) -> RangePartitions:
        """Add the lag of ``value`` within each group, or its lead if ``following`` is set.

        The value and order columns must be non-null, and the order must be unique within a group.
        """
        summary_window, local_window = self._windows(following)
        boundary_value = (F.min_by if following else F.max_by)(value, self.order)
        return self._extend(
            {f"_{name}": F.lag(boundary_value).over(summary_window)},
            {name: F.coalesce(F.lag(value).over(local_window), f"_{name}")},
        )

    def _windows(self, descending: bool) -> tuple[WindowSpec, WindowSpec]:
        direction = F.desc if descending else F.asc
        return (
            Window.partitionBy("_group").orderBy(direction("_range")),
            Window.partitionBy("_range", *self.keys).orderBy(direction(self.order)),
        )

    def _extend(
        self, summary_cols: Mapping[str, Column], output_cols: Mapping[str, Column]
    ) -> RangePartitions:
        """Compute ``summary_cols`` for boundary groups, join them back and add ``output_cols``."""
        join_keys = ["_group", "_range"]
        df = self.ranged.withColumn(
            "_group", F.struct(F.lit(True).alias("_any"), *self.keys)
        )
        boundaries = df.groupBy("_range").agg(
            F.array(F.min("_group"), F.max("_group")).alias("ends")
        )
        boundaries = boundaries.select(F.explode("ends").alias("_group"), "_range")
        summaries = (
            df.join(F.broadcast(boundaries), join_keys, "left_semi")
            .groupBy(join_keys)
            .agg(*(value.alias(name) for name, value in summary_cols.items()))
        )
        extended = df.join(F.broadcast(summaries), join_keys, "left").withColumns(
            dict(output_cols)
        )
        return replace(self, ranged=extended.drop("_group", *summary_cols))
