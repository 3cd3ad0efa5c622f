"""Merge-on-read tables that implement upserts by appending only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow.operators.combine import prefilter_by_keys
from backflow.operators.dedup import deduplicate
from backflow.sources.table import Table

REVISION_COLUMN = "revision"

# Below this size, shuffling the whole table is faster than first finding the updated keys.
LARGE_TABLE_BYTES = 16 << 20


class MergeOnReadTable(Table):
    """A table that versions rows by batch ID and returns the latest version of each key on read.

    Late-arriving rows update a few keys across many dates, so overwriting partitions would rewrite
    weeks of data. Superseded rows remain in storage until the table is replaced or fully refreshed.
    Keys must be unique within each write.
    """

    def read(self, partitions: Sequence[date] | None = None) -> DataFrame:
        """Read the latest row for each key, optionally restricted to the given partitions."""
        rows = super().read(partitions)
        if self._revision_count() <= 1:
            return rows.drop(REVISION_COLUMN)
        return self._newest(
            rows, few_copies=self._files.size(self.path) >= LARGE_TABLE_BYTES
        )

    def before(self, batch: int, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows written before ``batch`` for the keys in ``keys_df``.

        The key filter is approximate, so the result may include a few other keys.
        """
        rows = (
            super()
            .read(self.partitions_of(keys_df))
            .where(F.col(REVISION_COLUMN) < batch)
        )
        return self._newest(prefilter_by_keys(rows, keys_df, self.spec.revised_by))

    def history(self, end_batch: int) -> DataFrame:
        """Return all row versions written before ``end_batch``, including superseded ones."""
        return super().read().where(F.col(REVISION_COLUMN) < end_batch)

    def replace(self, rows: DataFrame, *, gathered: bool = False) -> int:
        """Overwrite the table with ``rows`` at revision -1, so any batch can supersede them."""
        return super().replace(
            rows.withColumn(REVISION_COLUMN, F.lit(-1)), gathered=gathered
        )

    def revise(self, changes_df: DataFrame, batch: int) -> int:
        """Upsert rows, idempotently per ``batch``. Batch IDs must increase monotonically."""
        return self.append(changes_df.withColumn(REVISION_COLUMN, F.lit(batch)), batch)

    def as_sql(self) -> str:
        """Return a SQL query that resolves the latest row for each key every time it runs."""
        window_spec = f"PARTITION BY {', '.join(self.spec.revised_by)} ORDER BY {REVISION_COLUMN} DESC"
        ranked_query = f"SELECT *, row_number() OVER ({window_spec}) AS _age FROM ({super().as_sql()})"
        return f"SELECT * EXCEPT ({REVISION_COLUMN}, _age) FROM ({ranked_query}) WHERE _age = 1"

    def _revision_count(self) -> int:
        """Return the number of batches, plus one if there are base rows from :meth:`replace`."""
        batches = self.batches()
        entries = self._files.names(self.path, r"[^_.].*")
        return len(batches) + (len(entries) > len(batches))

    def _newest(self, rows: DataFrame, *, few_copies: bool = False) -> DataFrame:
        keys = self.spec.revised_by
        latest_df = deduplicate(
            rows, keys, keep="last", arrival=REVISION_COLUMN, few_copies=few_copies
        )
        return latest_df.drop(REVISION_COLUMN)
