"""Bronze tables with string columns discovered from source files and additive schema evolution."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import TYPE_CHECKING
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.entities import ENTITIES, USERS
from backflow.functions.columns import quote_identifier, quoted_col
from backflow.functions.times import is_in_dates, to_utc_date
from backflow.sources.table import BatchId, Table, TableSpec, file_name
from backflow.tables import INGESTED_FILES

if TYPE_CHECKING:
    from backflow.sources.warehouse import Warehouse

LINEAGE_COLUMN_TYPES = {
    "_ingestion_date": "timestamp",
    "source_file": "string",
    "_source_system": "string",
}

_TABLE_PREFIX = "bronze_"


def build_bronze_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema for the given string columns plus the lineage columns."""
    types = dict.fromkeys(columns, "string") | LINEAGE_COLUMN_TYPES
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in types.items()
    )


class Bronze:
    """Manages one source's bronze table and tracks its discovered schema."""

    def __init__(self, warehouse: Warehouse, source_name: str):
        self.source_name = source_name
        self._warehouse = warehouse
        self.table_name = _TABLE_PREFIX + quote(source_name, safe="")
        self._schemas = f"{warehouse.root}/schemas/{self.table_name}"
        self._withdrawn = f"{warehouse.location}/withdrawn/{self.table_name}"
        self._expected = next(
            (e.columns for e in ENTITIES if e.name == source_name), []
        )

    @classmethod
    def all_in(cls, warehouse: Warehouse) -> list[Bronze]:
        """Return the bronze tables of all sources with at least one discovered column."""
        table_names = warehouse.files.names(f"{warehouse.root}/schemas")
        return [
            cls(warehouse, unquote(name.removeprefix(_TABLE_PREFIX)))
            for name in table_names
        ]

    def columns(self) -> dict[str, str]:
        """Map source column names to table column names, in discovery order.

        Source names are case-sensitive but Spark's are not, so underscores are appended to any
        name that is empty or would collide with another column.
        """
        used_names = {
            "",
            *(name.lower() for name in (*LINEAGE_COLUMN_TYPES, *self._expected)),
        }
        column_mapping = {}
        for name in self._discovered():
            column_mapping[name] = name
            while (
                name not in self._expected
                and column_mapping[name].lower() in used_names
            ):
                column_mapping[name] += "_"
            used_names.add(column_mapping[name].lower())
        return column_mapping

    def widen(self, column_names: Iterable[str]) -> None:
        """Add any new ``column_names`` to the schema. Existing rows read as null in new columns."""
        known_columns = self._discovered()
        merged_columns = list(dict.fromkeys([*known_columns, *column_names]))
        if merged_columns != known_columns:
            schema_path = f"{self._schemas}/{len(merged_columns):05d}.json"
            self._warehouse.files.create_text(schema_path, json.dumps(merged_columns))

    def table(self) -> Table:
        """Return the table with its current schema, which always includes the entity's columns."""
        schema = build_bronze_schema([*self._expected, *self.columns().values()])
        comment = f"Raw {self.source_name} records as text, with the file and time they came in"
        has_pii = self.source_name == USERS.name
        spec = TableSpec(self.table_name, "bronze", comment, schema, personal=has_pii)
        return self._warehouse.table(spec)

    def select(
        self,
        column_names: Iterable[str],
        source_aliases: Mapping[str, str] | None = None,
        *,
        stream: bool = False,
        files: Sequence[str] | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Select the given columns plus the lineage columns.

        ``source_aliases`` maps columns to their alternative names in the source. Columns never seen
        in the source are null. ``with_file`` adds ``_file``, the name of the table data file that
        contains the row, and ``files`` restricts a batch read to the named data files.
        """
        column_mapping = self.columns()
        table = self.table()

        def resolve_column(name: str) -> Column:
            aliases = (source_aliases or {}).get(name), name
            candidates = (
                quoted_col(column_mapping[alias])
                for alias in aliases
                if alias in column_mapping
            )
            return F.coalesce(*candidates, F.lit(None).cast("string")).alias(name)

        if stream:
            df = table.stream()
        else:
            df = table.read() if files is None else table.read_files(files)
        file_cols = [file_name(df).alias("_file")] if with_file else []
        return df.select(
            *map(resolve_column, column_names), *LINEAGE_COLUMN_TYPES, *file_cols
        )

    def files(self) -> DataFrame:
        """Return the files ingested from this source and the columns in each."""
        files_df = self._warehouse.read(INGESTED_FILES)
        return files_df.where(F.col("_source_system") == self.source_name)

    def append(self, df: DataFrame, batch_id: BatchId) -> int:
        """Append records with lineage, idempotently per ``batch_id``. Missing columns are null."""
        table = self.table()
        missing_cols = {
            name: F.lit(None) for name in table.schema.names if name not in df.columns
        }
        return table.append(
            df.where(~self._is_withdrawn()).withColumns(missing_cols), batch_id
        )

    def adopt(self, raw: DataFrame, batch_id: BatchId) -> int:
        """Import externally ingested records that already have lineage columns."""
        self.widen(name for name in raw.columns if name not in LINEAGE_COLUMN_TYPES)
        return self.append(raw, f"adopted-{batch_id}")

    def inherit(self, previous: Bronze) -> int:
        """Copy the rows and file ingestion state from a previous generation."""
        self.widen(previous.columns())
        rows_written = self.append(previous.table().read(), "inherited")
        self.table().resume_from(previous.table())
        return rows_written

    def withdraw(self, ingestion_date: date) -> None:
        """Exclude records with this UTC ingestion date from future appends in every generation."""
        self._warehouse.files.touch(f"{self._withdrawn}/{ingestion_date.isoformat()}")

    def has_withdrawn_rows(self) -> bool:
        """Return whether the table still contains records from a withdrawn ingestion date."""
        return not self.table().read().where(self._is_withdrawn()).isEmpty()

    def _is_withdrawn(self) -> Column:
        withdrawn_dates = self._warehouse.files.names(self._withdrawn)
        return is_in_dates(
            to_utc_date("_ingestion_date"), map(date.fromisoformat, withdrawn_dates)
        )

    def _discovered(self) -> list[str]:
        fs = self._warehouse.files
        versions = sorted(fs.names(self._schemas, r"\d+\.json"), key=len)
        return (
            json.loads(fs.read_text(f"{self._schemas}/{versions[-1]}"))
            if versions
            else []
        )
