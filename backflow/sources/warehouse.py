"""The warehouse: a directory of tables and the checkpoints of the flows that write to them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from backflow.functions.columns import quote_identifier, quote_literal
from backflow.session import new_scratch_path
from backflow.sources import catalog
from backflow.sources.bronze import Bronze
from backflow.sources.filesystem import FileSystem
from backflow.sources.revisions import MergeOnReadTable
from backflow.sources.table import Table, TableSpec
from backflow.tables import ALL_TABLES, ROLE_MEMBERS

_GENERATION_PREFIX = "generation-"
_PUBLISHED = "_PUBLISHED"


class Warehouse:
    """Tables under ``root/<layer>/<name>``, with checkpoints under ``root/progress``.

    The root is one generation directory under the warehouse location. A full refresh builds the
    next generation separately and publishes it once complete, so readers never see a partial
    rebuild and nothing is deleted. Old generations are left to the storage retention policy.
    Tables preserved across refreshes, such as the event log, are stored directly under the location.
    """

    def __init__(self, spark: SparkSession, location: str, generation: int = 0):
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.qualified(location)
        self.root = f"{self.location}/{_GENERATION_PREFIX}{generation:04d}"

    @classmethod
    def current(cls, spark: SparkSession, location: str) -> Warehouse:
        """Return the latest published generation at ``location``, falling back to generation 0."""
        for generation in sorted(_list_generations(spark, location), reverse=True):
            warehouse = cls(spark, location, generation)
            if warehouse.files.exists(f"{warehouse.root}/{_PUBLISHED}"):
                return warehouse
        return cls(spark, location)

    @classmethod
    def next_generation(cls, spark: SparkSession, location: str) -> Warehouse:
        """Return an empty warehouse that becomes current at ``location`` once published."""
        return cls(
            spark, location, max(_list_generations(spark, location), default=0) + 1
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def publish(self) -> None:
        """Make this generation the current one."""
        self.files.touch(f"{self.root}/{_PUBLISHED}")

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it has been written yet."""
        base_dir = self.location if spec.outlives_refresh else self.root
        path = f"{base_dir}/{spec.layer}/{spec.name}"
        progress_dir = f"{base_dir}/progress/{spec.name}"
        return (MergeOnReadTable if spec.revised_by else Table)(
            self.spark, spec, path, progress_dir
        )

    def bronze(self, source_name: str) -> Bronze:
        """Return the bronze table for a source."""
        return Bronze(self, source_name)

    def written_tables(self) -> list[Table]:
        """List the tables that exist in storage, across all layers."""
        all_tables = [
            *(bronze.table() for bronze in Bronze.all_in(self)),
            *map(self.table, ALL_TABLES),
        ]
        return [table for table in all_tables if self.files.exists(table.path)]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a snapshot of a table."""
        return self.table(spec).read()

    def store(
        self, spec: TableSpec, df: DataFrame, *, gathered: bool = False
    ) -> DataFrame:
        """Create or overwrite a table and return its new contents."""
        table = self.table(spec)
        table.replace(df, gathered=gathered)
        return table.read()

    def register(self, database: str, tables: Iterable[Table]) -> None:
        """Register ``tables`` under ``database`` in the session catalog, with PII protected."""
        quoted_database = quote_identifier(database)
        quoted_location = quote_literal(self.root)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted_database} LOCATION {quoted_location}"
        )
        for table in tables:
            catalog.register(database, table, self.table(ROLE_MEMBERS))


def _list_generations(spark: SparkSession, location: str) -> list[int]:
    generation_dirs = FileSystem(spark, location).names(
        location, rf"{_GENERATION_PREFIX}\d+"
    )
    return [int(name.removeprefix(_GENERATION_PREFIX)) for name in generation_dirs]
