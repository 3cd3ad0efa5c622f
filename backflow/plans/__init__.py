"""Named queries over an :class:`~backflow.sources.archive.Archive`.

Each query takes a SparkSession and the archive directory and returns a DataFrame. Queries that
wrap a job run it against a new warehouse under ``spark.checkpoint.dir`` and return its output.
Those expressible in SQL have an independent DuckDB implementation in ``sql/<name>.sql``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in this package's modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module_info.name and not name.startswith("_"):
                queries[name] = query
    return queries


def load_duckdb_sql(name: str) -> str:
    """Load a query's DuckDB SQL, which reads from views named after the archive's tables.

    Dependencies listed in a file's ``-- uses:`` lines are recursively inlined as CTEs.
    """
    sql = (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = ", ".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE))
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_duckdb_sql(dep)})" for dep in dependencies.split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
