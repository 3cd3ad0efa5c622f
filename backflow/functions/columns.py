"""Small general-purpose column helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_null(*col_names: str) -> Column:
    """Return whether any of the named columns is null."""
    return reduce(operator.or_, map(F.isnull, col_names))


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_col(name: str) -> Column:
    """Return a top-level column by exact name, even if the name contains dots or backticks."""
    return F.col(quote_identifier(name))


def prevent_filter_pushdown(expression: Column) -> Column:
    """Prevent a downstream filter from re-evaluating an expensive ``expression``.

    The optimizer pushes a filter below a projection by inlining the projected expression. It
    cannot do so through a generator, and exploding a single-element array leaves rows unchanged.
    """
    return F.explode(F.array(expression))
