"""Shared helpers for document text, document keys and Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from backflow.session import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

_OUTPUT_BATCH_ROWS = 256


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(column))


def document_key() -> Column:
    """Build a sort key that orders documents by id, nulls last, with a text hash as tiebreaker."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def materialize_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Add a unique ``row`` id and materialize ``df`` so the ids are stable across task retries."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()), label)


def make_document_udf(func: Callable, return_type_ddl: str) -> Callable[..., Column]:
    """Wrap a per-document Python function in an Arrow UDF.

    Inputs are decoded row by row and results are encoded in small chunks, so a full batch is never
    held in memory as Python objects.
    """
    result_type = DataType.fromDDL(return_type_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (func(*(value.as_py() for value in row)) for row in zip(*columns))
        arrays = [pa.array([], arrow_type)]
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            arrays.append(pa.array(chunk, arrow_type))
        return pa.concat_arrays(arrays)

    return F.arrow_udf(apply, result_type)
