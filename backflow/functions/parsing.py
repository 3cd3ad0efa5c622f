"""Parse JSON and delimited text while preserving the original values."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.functions.columns import prevent_filter_pushdown

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A Unicode noncharacter, reserved for internal use, so it should never appear in source data.
_NUMBER_MARKER = chr(0xFDD0)
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+(?!\s*+:)"
)
_VALUE_PREFIX_CHARS = r":\[,"
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"{_VALUE_PREFIX_CHARS}]++|[{_VALUE_PREFIX_CHARS}](?!\s*+{_FLOAT_PATTERN}))*+'
    rf"[{_VALUE_PREFIX_CHARS}]\s*+)({_FLOAT_PATTERN})"
)


def with_parsed_json(
    df: DataFrame, col_name: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` into column ``col_name``, yielding null unless it is exactly one JSON value.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and must parse as the first of exactly two elements.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",null]"))
    parsed = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    is_single_value = (F.size(col_name) == 2) & F.get(col_name, 1).isNull()
    df = df.withColumn(col_name, prevent_filter_pushdown(parsed))
    return df.withColumn(col_name, F.when(is_single_value, F.get(col_name, 0)))


def escape_json_floats(json_text: Column) -> Column:
    """Encode JSON numbers with a fraction or an exponent as marker-prefixed strings.

    ``from_json`` would otherwise parse them as doubles, turning the amount 12345678.90 into the
    string ``1.23456789E7``. Use :func:`unescape_json_floats` to remove the markers after parsing.
    """
    return F.regexp_replace(json_text, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def unescape_json_floats(value: Column) -> Column:
    """Undo :func:`escape_json_floats` in a parsed value, which may be nested JSON text."""
    unescaped = F.regexp_replace(value, f'"?{_NUMBER_MARKER}([-+.0-9eE]+)"?', "$1")
    return F.when(value.contains(_NUMBER_MARKER), unescaped).otherwise(value)


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for any other text."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a delimited line into a variable-length array of fields.

    Enclosing double quotes are removed. Within a quoted field, delimiters are literal and a doubled
    quote is an escaped quote. Any other quote is treated as a literal character.
    """
    delimiter_pattern = re.escape(delimiter)
    quoted_pattern = '"(?:[^"]++|"")*+"'
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)),
        F.lit(f"(?s)({quoted_pattern}|.*?){delimiter_pattern}"),
        1,
    )

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{quoted_pattern}\z"), unquoted).otherwise(field)

    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, delimiter_pattern)
    )
