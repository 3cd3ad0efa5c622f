"""Parse raw text into typed, normalized values. Invalid input yields null, even in ANSI mode."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from backflow.vocabulary import CHANNEL_NAMES, COUNTRY_CODES, NO_REFERENCE, REVERSAL

# Decimal types for individual amounts and for their sums.
MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Date formats used by the source systems.
DATE_FORMATS = ("dd/MM/yyyy", "yyyy-MM-dd")

# Regex for each date part. Year 0000 is invalid.
_DATE_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def clean_amount(
    text: Column, *, keep_sign: bool = False, decimal_mark: str = "."
) -> Column:
    """Parse a monetary amount from its digits and decimal mark, rounded half up to cents.

    All other characters are stripped, by default including the sign: ``-50`` becomes 50.00 and
    ``12,50`` becomes 1250.00. With ``keep_sign``, a minus or an opening parenthesis before the
    digits makes the amount negative. Use ``decimal_mark=","`` for values such as ``1.234,56``.
    """
    if decimal_mark not in (".", ","):
        raise ValueError(
            f"The decimal mark must be a dot or a comma, not {decimal_mark!r}."
        )
    non_numeric = f"[^0-9{decimal_mark}]+"
    # Most amounts are already clean, and the rlike check costs half as much as regexp_replace.
    number = F.when(
        text.rlike(non_numeric), F.regexp_replace(text, non_numeric, "")
    ).otherwise(text)
    if decimal_mark == ",":
        number = F.translate(number, ",", ".")
    amount = number.try_cast(MONEY_TYPE)
    if keep_sign:
        return F.when(text.rlike("^[^0-9]*[-(]"), -amount).otherwise(amount)
    return amount


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid calendar date that exactly matches one of ``formats``.

    A format consists of ``yyyy``, ``MM``, ``dd`` and literal separators. The text is checked
    against each format's regex first, because a failed parse throws a costly JVM exception, which
    would happen on every other row of a mixed-format feed.
    """
    return F.coalesce(
        *(_parse_date_with_format(text, date_format) for date_format in formats)
    )


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    if any(date_format.count(part) != 1 for part in _DATE_PART_PATTERNS):
        raise ValueError(
            f"A date format needs yyyy, MM and dd once each: {date_format!r}."
        )
    pattern = re.sub(
        "|".join(_DATE_PART_PATTERNS),
        lambda match: _DATE_PART_PATTERNS[match[0]],
        re.escape(date_format),
    )
    parts = (
        text.substr(date_format.index(part) + 1, len(part))
        for part in _DATE_PART_PATTERNS
    )
    iso_text = (
        text
        if date_format == "-".join(_DATE_PART_PATTERNS)
        else F.concat_ws("-", *parts)
    )
    return F.when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))


def trim_lower(text: Column) -> Column:
    """Trim spaces (but not other whitespace) and convert to lowercase."""
    return F.lower(F.trim(text))


def trim_upper(text: Column) -> Column:
    """Trim spaces (but not other whitespace) and convert to uppercase."""
    return F.upper(F.trim(text))


def reference_or_default(reference: Column, transaction_type: Column) -> Column:
    """Fill a reversal's null reference with a sentinel. ``transaction_type`` must be normalized."""
    return F.coalesce(reference, F.when(transaction_type == REVERSAL, NO_REFERENCE))


def to_country_code(country: Column) -> Column:
    """Map a known country name to its two-letter code; trim and uppercase anything else."""
    return F.coalesce(
        _map_lookup(trim_lower(country), COUNTRY_CODES), trim_upper(country)
    )


def channel_name(channel: Column) -> Column:
    """Return the display name of a normalized channel, or null if it has none."""
    return _map_lookup(channel, CHANNEL_NAMES)


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, key)
