"""Edge-case tests for column expressions, against hand-written values and exact arithmetic."""

from __future__ import annotations

import csv
import io
import json
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backflow.functions import cleaning, parsing, scoring, times
from backflow.session import create_literal_df
from tests.support import at, records
from tests.support import settings as session_settings

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def x():
    return F.col("x")


def y():
    return F.col("y")


def evaluate_expression(spark, expression, inputs, schema="x string") -> list:
    """Evaluate ``expression`` for each input, given as a scalar or a tuple of column values."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    result_df = create_literal_df(spark, rows, schema).select(
        expression.alias("result")
    )
    return [row["result"] for row in records(result_df)]


def assert_expression_results(
    spark, expression, cases: dict, schema="x string"
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, schema))) == cases
    )


def round_half_up(value: Fraction, places: int) -> Fraction:
    return Fraction(floor(value * 10**places + Fraction(1, 2)), 10**places)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_clean_amount_keeps_only_digits_and_dots(spark, ansi):
    cases = {
        "$1,234.50": "1234.50",
        "-50.00": "50.00",
        "12,50": "1250.00",
        "S/. 100": "0.10",
        "1.005": "1.01",
        "0.004": "0.00",
        "5.": "5.00",
        "9" * 16: "9" * 16 + ".00",
        **dict.fromkeys(
            ["N/A", "1.2.3", ".", "", "1" + "0" * 16, "9" * 16 + ".995", None]
        ),
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark, cleaning.clean_amount(x()).cast("string"), cases
        )


def test_clean_amount_supports_sign_and_decimal_comma(spark):
    amount = cleaning.clean_amount(x(), keep_sign=True, decimal_mark=",").cast("string")
    assert_expression_results(
        spark, amount, {"1.234,56": "1234.56", "$ -5": "-5.00", "(3,1)": "-3.10"}
    )
    with pytest.raises(ValueError, match="decimal mark"):
        cleaning.clean_amount(x(), decimal_mark="'")


@few_examples
@given(texts=st.lists(st.text("0001599.,-$ e", max_size=45), min_size=50, max_size=100))
def test_clean_amount_matches_exact_arithmetic(spark, texts):
    def parse_exact_amount(text: str) -> Fraction | None:
        cleaned = re.sub("[^0-9.]", "", text)
        amount = (
            round_half_up(Fraction(cleaned), 2)
            if re.fullmatch(r"\d+\.?\d*|\.\d+", cleaned)
            else None
        )
        return amount if amount is not None and amount < 10**16 else None

    assert evaluate_expression(spark, cleaning.clean_amount(x()), texts) == list(
        map(parse_exact_amount, texts)
    )


def test_parse_date_requires_valid_date_and_exact_format(spark):
    invalid_dates = [
        "5/3/2024",
        "31/02/2024",
        "2023-02-29",
        "2024-03-05 10:00",
        " 2024-03-05",
        "0000-01-01",
    ]
    cases = {
        "05/03/2024": date(2024, 3, 5),
        "2024-03-05": date(2024, 3, 5),
        "29/02/2024": date(2024, 2, 29),
        **dict.fromkeys(
            [*invalid_dates, "2024-03-05\n", "01/01/0000", "2024", "", None]
        ),
    }
    assert_expression_results(spark, cleaning.parse_date(x()), cases)


def test_date_formats_are_tried_in_order(spark):
    parsed = cleaning.parse_date(x(), ["dd.MM.yyyy", "MM.dd.yyyy"])
    cases = {
        "05.03.2024": date(2024, 3, 5),
        "03.15.2024": date(2024, 3, 15),
        "05x03x2024": None,
    }
    assert_expression_results(spark, parsed, cases)
    with pytest.raises(ValueError, match="once each"):
        cleaning.parse_date(x(), ["dd/MM/yy"])


def test_country_code_normalization_is_idempotent(spark):
    cases = {
        " Perú ": "PE",
        "MEXICO": "MX",
        "br": "BR",
        "\tchile": "\tCHILE",
        None: None,
    }
    assert_expression_results(spark, cleaning.to_country_code(x()), cases)
    assert_expression_results(
        spark, cleaning.to_country_code(cleaning.to_country_code(x())), cases
    )


def test_compute_rate_rounds_exact_ratio_half_up(spark):
    pairs = [
        (count, total)
        for total in (3, 160, 800, 20_000)
        for count in range(0, total + 1, 3)
    ]
    pairs.append((57 * 10**10, 800 * 10**10))
    expected = [float(round_half_up(Fraction(*pair), 4)) for pair in pairs]
    assert (
        evaluate_expression(
            spark, scoring.compute_rate("x", "y"), pairs, "x bigint, y bigint"
        )
        == expected
    )


def test_mean_amounts_are_rounded_only_once(spark):
    just_below_ties = [
        (Decimal("4999999.99") + offset, 10**13) for offset in (0, 10**13)
    ]
    pairs = [
        *just_below_ties,
        (Decimal("0.01"), 20_000),
        (Decimal("9" * 18 + ".99"), 700),
    ]
    means = evaluate_expression(
        spark, scoring.mean_amount(x(), y()), pairs, "x decimal(28,2), y bigint"
    )
    assert means == [
        round_half_up(Fraction(total) / count, 6) for total, count in pairs
    ]


def test_risk_score_is_exact_for_all_rates_and_tiers(spark):
    points_by_amount = {"1000": 5, "1000.01": 15, "5000": 15, "5000.01": 30}
    cases = {
        (rate_bps / 10_000, Decimal(avg_amount)): float(
            round_half_up(Fraction(70 * rate_bps, 10_000) + points, 2)
        )
        for rate_bps in range(10_001)
        for avg_amount, points in points_by_amount.items()
    }
    assert_expression_results(
        spark, scoring.risk_score(x(), y()), cases, "x double, y decimal(22,6)"
    )


def test_rate_at_threshold_gets_higher_severity(spark):
    cases = {
        0.0499: "NORMAL",
        0.05: "MEDIA",
        0.1499: "MEDIA",
        0.15: "ALTA",
        0.3: "CRITICA",
    }
    assert_expression_results(spark, scoring.classify_severity(x()), cases, "x double")


def test_success_percentage_requires_nonzero_total(spark):
    cases = {
        (95, 5): 95.0,
        (1, 31): 3.13,
        (2**62, 2**62): 50.0,
        (0, 0): None,
        (7, None): None,
    }
    assert_expression_results(
        spark, scoring.success_percentage(x(), y()), cases, "x bigint, y bigint"
    )


def test_timestamps_truncate_to_day_and_hour_in_utc(spark):
    end_of_day = at(23.9999999)
    assert_expression_results(
        spark, times.to_utc_date(x()), {end_of_day: date(2025, 1, 1)}, "x timestamp"
    )
    assert_expression_results(
        spark,
        times.truncate_timestamp(x(), times.HOUR),
        {end_of_day: at(23)},
        "x timestamp",
    )


@few_examples
@given(
    lines=st.lists(
        st.lists(st.text('ab ,|;"\\ñ', max_size=6), min_size=2), min_size=20
    ),
    delimiter=st.sampled_from(",|;\t"),
)
def test_split_fields_round_trips_csv(spark, lines, delimiter):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(lines)
    csv_lines = buffer.getvalue().splitlines()
    assert (
        evaluate_expression(spark, parsing.split_fields(x(), delimiter), csv_lines)
        == lines
    )


def test_long_values_are_parsed_without_truncation(spark):
    value = 'a "quoted", \\ value ' * 20_000
    line = '"' + value.replace('"', '""') + '",end'
    assert evaluate_expression(spark, parsing.split_fields(x(), ","), [line]) == [
        [value, "end"]
    ]

    fields = {f"k{n}": "v" for n in range(20_000)} | {"long": value}
    document = json.dumps(fields).removesuffix("}") + ',"n":1.50}'
    df = create_literal_df(spark, [[document]], "x string")
    df = parsing.with_parsed_json(
        df, "y", parsing.escape_json_floats(x()), "map<string,string>"
    )
    assert df.select(y()["long"], parsing.unescape_json_floats(y()["n"])).first() == (
        value,
        "1.50",
    )
