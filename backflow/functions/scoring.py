"""Rates, risk scores and severities.

Results are rounded half up from their exact value. This uses integer arithmetic, because
floating-point error can round an exact tie such as 57/800 in either direction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_SCALE = 4
MEAN_TYPE = "decimal(22,6)"

# Risk score = reversal rate * RATE_POINTS + points for the highest tier that the average amount
# exceeds (BASE_POINTS if none).
RATE_POINTS = 70
AMOUNT_TIERS = ((5000, 30), (1000, 15))
BASE_POINTS = 5

# Minimum reversal rate for each severity, most severe first.
SEVERITY_THRESHOLDS = ((0.30, "CRITICA"), (0.15, "ALTA"), (0.05, "MEDIA"))
NORMAL = "NORMAL"


def _divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers, rounding half up to an integer."""
    return F.call_function("div", dividend * 2 + divisor, divisor * 2)


def compute_rate(numerator_col: str, denominator_col: str) -> Column:
    """Return the ratio of two counts to four decimal places. The denominator must be positive."""
    scale = 10**RATE_SCALE
    return _divide_half_up(F.col(numerator_col) * scale, F.col(denominator_col)) / scale


def success_percentage(written: Column, dropped: Column) -> Column:
    """Return the percentage of rows written, to two decimal places, or null if there are no rows."""
    written = written.cast("decimal(30,0)")
    dropped = dropped.cast("decimal(30,0)")
    total = written + dropped
    basis_points = _divide_half_up(F.abs(written) * 10_000, F.abs(total))
    signed_points = F.when((written < 0) == (total < 0), basis_points).otherwise(
        -basis_points
    )
    return F.when(total != 0, signed_points / 100)


def mean_amount(total: Column, count: Column) -> Column:
    """Return the mean of ``count`` positive amounts that sum to ``total``, to six decimal places.

    Integer arithmetic in millionths is ten times faster than decimal arithmetic and is used when
    the total fits. For larger totals, the remainder is subtracted first so that the division is
    exact, which avoids double rounding.
    """
    millionth = F.lit("0.000001").cast("decimal(6,6)")
    fast_mean = _divide_half_up((total * 100).cast("long") * 10_000, count) * millionth
    remainder = total % (count * F.lit("0.0000001").cast("decimal(7,7)"))
    fallback_mean = (total - remainder) / count
    return F.when(total < 10**12, fast_mean.cast(MEAN_TYPE)).otherwise(
        fallback_mean.cast(MEAN_TYPE)
    )


def risk_score(
    reversal_rate: Column,
    average_amount: Column,
    tiers: Sequence[tuple[int, int]] = AMOUNT_TIERS,
) -> Column:
    """Compute a 5-100 score, to two decimals, from a rounded reversal rate and average amount."""
    scale = 10**RATE_SCALE
    scaled_rate = F.rint(reversal_rate * scale).cast("long")
    rate_hundredths = _divide_half_up(scaled_rate * RATE_POINTS * 100, F.lit(scale))
    tier_points = (
        F.when(average_amount > threshold, points) for threshold, points in tiers
    )
    return (rate_hundredths + F.coalesce(*tier_points, F.lit(BASE_POINTS)) * 100) / 100


def classify_severity(
    reversal_rate: Column, thresholds: Sequence[tuple[float, str]] = SEVERITY_THRESHOLDS
) -> Column:
    """Map a rounded reversal rate to a severity. Thresholds are inclusive lower bounds."""
    cases = (
        F.when(reversal_rate >= threshold, severity)
        for threshold, severity in thresholds
    )
    return F.coalesce(*cases, F.lit(NORMAL))
