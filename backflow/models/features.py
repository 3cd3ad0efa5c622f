"""Feature engineering and scoring helpers shared by the models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Compute a mean smoothed toward ``prior`` with ``prior_weight`` pseudo-observations."""
    return (total + prior * prior_weight) / (count + prior_weight)


def to_numeric_feature(feature: Column) -> Column:
    """Cast a feature to double, mapping true to 1 and null to 0."""
    return F.zeroifnull(feature.cast("double"))


def feature_vector(columns: Iterable[str]) -> Column:
    """Assemble double columns into a Spark ML ``features`` vector."""
    return array_to_vector(F.array(*columns)).alias("features")


def linear_score(
    columns: Iterable[str], weights: Iterable[float], intercept: float
) -> Column:
    """Apply fitted weights to double columns, without sending the fitted model to executors."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))
