"""Predict the probability that a payment will be reversed.

A logistic regression combines the payment's status, channel and amount with the historical reversal
rates of its merchant and user. These statistics are joined in from lookup tables, so the model
itself has about a dozen parameters regardless of the number of merchants and users.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.functions.transactions import is_approved, is_payment, is_reversal
from backflow.models.features import (
    to_numeric_feature,
    feature_vector,
    linear_score,
    smoothed_mean,
)
from backflow.operators.combine import lookup_join
from backflow.session import run_concurrently, materialize
from backflow.vocabulary import CHANNELS

# Target-encoded keys, each with the weight given to the base rate, in payments.
_SMOOTHING_BY_KEY = {"merchant_id": 25, "user_id": 25}

# Features are quantized to this step for training. Payments with identical features collapse into
# one weighted example, so the solver iterates over a bounded grid instead of every payment.
_GRID_STEP = 0.125


def label_payments(transactions: DataFrame) -> DataFrame:
    """Return the payments, labeled by whether a reversal in ``transactions`` references them."""
    reversed_ids = (
        transactions.where(is_reversal())
        .select(
            F.col("reference_id").alias("transaction_id"),
            F.lit(True).alias("was_reversed"),
        )
        .distinct()
    )
    payments = transactions.where(is_payment())
    return payments.join(reversed_ids, "transaction_id", "left").fillna(
        {"was_reversed": False}
    )


@dataclass(frozen=True)
class ReversalPropensityModel:
    """A trained reversal model. Predicts the base rate if the training data lacks either class.

    Attributes:
        records: Training statistics per merchant, user and currency, keyed by join column.
        base_rate: The smoothed reversal rate of the training payments.
        weights: The regression coefficient for each feature.
        intercept: The regression intercept.
    """

    records: Mapping[str, DataFrame]
    base_rate: float
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def train(cls, transactions: DataFrame) -> ReversalPropensityModel:
        """Train a model using only the payments and reversals in ``transactions``."""
        history = materialize(
            label_payments(transactions).drop("transaction_id"), "payments"
        )
        num_payments, num_reversed = history.agg(
            F.count("*"), F.count_if("was_reversed")
        ).first()
        base_rate = (num_reversed + 1) / (num_payments + 2)
        model = cls(
            _compute_history_stats(history),
            base_rate,
            {},
            math.log(base_rate / (1 - base_rate)),
        )
        return model._fitted_to(history) if 0 < num_reversed < num_payments else model

    def score(self, payments: DataFrame) -> DataFrame:
        """Add the reversal ``probability`` to payments that the model was not trained on."""
        features_df = self._with_records(payments).withColumns(
            self._features(in_history=False)
        )
        log_odds = linear_score(self.weights, self.weights.values(), self.intercept)
        return features_df.select(
            *payments.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
        )

    def _fitted_to(self, history: DataFrame) -> ReversalPropensityModel:
        features = self._features(in_history=True)
        quantized_features = [
            (F.rint(x / _GRID_STEP) * _GRID_STEP).alias(name)
            for name, x in features.items()
        ]
        agg_exprs = [
            F.avg(to_numeric_feature(F.col("was_reversed"))).alias("label"),
            F.count("*").alias("n"),
        ]
        train_df = materialize(
            self._with_records(history).groupBy(quantized_features).agg(*agg_exprs),
            "grid",
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="n", regParam=1e-4, tol=1e-4
        )
        model = estimator.fit(train_df.select(feature_vector(features), "label", "n"))
        weights = dict(
            zip(features, model.coefficients.toArray().tolist(), strict=True)
        )
        return replace(self, weights=weights, intercept=model.intercept)

    def _with_records(self, payments: DataFrame) -> DataFrame:
        for key, stats_df in self.records.items():
            payments = lookup_join(payments, stats_df, [key])
        return payments

    def _features(self, *, in_history: bool) -> dict[str, Column]:
        """Build the feature expressions, keyed by name.

        With ``in_history``, each payment is excluded from its own merchant and user statistics
        (leave-one-out) to avoid target leakage.
        """

        def log_odds(key: str) -> Column:
            num_payments = F.zeroifnull(f"{key}_payments")
            num_reversed = F.zeroifnull(f"{key}_reversed")
            if in_history:
                num_payments = num_payments - 1
                num_reversed = num_reversed - F.col("was_reversed").cast("int")
            rate = smoothed_mean(
                num_reversed, num_payments, self.base_rate, _SMOOTHING_BY_KEY[key]
            )
            return F.log(rate / (1 - rate))

        features = {
            **{f"{key}_log_odds": log_odds(key) for key in _SMOOTHING_BY_KEY},
            **{f"on_{channel}": F.col("channel") == channel for channel in CHANNELS},
            "is_approved": is_approved(),
            "lacks_status": F.isnull("status"),
            "has_reference": F.isnotnull("reference_id"),
            "relative_amount": F.tanh((F.log("amount") - F.col("usual_amount")) / 2),
        }
        return {name: to_numeric_feature(feature) for name, feature in features.items()}


def backtest(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Train on days before ``cutoff`` and return each remaining payment's label and probability."""
    is_training = F.col("transaction_date") < cutoff
    model = ReversalPropensityModel.train(transactions.where(is_training))
    scored = model.score(label_payments(transactions).where(~is_training))
    return scored.select("transaction_id", "was_reversed", "probability")


def _compute_history_stats(history: DataFrame) -> dict[str, DataFrame]:
    aggs_by_key = {
        key: {
            f"{key}_payments": F.count("*"),
            f"{key}_reversed": F.count_if("was_reversed"),
        }
        for key in _SMOOTHING_BY_KEY
    }
    aggs_by_key["currency"] = {"usual_amount": F.avg(F.log("amount"))}

    def compute_stats(key: str) -> tuple[str, DataFrame]:
        agg_exprs = [expr.alias(name) for name, expr in aggs_by_key[key].items()]
        return key, materialize(history.groupBy(key).agg(*agg_exprs), "track-record")

    return dict(
        run_concurrently(
            history.sparkSession, [partial(compute_stats, key) for key in aggs_by_key]
        )
    )
