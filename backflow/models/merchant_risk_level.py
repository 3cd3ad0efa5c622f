"""Predict risk levels for new and unrated merchants from staff ratings of established ones."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.functions.transactions import is_approved, reversal_counts
from backflow.models.features import feature_vector, linear_score, smoothed_mean
from backflow.session import materialize
from backflow.vocabulary import RISK_LEVELS

# Number of transactions at which a merchant's own rates carry the same weight as the prior.
_PRIOR_TRANSACTIONS = 20


def predict_risk_levels(
    transactions: DataFrame, merchants: DataFrame, established_before: date
) -> DataFrame:
    """Predict risk level probabilities for every active merchant outside the training set.

    A multinomial logistic regression is trained on the rated merchants that joined before
    ``established_before``. Features come only from a merchant's transactions, never its rating.
    """
    activity = transactions.groupBy("merchant_id").agg(
        *reversal_counts(), F.count_if(is_approved()).alias("approvals")
    )
    is_established = F.col("affiliation_date") < established_before
    is_training = (F.col("risk_level").isin(*RISK_LEVELS) & is_established).eqNullSafe(
        True
    )
    ratings = merchants.select(
        "merchant_id", "risk_level", is_training.alias("teaches")
    )
    active_merchants = materialize(
        ratings.join(activity, "merchant_id"), "active-merchants"
    )
    scored = _with_probabilities(
        active_merchants.where("teaches"), active_merchants.where(~F.col("teaches"))
    )
    probability_cols = [f"p_{level}" for level in RISK_LEVELS]
    max_probability = F.greatest(*probability_cols)
    prediction_cases = (
        F.when(F.col(f"p_{level}") == max_probability, level)
        for level in reversed(RISK_LEVELS)
    )
    return scored.select(
        "merchant_id",
        "risk_level",
        "total_transactions",
        *probability_cols,
        F.coalesce(*prediction_cases).alias("predicted_level"),
    )


def _with_probabilities(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and add ``p_<level>`` columns to ``scoring_df``.

    If the training set has fewer than two levels, every row gets the same probabilities.
    """
    total = F.col("total_transactions")
    observed_levels, mean_reversal_rate, mean_approval_rate = train_df.agg(
        F.collect_set("risk_level"),
        F.avg(F.col("total_reversas") / total),
        F.avg(F.col("approvals") / total),
    ).first()
    levels = [level for level in RISK_LEVELS if level in observed_levels]
    class_scores = dict.fromkeys(levels or RISK_LEVELS, F.lit(1.0))
    if len(levels) > 1:
        features = {
            "reversal_trait": F.sqrt(_share("total_reversas", mean_reversal_rate)),
            "approval_trait": _share("approvals", mean_approval_rate),
            "volume_trait": F.log(total),
        }
        class_scores = _fit_class_scores(
            train_df.withColumns(features), list(features), levels
        )
        scoring_df = scoring_df.withColumns(features)
    total_score = sum(class_scores.values())
    probabilities = {
        f"p_{level}": class_scores.get(level, 0) / total_score for level in RISK_LEVELS
    }
    return scoring_df.withColumns(probabilities)


def _share(count_col: str, prior: float) -> Column:
    return smoothed_mean(
        F.col(count_col), F.col("total_transactions"), prior, _PRIOR_TRANSACTIONS
    )


def _fit_class_scores(
    train_df: DataFrame, feature_cols: list[str], levels: list[str]
) -> dict[str, Column]:
    """Fit the classifier and return an unnormalized probability expression for each level."""
    label = (F.array_position(F.lit(levels), F.col("risk_level")) - 1).alias("label")
    estimator = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-6)
    model = estimator.fit(train_df.select(feature_vector(feature_cols), label))
    class_params = zip(
        model.coefficientMatrix.toArray(), model.interceptVector.toArray(), strict=True
    )
    logits = [
        linear_score(feature_cols, weights, intercept)
        for weights, intercept in class_params
    ]
    return {
        level: F.exp(logit - F.greatest(*logits))
        for level, logit in zip(levels, logits, strict=True)
    }
