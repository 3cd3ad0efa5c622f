"""Model tests covering holdout accuracy, data leakage and minimal inputs."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from backflow.entities import MERCHANTS
from backflow.models.merchant_clusters import cluster_merchants
from backflow.models.merchant_day_outliers import score_daily_outliers
from backflow.models.merchant_risk_level import predict_risk_levels
from backflow.models.reversal_propensity import backtest
from backflow.models.volume_forecast import forecast_volume
from backflow.operators.curation import curate
from backflow.plans import models
from backflow.sources.archive import Archive
from backflow.tables import SILVER_MERCHANTS
from backflow.vocabulary import CHANNELS, RISK_LEVELS
from tests.support import (
    curated,
    create_df,
    merchant,
    records,
    run_duckdb_query,
    make_transaction,
    values,
)

NEW_YEAR = date(2025, 1, 1)
ESTABLISHED_CUTOFF = date(2024, 4, 1)
TRAIN_FROM = date(2024, 11, 1)
TRAIN_TO = date(2025, 1, 10)


@pytest.fixture(scope="module")
def large(samples):
    """Return the path of an archive with enough rare outcomes to measure accuracy."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def transactions(large):
    return pd.DataFrame(run_duckdb_query(large, "curated_transactions"))


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outranks a negative (ties count half)."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives


def label_payments(df: pd.DataFrame) -> pd.DataFrame:
    payments = df[df.transaction_type == "pago"]
    reversed_ids = df[df.transaction_type == "reversa"].reference_id
    return payments.assign(outcome=payments.transaction_id.isin(reversed_ids))


def test_propensity_outperforms_merchant_rate_baseline(spark, large, transactions):
    train = label_payments(transactions[transactions.transaction_date < NEW_YEAR])
    holdout = label_payments(transactions).query("transaction_date >= @NEW_YEAR")
    predictions = pd.DataFrame(records(models.reversal_propensity_model(spark, large)))
    holdout = holdout.merge(
        predictions, on="transaction_id", how="outer", validate="1:1"
    )
    assert (holdout.was_reversed == holdout.outcome).all()
    assert holdout.probability.between(0, 1).all()
    historical_rate = holdout.merchant_id.map(
        train.groupby("merchant_id").outcome.mean()
    )
    baseline_auc = compute_roc_auc(
        historical_rate.fillna(train.outcome.mean()), holdout.outcome
    )
    assert compute_roc_auc(holdout.probability, holdout.outcome) > baseline_auc


def test_propensity_has_no_leakage_from_future_reversals(spark, awkward):
    full_df = Archive(spark, awkward).transactions()
    is_known = (F.col("transaction_date") < NEW_YEAR) | (
        F.col("transaction_type") == "pago"
    )
    full_scores, censored_scores = (
        dict(values(backtest(df, NEW_YEAR), "transaction_id", "probability"))
        for df in (full_df, full_df.where(is_known))
    )
    assert (
        full_scores == pytest.approx(censored_scores)
        and len(set(full_scores.values())) > 1
    )


def test_risk_level_model_identifies_high_risk_merchants(spark, large, transactions):
    scored = pd.DataFrame(records(models.merchant_risk_level_model(spark, large)))
    active_ids = set(transactions.merchant_id)
    assert sorted(scored.merchant_id) == sorted(
        row["merchant_id"]
        for row in run_duckdb_query(large, "curated_merchants")
        if row["merchant_id"] in active_ids
        if row["risk_level"] not in RISK_LEVELS
        or (row["affiliation_date"] or date.max) >= ESTABLISHED_CUTOFF
    )
    probabilities = scored[[f"p_{level}" for level in RISK_LEVELS]]
    assert np.allclose(probabilities.sum(axis=1), 1, atol=1e-9)
    assert (probabilities.idxmax(axis=1) == "p_" + scored.predicted_level).all()

    labeled = scored[
        scored.risk_level.isin(RISK_LEVELS) & (scored.total_transactions >= 30)
    ]
    rates = (
        (transactions.transaction_type == "reversa")
        .groupby(transactions.merchant_id)
        .mean()
    )
    is_high_risk = labeled.risk_level == "alto"
    baseline_auc = compute_roc_auc(labeled.merchant_id.map(rates), is_high_risk)
    assert compute_roc_auc(labeled.p_alto, is_high_risk) >= baseline_auc - 0.02


def test_risk_level_model_has_no_label_leakage(spark, typical):
    archive = Archive(spark, typical)
    train_label = F.when(
        F.col("affiliation_date") < ESTABLISHED_CUTOFF, F.col("risk_level")
    )

    def score_merchants(merchants_df) -> dict:
        scored_df = predict_risk_levels(
            archive.transactions(), merchants_df, ESTABLISHED_CUTOFF
        )
        return dict(values(scored_df, "merchant_id", "p_alto"))

    censored_scores = score_merchants(
        archive.merchants().withColumn("risk_level", train_label)
    )
    assert score_merchants(archive.merchants()) == pytest.approx(censored_scores)


def test_risk_level_absent_from_training_is_never_predicted(spark, typical, warehouse):
    archive = Archive(spark, typical)
    merchants_df = warehouse.store(
        SILVER_MERCHANTS, archive.merchants().replace("medio", "bajo")
    )
    rows = records(
        predict_risk_levels(archive.transactions(), merchants_df, ESTABLISHED_CUTOFF)
    )
    assert {row["predicted_level"] for row in rows} == {"bajo", "alto"}
    assert [row["p_bajo"] + row["p_alto"] for row in rows] == pytest.approx(
        [1] * len(rows)
    )


def test_clusters_are_compact_and_converged(spark, archive):
    clustered = pd.DataFrame(records(models.merchant_behavior_clusters(spark, archive)))
    points = clustered.set_index("merchant_id").sort_index()
    clusters = points.pop("cluster").to_numpy()
    input_df = pd.DataFrame(run_duckdb_query(archive, "curated_transactions"))
    features = [input_df.transaction_type == "reversa", input_df.status == "aprobado"]
    features += [input_df.channel == channel for channel in CHANNELS]
    assert np.allclose(
        points, pd.concat(features, axis=1).groupby(input_df.merchant_id).mean()
    )

    assert set(clusters) == set(range(5))
    centroids = points.groupby(clusters).mean().to_numpy()
    sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), clusters]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= ((points - points.mean()) ** 2).to_numpy().sum() / 2
    )


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(
    spark, large, transactions
):
    counts = transactions.groupby(["channel", "transaction_date"]).size()
    training_days = pd.date_range(TRAIN_FROM, TRAIN_TO).date
    last_week = {day.weekday(): day for day in training_days}
    rows = records(models.channel_volume_forecast(spark, large))
    assert len(rows) == 14 * len(CHANNELS)
    assert all(
        row["actual_transactions"] == counts[row["channel"], row["fecha"]]
        for row in rows
    )

    def sum_abs_errors(predict) -> float:
        return sum(abs(predict(row) - row["actual_transactions"]) for row in rows)

    error = sum_abs_errors(lambda row: row["forecast_transactions"])
    assert error < sum_abs_errors(
        lambda row: counts[row["channel"], last_week[row["fecha"].weekday()]]
    )
    assert error < 0.75 * sum_abs_errors(
        lambda row: counts[row["channel"]][training_days].mean()
    )


def test_forecast_has_no_leakage_from_forecast_horizon(spark, typical):
    full_df = Archive(spark, typical).transactions()
    full_forecast, censored_forecast = (
        values(forecast_volume(df, TRAIN_FROM, TRAIN_TO), "forecast_transactions")
        for df in (full_df, full_df.where(F.col("transaction_date") <= TRAIN_TO))
    )
    assert full_forecast == pytest.approx(censored_forecast)


def test_outlier_model_detects_injected_anomalies_and_ignores_global_spike(spark):
    rng, rows = Random(3), []
    merchant_ids = [f"M{i}" for i in range(12)]
    injected = {("M0", 5): "volume", ("M1", 9): "amount", ("M2", 20): "channel"}
    sale_day = 12
    for merchant_id in merchant_ids:
        for day in range(30):
            signal = injected.get((merchant_id, day))
            visitors = 800 if signal == "volume" or day == sale_day else 200
            rows += [
                make_transaction(
                    f"{merchant_id}-{day}-{i}",
                    merchant_id=merchant_id,
                    transaction_date=str(NEW_YEAR + timedelta(day)),
                    amount=f"{rng.lognormvariate(6 if signal == 'amount' else 4, 0.5):.2f}",
                    channel=(
                        "pos"
                        if signal == "channel"
                        else rng.choice(["web", "web", "app"])
                    ),
                )
                for i in range(sum(rng.random() < 0.1 for _ in range(visitors)))
            ]
    merchants = curate(
        create_df(spark, "raw_merchants", map(merchant, merchant_ids[:-1])), MERCHANTS
    )
    df = score_daily_outliers(curated(spark, rows), merchants)
    assert df.count() == 30 * len(merchant_ids)
    actual = values(
        df.where("is_outlier"), "merchant_id", "fecha", "main_signal", "merchant_rank"
    )
    assert actual == [
        (m, NEW_YEAR + timedelta(d), signal, 1) for (m, d), signal in injected.items()
    ]


def test_every_merchant_day_has_finite_outlier_score(spark, archive):
    scored = pd.DataFrame(records(models.merchant_day_outlier_model(spark, archive)))
    input_df = pd.DataFrame(run_duckdb_query(archive, "curated_transactions"))
    counts = input_df.groupby(["merchant_id", "transaction_date"]).size().to_dict()
    assert (
        scored.set_index(["merchant_id", "fecha"]).total_transactions.to_dict()
        == counts
    )
    assert np.isfinite(scored.outlier_score).all()
    assert abs(scored.volume_z.mean()) < 0.2


@pytest.mark.parametrize("size", [0, 1])
def test_models_handle_empty_and_single_row_inputs(spark, size):
    payments = curated(spark, [make_transaction("T1")][:size])
    merchants = curate(create_df(spark, "raw_merchants", [merchant("M1")]), MERCHANTS)
    assert values(backtest(payments, NEW_YEAR), "probability") == [0.5] * size
    assert (
        values(predict_risk_levels(payments, merchants, ESTABLISHED_CUTOFF), "p_alto")
        == [1 / 3] * size
    )
    assert values(cluster_merchants(payments), "cluster") == [0] * size
    assert (
        values(score_daily_outliers(payments, merchants), "is_outlier")
        == [False] * size
    )
    forecast_df = forecast_volume(payments, TRAIN_FROM, TRAIN_TO)
    wednesday_mean = pytest.approx(size / 10)
    assert (
        values(forecast_df, "forecast_transactions") == [0] * 40 + [wednesday_mean] * 2
    )
