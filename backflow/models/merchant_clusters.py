"""Cluster merchants into peer groups with similar behavior."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backflow.functions.transactions import is_approved, is_reversal
from backflow.models.features import feature_vector
from backflow.session import run_concurrently, materialize
from backflow.vocabulary import CHANNELS


def cluster_merchants(
    transactions: DataFrame, *, clusters: int = 5, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Cluster merchants with k-means on their reversal, approval and per-channel shares.

    The features are already on the same scale, and merchants are weighted equally regardless of
    volume. K-means can converge to a poor local optimum, so one model is fitted per seed and the
    one with the lowest training cost is used.
    """
    conditions = {"reversal_share": is_reversal(), "approval_share": is_approved()}
    conditions |= {
        f"{channel}_share": F.col("channel") == channel for channel in CHANNELS
    }
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    merchants = materialize(
        transactions.groupBy("merchant_id").agg(*shares), "merchant-shares"
    )
    point = F.array(*conditions)
    distinct_points = merchants.select(point).distinct().take(clusters + 1)
    if len(distinct_points) <= clusters:
        # Assign each distinct point its own cluster. K-means would fail if there were only one.
        centroids = F.array(*(F.lit(row[0]) for row in sorted(distinct_points))).cast(
            "array<array<double>>"
        )
        return merchants.withColumn(
            "cluster", (F.array_position(centroids, point) - 1).cast("int")
        )
    features_df = merchants.select("*", feature_vector(conditions))
    make_kmeans = partial(
        KMeans, k=clusters, maxIter=100, tol=1e-3, predictionCol="cluster"
    )
    fit_jobs = [partial(make_kmeans(seed=seed).fit, features_df) for seed in seeds]
    best_model = min(
        run_concurrently(features_df.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
