"""Fraud investigation queries: reversal matching, financial exposure and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backflow.entities import MERCHANTS
from backflow.operators import changes, exposure, networks, reversals
from backflow.sources.archive import Archive


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its referenced transaction and flag discrepancies."""
    return reversals.match_reversals(Archive(spark, data_dir).transactions())


def unreferenced_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely original payment for each reversal without a reference."""
    return reversals.infer_original_payments(Archive(spark, data_dir).transactions())


def over_reversed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose total reversed amount exceeds the amount charged."""
    return reversals.over_reversed_payments(Archive(spark, data_dir).transactions())


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges with the same user, amount and date but different transaction IDs."""
    return reversals.repeated_charges(Archive(spark, data_dir).transactions())


def merchant_net_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily settlement net of reversals and a running balance per merchant and currency."""
    return exposure.compute_net_settlement(Archive(spark, data_dir).transactions())


def reversal_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 7- and 30-day reversal rates per weekly payment cohort and channel."""
    return exposure.reversal_maturity(Archive(spark, data_dir).transactions())


def blocked_merchant_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments approved while the merchant was known to be inactive or suspended."""
    archive = Archive(spark, data_dir)
    history_df = changes.build_scd2_history(archive.raw(MERCHANTS), MERCHANTS)
    return exposure.summarize_blocked_merchant_payments(
        archive.transactions(), history_df
    )


def reference_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each transaction with a reference back to the root of its reference chain."""
    return networks.find_chain_roots(Archive(spark, data_dir).transactions())


def shared_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared document, email or phone."""
    return networks.find_identity_clusters(Archive(spark, data_dir).users())


def reversal_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible collusion rings of users and merchants linked by repeated reversals."""
    return networks.reversal_rings(Archive(spark, data_dir).transactions())


def merchant_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate reversal risk through shared users to identify merchants with risky customers."""
    return networks.propagate_risk(Archive(spark, data_dir).transactions())
