"""Predicates and aggregate expressions for curated transactions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from backflow.functions.scoring import compute_rate
from backflow.vocabulary import APPROVED, NO_REFERENCE, PAYMENT, REVERSAL


def is_payment() -> Column:
    """Return whether the transaction is a payment (a charge to the user)."""
    return F.col("transaction_type") == PAYMENT


def is_reversal() -> Column:
    """Return whether the transaction is a reversal (money returned to the user)."""
    return F.col("transaction_type") == REVERSAL


def is_approved() -> Column:
    """Return whether the transaction was approved."""
    return F.col("status") == APPROVED


def has_missing_reference() -> Column:
    """Return whether ``reference_id`` is the ``NO_REFERENCE`` sentinel."""
    return F.col("reference_id") == NO_REFERENCE


def sum_amount_where(condition: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col("amount")).otherwise(0))


def reversal_counts() -> list[Column]:
    """Return the ``total_transactions`` and ``total_reversas`` aggregate expressions."""
    return [
        F.count("*").alias("total_transactions"),
        F.count_if(is_reversal()).alias("total_reversas"),
    ]


def reversal_rate() -> Column:
    """Compute the rounded reversal rate from the :func:`reversal_counts` columns."""
    return compute_rate("total_reversas", "total_transactions")
