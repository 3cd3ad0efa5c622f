"""Match reversals to their original payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backflow.functions.cleaning import MONEY_TYPE, TOTAL_TYPE
from backflow.functions.times import to_microseconds
from backflow.functions.transactions import (
    is_approved,
    is_payment,
    is_reversal,
    has_missing_reference,
)
from backflow.operators.combine import lookup_join, union_all
from backflow.operators.risk import with_business_date
from backflow.session import materialize
from backflow.vocabulary import PAYMENT

_PARTY_KEYS = ["user_id", "merchant_id"]
_ACCOUNT_KEYS = [*_PARTY_KEYS, "currency"]

# Log-scale amount buckets about 0.2% wide: roughly 20,000 from one cent to the maximum amount.
_BUCKETS_PER_LOG_UNIT = 512


def match_reversals(transactions: DataFrame) -> DataFrame:
    """Join each reversal to the transaction it references and classify the match outcome."""
    compare_cols = [*_ACCOUNT_KEYS, "transaction_type", "transaction_date", "amount"]
    originals = transactions.select(
        F.col("transaction_id").alias("sought"),
        F.struct(*compare_cols).alias("original"),
    )
    # Reversals without a reference join on their own id to avoid skew on a single join key.
    join_key = F.when(has_missing_reference(), F.col("transaction_id")).otherwise(
        F.col("reference_id")
    )
    reversals = transactions.where(is_reversal()).withColumn("sought", join_key)
    pairs = lookup_join(reversals, originals, ["sought"])
    original = F.when(~has_missing_reference(), F.col("original"))
    lag_days = F.datediff("transaction_date", original["transaction_date"])
    key_matches = {
        name: F.col(name).eqNullSafe(original[name]) for name in _ACCOUNT_KEYS
    }
    outcome = (
        F.when(has_missing_reference(), "no_reference")
        .when(original.isNull(), "unknown_reference")
        .when(~original["transaction_type"].eqNullSafe(PAYMENT), "not_a_payment")
        .when(~(key_matches["user_id"] & key_matches["merchant_id"]), "other_party")
        .when(~key_matches["currency"], "other_currency")
        .when(lag_days < 0, "before_payment")
        .when(F.col("amount") > original["amount"], "exceeds_payment")
        .otherwise("matched")
    )
    return pairs.select(
        "transaction_id",
        "reference_id",
        "amount",
        outcome.alias("outcome"),
        original["amount"].alias("original_amount"),
        lag_days.alias("lag_days"),
    )


def match_by_arrival_time(
    reversals: DataFrame, payments: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Join reversals to their referenced payments when ingested at most ``max_gap`` apart."""
    payment_lookup = payments.where(is_payment()).select(
        F.col("transaction_id").alias("reference_id"),
        F.col("amount").alias("payment_amount"),
        F.col("_ingestion_date").alias("paid_at"),
    )
    gap_micros = F.abs(F.unix_micros("_ingestion_date") - F.unix_micros("paid_at"))
    return (
        lookup_join(
            reversals.where(is_reversal()), payment_lookup, ["reference_id"], "inner"
        )
        .where(gap_micros <= to_microseconds(max_gap))
        .select(
            F.col("transaction_id").alias("reversal_id"),
            F.col("reference_id").alias("payment_id"),
            "merchant_id",
            F.col("amount").alias("reversal_amount"),
            "payment_amount",
            F.greatest("_ingestion_date", "paid_at").alias("matched_at"),
        )
    )


def infer_original_payments(
    transactions: DataFrame, *, lookback_days: int = 30
) -> DataFrame:
    """Infer the most likely original payment for each reversal with a missing reference.

    Candidates are approved payments with the same user, merchant and currency that have an equal
    or greater amount and are up to ``lookback_days`` older. They are ranked by exact amount match,
    then latest date, then smallest id.

    A single account can have many reversals and payments, so this avoids a many-to-many join. Each
    distinct reversal is instead resolved from running aggregates over each day's payments.
    """
    is_unlinked = is_reversal() & has_missing_reference()
    is_candidate = is_payment() & is_approved()
    unlinked_parties = transactions.where(is_unlinked).select(_PARTY_KEYS).distinct()
    eligible = transactions.where(is_unlinked | is_candidate)
    prefiltered = materialize(
        lookup_join(eligible, unlinked_parties, _PARTY_KEYS, "left_semi"), "involved"
    )
    reversals = prefiltered.where(is_unlinked)
    match_keys = [*_ACCOUNT_KEYS, "amount", "transaction_date"]
    payments = (
        prefiltered.where(is_candidate & F.isnotnull("currency"))
        .groupBy(*_ACCOUNT_KEYS, F.col("transaction_date").alias("paid_on"), "amount")
        .agg(
            F.count("*").alias("payments"), F.min("transaction_id").alias("payment_id")
        )
    )
    payment_dates = payments.groupBy(_ACCOUNT_KEYS).agg(
        F.collect_set("paid_on").alias("paying_days")
    )
    lookback_dates = F.sequence(
        F.date_sub("transaction_date", lookback_days), "transaction_date"
    )
    probes = (
        lookup_join(
            reversals.select(match_keys).distinct(),
            payment_dates,
            _ACCOUNT_KEYS,
            "inner",
        )
        .select(
            *match_keys,
            F.explode(F.array_intersect("paying_days", lookback_dates)).alias(
                "paid_on"
            ),
        )
        .withColumn("lag_days", F.datediff("transaction_date", "paid_on"))
    )
    sort_key = F.struct(
        F.isnull("equal_id").alias("inexact"),
        "lag_days",
        F.coalesce("equal_id", "smallest_id").alias("payment_id"),
    )
    best_matches = (
        _aggregate_candidate_payments(probes, payments)
        .where(F.col("candidates") > 0)
        .groupBy(match_keys)
        .agg(F.sum("candidates").alias("candidates"), F.min(sort_key).alias("best"))
    )
    return lookup_join(reversals, best_matches, match_keys).select(
        "transaction_id",
        F.zeroifnull("candidates").alias("candidates"),
        "best.payment_id",
        "best.lag_days",
    )


def _aggregate_candidate_payments(probes: DataFrame, payments: DataFrame) -> DataFrame:
    """For each probe, add the count and minimum id of that day's payments at or above its amount.

    ``equal_id`` is the minimum id among exact amount matches. Running aggregates are computed per
    amount bucket and combined with higher-bucket totals to spread a skewed day across many tasks.
    """
    day_keys = [*_ACCOUNT_KEYS, "paid_on"]
    bucketed = union_all([payments, probes]).withColumn(
        "band", F.floor(F.log("amount") * _BUCKETS_PER_LOG_UNIT)
    )
    higher_buckets_window = Window.partitionBy(day_keys).orderBy(F.desc("band"))
    higher_buckets_window = higher_buckets_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    higher_bucket_totals = (
        bucketed.groupBy(*day_keys, "band")
        .agg(
            F.sum("payments").alias("payments"), F.min("payment_id").alias("payment_id")
        )
        .select(
            *day_keys,
            "band",
            F.sum("payments").over(higher_buckets_window).alias("payments_above"),
            F.min("payment_id").over(higher_buckets_window).alias("id_above"),
        )
    )
    bucket_window = Window.partitionBy(*day_keys, "band").orderBy(F.desc("amount"))
    candidate = F.when(F.isnotnull("payment_id"), F.struct("amount", "payment_id"))
    probe_totals = bucketed.withColumns(
        {
            "payments_in_band": F.sum("payments").over(bucket_window),
            "id_in_band": F.min("payment_id").over(bucket_window),
            "nearest": F.min(candidate).over(bucket_window),
        }
    ).where(F.isnull("payment_id"))
    exact_match_id = F.when(
        F.col("nearest.amount") == F.col("amount"), F.col("nearest.payment_id")
    )
    return lookup_join(probe_totals, higher_bucket_totals, [*day_keys, "band"]).select(
        *probes.columns,
        (F.zeroifnull("payments_in_band") + F.zeroifnull("payments_above")).alias(
            "candidates"
        ),
        F.least("id_in_band", "id_above").alias("smallest_id"),
        exact_match_id.alias("equal_id"),
    )


def over_reversed_payments(transactions: DataFrame) -> DataFrame:
    """Return payments whose approved reversals total more than the charged amount."""
    reversal_totals = (
        transactions.where(is_reversal() & is_approved())
        .groupBy(F.col("reference_id").alias("transaction_id"), "currency")
        .agg(F.count("*").alias("reversals"), F.sum("amount").alias("reversed_amount"))
    )
    charged_amount = (
        F.when(is_approved(), F.col("amount")).otherwise(0).cast(MONEY_TYPE)
    )
    return (
        transactions.where(is_payment())
        .join(reversal_totals, ["transaction_id", "currency"])
        .select(
            "transaction_id",
            "merchant_id",
            "user_id",
            "currency",
            charged_amount.alias("charged_amount"),
            "reversals",
            "reversed_amount",
            (F.col("reversed_amount") - charged_amount)
            .cast(TOTAL_TYPE)
            .alias("excess_amount"),
        )
        .where(F.col("excess_amount") > 0)
    )


def repeated_charges(transactions: DataFrame) -> DataFrame:
    """Find duplicate charges with the same user, merchant, currency, amount and day."""
    reversed_ids = (
        transactions.where(is_reversal() & is_approved())
        .select(F.col("reference_id").alias("transaction_id"))
        .distinct()
        .withColumn("was_reversed", F.lit(True))
    )
    return (
        with_business_date(transactions.where(is_payment() & is_approved()))
        .join(reversed_ids, "transaction_id", "left")
        .groupBy(*_ACCOUNT_KEYS, "amount", "fecha")
        .agg(
            F.count("*").alias("charges"),
            F.min("transaction_id").alias("first_transaction_id"),
            F.count("was_reversed").alias("reversed_charges"),
        )
        .where(F.col("charges") > 1)
    )
