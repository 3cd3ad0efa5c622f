"""Financial exposure: net settlement, reversal maturity and payments to blocked merchants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backflow.functions.cleaning import TOTAL_TYPE
from backflow.functions.scoring import compute_rate
from backflow.functions.times import to_utc_date
from backflow.functions.transactions import (
    sum_amount_where,
    is_approved,
    is_payment,
    is_reversal,
)
from backflow.operators.combine import asof_join
from backflow.operators.risk import with_business_date
from backflow.vocabulary import BLOCKED_STATUSES


def compute_net_settlement(transactions: DataFrame) -> DataFrame:
    """Compute approved payments minus approved reversals per merchant, currency and day.

    ``balance`` is the running total. A negative balance means the merchant's cumulative reversals
    exceed its payments, and the processor covers the difference.
    """
    net = (F.col("paid_amount") - F.col("reversed_amount")).cast(TOTAL_TYPE)
    running_window = Window.partitionBy("merchant_id", "currency").orderBy("fecha")
    return (
        with_business_date(
            transactions.where(is_approved() & (is_payment() | is_reversal()))
        )
        .groupBy("merchant_id", "currency", "fecha")
        .agg(
            sum_amount_where(is_payment()).alias("paid_amount"),
            sum_amount_where(is_reversal()).alias("reversed_amount"),
        )
        .withColumns(
            {
                "net_amount": net,
                "balance": F.sum(net).over(running_window).cast(TOTAL_TYPE),
            }
        )
    )


def reversal_maturity(
    transactions: DataFrame, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the N-day reversal rates of approved payments per channel and weekly cohort.

    A daily rate divides reversals of older payments by new payments, so growth can mask a problem.
    Here a reversal is attributed to the payment it references, unless it predates that payment. A
    rate is null until the channel's data extends N days past the end of the week.
    """
    reversal_dates = (
        transactions.where(is_reversal() & is_approved())
        .groupBy(F.col("reference_id").alias("transaction_id"))
        .agg(F.collect_set("transaction_date").alias("reversed_on"))
    )
    lags = F.transform("reversed_on", lambda day: F.datediff(day, "transaction_date"))
    lag_days = F.array_min(F.filter(lags, lambda lag: lag >= 0))
    cohorts = (
        transactions.where(is_payment() & is_approved())
        .join(reversal_dates, "transaction_id", "left")
        .groupBy("channel", F.trunc("transaction_date", "week").alias("week_start"))
        .agg(
            F.max("_ingestion_date").alias("last_arrival"),
            F.count("*").alias("payments"),
            *(
                F.count_if(lag_days <= days).alias(f"reversed_{days}d")
                for days in horizons
            ),
        )
    )
    last_ingestion_day = to_utc_date(
        F.max("last_arrival").over(Window.partitionBy("channel"))
    )
    observed_days = F.datediff(last_ingestion_day, F.date_add("week_start", 6))

    def get_rate(days: int) -> Column:
        return F.when(
            observed_days >= days, compute_rate(f"reversed_{days}d", "payments")
        )

    return cohorts.withColumns(
        {f"tasa_{days}d": get_rate(days) for days in horizons}
    ).drop("last_arrival")


def summarize_blocked_merchant_payments(
    transactions: DataFrame, merchant_history: DataFrame
) -> DataFrame:
    """Summarize approved payments ingested while the merchant was marked inactive or suspended.

    The result has one row per merchant version and currency.
    """
    payments = transactions.where(is_payment() & is_approved()).drop("status")
    blocked_versions = merchant_history.where(
        F.col("status").isin(*BLOCKED_STATUSES)
    ).select("merchant_id", "valid_from", "valid_to", "version", "status")
    return (
        asof_join(payments, blocked_versions, "merchant_id", "_ingestion_date")
        .where(F.isnotnull("version"))
        .groupBy("merchant_id", "version", "status", "currency")
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
            F.min("_ingestion_date").alias("first_seen"),
            F.max("_ingestion_date").alias("last_seen"),
        )
    )
