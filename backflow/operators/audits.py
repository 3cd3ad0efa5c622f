"""Data quality audits for the cleaning, deduplication and validation steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.entities import ENTITIES, TRANSACTIONS, Entity
from backflow.functions.cleaning import TOTAL_TYPE, clean_amount, trim_upper
from backflow.functions.times import to_utc_date
from backflow.operators.combine import (
    lookup_join,
    prefilter_by_keys,
    salted_join,
    union_all,
    union_labelled,
)
from backflow.operators.curation import (
    clean_columns,
    copies,
    curate,
    get_earliest_records,
    filter_valid_records,
)
from backflow.operators.quarantine import parse_original_fields
from backflow.operators.risk import with_business_date
from backflow.operators.rules import passes_all
from backflow.operators.running import RangePartitions
from backflow.session import materialize
from backflow.vocabulary import (
    CHANNELS,
    COUNTRIES,
    CURRENCIES,
    STATUSES,
    TRANSACTION_TYPES,
)

# Allowed values per entity and column. Used for reporting only, not enforced.
ALLOWED_VALUES = {
    "transactions": {
        "currency": CURRENCIES,
        "channel": CHANNELS,
        "transaction_type": TRANSACTION_TYPES,
        "status": STATUSES,
    },
    "merchants": {"country": COUNTRIES},
    "users": {"country": COUNTRIES},
}


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and, if it has a decimal amount column, its total amount."""

    def compute_totals(df: DataFrame) -> DataFrame:
        amount_cols = (
            F.col(name)
            for name, data_type in df.dtypes
            if name in ("amount", "total_amount") and data_type.startswith("decimal")
        )
        total = F.sum(next(amount_cols, F.lit(None))).cast(TOTAL_TYPE)
        return df.agg(F.count("*").alias("total_filas"), total.alias("total_amount"))

    return union_labelled(
        "tabla", {name: compute_totals(df) for name, df in tables.items()}
    )


def bronze_ledger(tables: Mapping[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Reconcile bronze row counts with the downstream ``tables`` per source and UTC ingestion day.

    Duplicates are the valid rows missing from silver. If the quarantine is complete, the duplicate,
    silver and quarantined counts add up to the bronze count. For transactions, also count the rows
    in ``fact`` and the rows whose merchant, channel and day have an anomaly.
    """
    transactions = tables[f"silver_{TRANSACTIONS.name}"]
    merchant_day = F.struct("merchant_id", "channel", "fecha").alias("day")
    transaction_days = with_business_date(transactions).select(
        "_ingestion_date", merchant_day
    )
    anomaly_days = tables["anomalies"].select(merchant_day).distinct()
    candidates = prefilter_by_keys(transaction_days, anomaly_days, ["day"])
    transaction_stages = {
        "fact_rows": fact.select(TRANSACTIONS.key).join(transactions, TRANSACTIONS.key),
        "flagged_rows": lookup_join(candidates, anomaly_days, ["day"], "left_semi"),
    }
    ingested_at = parse_original_fields(["_ingestion_date"])["_ingestion_date"].cast(
        "timestamp"
    )
    quarantine = tables["quarantine"].withColumn("_ingestion_date", ingested_at)

    def build_entries(entity: Entity) -> DataFrame:
        bronze = tables[f"bronze_{entity.name}"]
        stages = {
            "bronze_rows": bronze,
            "valid_rows": filter_valid_records(bronze, entity),
            "silver_rows": tables[f"silver_{entity.name}"],
            "quarantined_rows": quarantine.where(F.col("fuente_origen") == entity.name),
            **(transaction_stages if entity is TRANSACTIONS else {}),
        }
        day = to_utc_date("_ingestion_date").alias("ingestion_day")
        return union_labelled(
            "place", {name: df.select(day) for name, df in stages.items()}
        )

    def count_rows(stage: str) -> Column:
        return F.count_if(F.col("place") == stage)

    common_stages = ("bronze_rows", "silver_rows", "quarantined_rows")
    is_transactions = F.col("source_name") == TRANSACTIONS.name
    return (
        union_labelled(
            "source_name", {entity.name: build_entries(entity) for entity in ENTITIES}
        )
        .groupBy("source_name", "ingestion_day")
        .agg(
            *(count_rows(name).alias(name) for name in common_stages),
            (count_rows("valid_rows") - count_rows("silver_rows")).alias(
                "duplicate_rows"
            ),
            *(
                F.when(is_transactions, count_rows(name)).alias(name)
                for name in transaction_stages
            ),
        )
    )


def domain_violations(df: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count the values outside each column's allowed list. Nulls are not violations."""
    invalid_values = [
        F.when(~F.col(name).isin(*allowed), F.col(name)).alias(name)
        for name, allowed in domains.items()
    ]
    return (
        df.select(invalid_values)
        .unpivot([], list(domains), "column_name", "bad_value")
        .where(F.isnotnull("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def reconcile_row_counts(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count raw rows by outcome (curated, dropped or duplicate) and quarantine status.

    The duplicate count is the total minus the earliest record of each key, which avoids ranking
    every row within a key.
    """
    quarantined = entity.is_quarantined().alias("quarantined")
    outcome = (
        F.when(passes_all(entity.rules), "curated").otherwise("dropped").alias("fate")
    )
    duplicate_outcome = F.lit("duplicate").alias("fate")
    earliest_counts = (
        clean_columns(
            get_earliest_records(raw, entity).select("*", quarantined), entity
        )
        .groupBy(outcome, "quarantined")
        .count()
    )
    count_deltas = F.array(
        F.struct("fate", "count"),
        F.struct(duplicate_outcome, (-F.col("count")).alias("count")),
    )
    total_counts = raw.groupBy(quarantined).count().select("*", duplicate_outcome)
    return (
        union_all(
            [
                earliest_counts.select("quarantined", F.inline(count_deltas)),
                total_counts,
            ]
        )
        .groupBy("fate", "quarantined")
        .agg(F.sum("count").alias("row_count"))
        .where(F.col("row_count") > 0)
    )


def quarantine_resolution(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count quarantined rows by resolution status.

    The outcome is ``curated`` if another record with the same key is in silver, ``recoverable`` if
    a valid record followed an invalid first one, ``unresolved`` if the source has not yet sent a
    valid record, and ``no_key`` if the key is null.
    """
    key = entity.key
    is_rejected = entity.is_quarantined()
    rejected_keys = (
        raw.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("copies"), F.bool_or(is_rejected).alias("is_rejected"))
        .where("is_rejected")
    )
    related = salted_join(
        copies(raw, entity), rejected_keys, [key], "copies", "left_semi"
    )
    related = materialize(related, "related")
    flag_dfs = [
        raw.where(F.isnull(key)).select(key, F.lit(True).alias("is_rejected")),
        related.select(key, is_rejected.alias("is_rejected")),
        curate(related, entity).select(key, F.lit(True).alias("is_curated")),
        filter_valid_records(related, entity).select(
            key, F.lit(True).alias("is_valid")
        ),
    ]
    outcome = (
        F.when(F.isnull(key), "no_key")
        .when(F.bool_or("is_curated"), "curated")
        .when(F.bool_or("is_valid"), "recoverable")
        .otherwise("unresolved")
    )
    return (
        union_all(flag_dfs)
        .groupBy(key)
        .agg(outcome.alias("outcome"), F.count_if("is_rejected").alias("rows"))
        .groupBy("outcome")
        .agg(F.sum("rows").alias("row_count"), F.count(key).alias("key_count"))
    )


def count_rows_per_load(
    raw: DataFrame, curated: DataFrame, entity: Entity
) -> DataFrame:
    """Count each load's raw rows, and how many of its first-seen keys were curated or dropped."""
    first_arrivals = raw.groupBy(entity.key).agg(
        F.min("_ingestion_date").alias("_ingestion_date")
    )
    stages = {"raw": raw, "first": first_arrivals, "curated": curated}
    arrivals = union_all(
        df.select(
            F.col("_ingestion_date").alias("loaded_at"), F.lit(stage).alias("stage")
        )
        for stage, df in stages.items()
    )
    stage_counts = {stage: F.count_if(F.col("stage") == stage) for stage in stages}
    return arrivals.groupBy("loaded_at").agg(
        stage_counts["raw"].alias("rows_read"),
        stage_counts["curated"].alias("rows_written"),
        (stage_counts["first"] - stage_counts["curated"]).alias("rows_dropped"),
    )


def audit_deduplication(
    raw: DataFrame, deduplicated: DataFrame, entity: Entity
) -> DataFrame:
    """Count rows per key before and after deduplication, with the first retained ingestion time."""
    raw_keys = raw.select(entity.key).where(F.isnotnull(entity.key))
    return (
        union_all(
            [
                raw_keys,
                deduplicated.select(
                    entity.key, F.col("_ingestion_date").alias("passed_at")
                ),
            ]
        )
        .groupBy(entity.key)
        .agg(
            F.count_if(F.isnull("passed_at")).alias("copies"),
            F.min("passed_at").alias("first_passed"),
            F.count("passed_at").alias("passed"),
        )
    )


def duplicate_conflicts(raw: DataFrame, entity: Entity) -> DataFrame:
    """Find keys whose duplicates still conflict after cleaning, and list the columns that differ.

    A key-only scan finds the few duplicated keys first, so only their records are cleaned.
    """
    records = copies(raw, entity).where(F.isnotnull(entity.key))
    duplicate_keys = records.groupBy(entity.key).count().where(F.col("count") > 1)
    versions = (
        clean_columns(
            salted_join(records, duplicate_keys, [entity.key], "count", "left_semi"),
            entity,
        )
        .groupBy(entity.columns)
        .agg(
            F.count("*").alias("copies"),
            F.min("_ingestion_date").alias("first_seen"),
            F.max("_ingestion_date").alias("last_seen"),
        )
    )

    def name_if_differing(name: str) -> Column:
        # Wrap the column in a struct so that min and max do not ignore nulls.
        return F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)

    return (
        versions.groupBy(entity.key)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *map(name_if_differing, entity.attributes)).alias(
                "differing_columns"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .where(F.col("versions") > 1)
    )


def audit_amount_formats(raw_transactions: DataFrame) -> DataFrame:
    """Return row counts and cleaned totals per raw amount format and currency.

    Cleaning strips signs and commas, so ``sign_lost``, ``decimal_comma`` and ``leading_dot`` (as in
    ``S/. 100``) flag amounts that are curated with an incorrect value.
    """
    raw_amount = F.col("amount")
    cleaned_amount = F.col("cleaned")
    checks = {
        "missing": raw_amount.isNull(),
        "unreadable": cleaned_amount.isNull(),
        "zero": cleaned_amount == 0,
        "sign_lost": raw_amount.contains("-") | raw_amount.contains("("),
        "decimal_comma": raw_amount.rlike(r",[0-9]{1,2} *\z"),
        "leading_dot": raw_amount.rlike(r"\A[^0-9.]*\."),
        "decorated": raw_amount.rlike("[^0-9.]"),
        "plain": F.lit(True),
    }
    finding = F.coalesce(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        raw_transactions.withColumn("cleaned", clean_amount(raw_amount))
        .groupBy(
            finding.alias("finding"), trim_upper(F.col("currency")).alias("currency")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.sum(cleaned_amount).alias("cleaned_total"),
            F.min(raw_amount).alias("example"),
        )
    )


def summarize_late_arrivals(
    transactions: DataFrame, *, on_time_days: int = 1, completeness_percent: int = 99
) -> DataFrame:
    """Summarize late-arriving transactions and data completeness per business day.

    ``settled_at`` is the load time by which ``completeness_percent`` of the day's rows had arrived.
    The running count is computed over one pre-aggregated row per day and load.
    """
    load_counts = (
        with_business_date(transactions).groupBy("fecha", "_ingestion_date").count()
    )
    partitions = RangePartitions.of(load_counts, ["fecha"], "_ingestion_date")
    daily_totals = (
        partitions.rows().groupBy("fecha").agg(F.sum("count").alias("in_all"))
    )
    running_count = F.col("earlier") + F.col("count")
    delay_days = F.datediff(to_utc_date("_ingestion_date"), "fecha")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        lookup_join(
            partitions.with_sums({"earlier": "count"}).rows(), daily_totals, ["fecha"]
        )
        .withColumn(
            "settled", running_count * 100 >= F.col("in_all") * completeness_percent
        )
        .groupBy("fecha")
        .agg(
            F.sum("count").alias("total_transactions"),
            count_rows_where(delay_days > on_time_days).alias("late_transactions"),
            count_rows_where(delay_days < 0).alias("early_transactions"),
            F.max(delay_days).alias("max_delay_days"),
            F.count("*").alias("loads"),
            F.min(F.when(F.col("settled"), F.col("_ingestion_date"))).alias(
                "settled_at"
            ),
        )
    )
