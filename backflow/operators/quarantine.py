"""Quarantine rejected raw records from all sources in a common schema for auditing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backflow.entities import ENTITIES, Entity
from backflow.functions.times import processing_time
from backflow.operators.combine import union_all
from backflow.operators.curation import clean_columns
from backflow.operators.rules import failed_rules, passes_all

# Preserve microseconds in lineage timestamps, which Spark's default JSON format would truncate.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def build_quarantine_records(
    raw: DataFrame,
    entity: Entity,
    *,
    complete: bool = False,
    now: datetime | Column | None = None,
) -> DataFrame:
    """Wrap each rejected raw row, including duplicates, with its source, reason and processing time.

    By default, rows are selected by the entity's quarantine predicate, which is narrower than its
    quality rules: a transaction with an invalid date is dropped from the curated table but not
    quarantined. With ``complete``, every row that fails a rule is quarantined, and the reason
    lists the failed rules.
    """
    df = raw.withColumn("_raw", F.struct("*"))
    if complete:
        rejected = clean_columns(df, entity).where(~passes_all(entity.rules))
        reason = failed_rules(entity.rules)
    else:
        rejected = df.where(entity.is_quarantined())
        reason = F.lit(entity.quarantine_reason)
    metadata_columns = [
        F.lit(entity.name).alias("fuente_origen"),
        reason.alias("motivo_rechazo"),
        processing_time(now).alias("fecha_procesamiento"),
    ]
    original_json = F.to_json(F.struct("_raw.*", *metadata_columns), _JSON_OPTIONS)
    return rejected.select(*metadata_columns, original_json.alias("registro_original"))


def build_all_quarantine_records(
    raw_tables: Mapping[str, DataFrame],
    *,
    complete: bool = False,
    now: datetime | Column | None = None,
) -> DataFrame:
    """Union the results of :func:`build_quarantine_records` for all entities.

    ``raw_tables`` maps each entity name to its raw batch or streaming DataFrame.
    """
    return union_all(
        build_quarantine_records(
            raw_tables[entity.name], entity, complete=complete, now=now
        )
        for entity in ENTITIES
    )


def parse_original_fields(field_names: Sequence[str]) -> Column:
    """Parse the given fields of the ``registro_original`` JSON into a struct of strings."""
    return F.from_json(
        "registro_original", ", ".join(f"{name} string" for name in field_names)
    )


def with_record_location(quarantine: DataFrame) -> DataFrame:
    """Add ``record_key`` and ``source_file`` so auditors can locate the original record."""
    original = F.col("_original")
    key_candidates = (
        F.when(F.col("fuente_origen") == e.name, original[e.key]) for e in ENTITIES
    )
    fields = parse_original_fields(
        [*(entity.key for entity in ENTITIES), "source_file"]
    )
    return (
        quarantine.withColumn("_original", fields)
        .withColumns(
            {
                "record_key": F.coalesce(*key_candidates),
                "source_file": original["source_file"],
            }
        )
        .drop("_original")
    )


def summarize_quarantine(quarantine: DataFrame) -> DataFrame:
    """Return the record count and latest rejection time per source and reason, highest count first."""
    return (
        quarantine.groupBy("fuente_origen", "motivo_rechazo")
        .agg(
            F.count("*").alias("cantidad_registros"),
            F.max("fecha_procesamiento").alias("ultimo_incidente"),
        )
        .orderBy(F.desc("cantidad_registros"))
    )
