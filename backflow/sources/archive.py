"""Reader for an archive, a directory with one Parquet table for each of the processor's inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from backflow.entities import ENTITIES, MERCHANTS, TRANSACTIONS, USERS, Entity
from backflow.operators.curation import curate
from backflow.sources.bronze import build_bronze_schema
from backflow.sources.manifest import Source, sources_from_table
from backflow.tables import EVENT_LOG, ROLE_MEMBERS

SCHEMAS = {
    **{
        f"raw_{entity.name}": build_bronze_schema(entity.columns) for entity in ENTITIES
    },
    "user_extracts": ", ".join(
        [*(f"{c} string" for c in USERS.columns), "extract_date date"]
    ),
    "landing_files": "file_path string, landed_at timestamp, content string",
    "source_manifest": """
        entry_no bigint, source_name string, source_path string, file_format string,
        delimiter string, header boolean, multiline boolean, active boolean""",
    "flow_event_log": EVENT_LOG.schema,
    "role_members": ROLE_MEMBERS.schema,
    "fraud_cases": "case_id bigint, merchant_id string, fecha date, verdict string",
}


@dataclass(frozen=True)
class Archive:
    """Reads each archived table from ``<folder>/<table>.parquet``, a file or a directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in :data:`SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def raw(self, entity: Entity) -> DataFrame:
        """Read an entity's raw records, including lineage columns."""
        return self.table(f"raw_{entity.name}")

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the raw records of every entity, keyed by entity name."""
        return {entity.name: self.raw(entity) for entity in ENTITIES}

    def curated(self, entity: Entity, *, few_copies: bool = False) -> DataFrame:
        """Derive an entity's curated records from its raw records."""
        return curate(self.raw(entity), entity, few_copies=few_copies)

    def transactions(self, *, few_copies: bool = False) -> DataFrame:
        """Return the curated transactions."""
        return self.curated(TRANSACTIONS, few_copies=few_copies)

    def merchants(self) -> DataFrame:
        """Return the curated merchants."""
        return self.curated(MERCHANTS)

    def users(self) -> DataFrame:
        """Return the curated users without PII masking."""
        return self.curated(USERS)

    def event_log(self) -> DataFrame:
        """Read the flow event log from past runs."""
        return self.table("flow_event_log")

    def sources(self) -> tuple[Source, ...]:
        """Return the active sources in the manifest."""
        return sources_from_table(self.table("source_manifest"))
