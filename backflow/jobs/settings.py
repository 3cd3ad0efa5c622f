"""Settings that control how a warehouse's tables are built."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from backflow.entities import TRANSACTIONS, Entity
from backflow.sources.table import TableSpec
from backflow.sources.warehouse import Warehouse
from backflow.streaming.silver import FeedColumnMappings
from backflow.tables import FACT_TRANSACTIONS, FACT_TRANSACTIONS_BY_CURRENCY

_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class Settings:
    """Settings for the medallion job. Changing them after the first run requires a full refresh.

    Attributes:
        complete_quarantine: Quarantine every row that fails a rule, and record the failed rules.
        fact_by_currency: Build the fact table with one row per transaction, so it is safe to sum.
        min_transactions: Minimum daily transaction count for a merchant to be flagged as anomalous.
        feeds: Additional transaction sources besides the default one. Each maps transaction column
            names to the feed's own column names, such as ``_c0``, where they differ.
    """

    complete_quarantine: bool = False
    fact_by_currency: bool = False
    min_transactions: int = 1
    feeds: FeedColumnMappings = field(default_factory=dict)

    @property
    def fact(self) -> TableSpec:
        """The spec of the fact table that the job maintains."""
        return (
            FACT_TRANSACTIONS_BY_CURRENCY
            if self.fact_by_currency
            else FACT_TRANSACTIONS
        )

    def feeds_of(self, entity: Entity) -> FeedColumnMappings:
        """Return an entity's additional feeds. Only transactions support them."""
        return self.feeds if entity is TRANSACTIONS else {}

    @classmethod
    def of(cls, warehouse: Warehouse) -> Settings:
        """Load a warehouse's stored settings, or return the defaults for a new warehouse."""
        path = f"{warehouse.root}/{_SETTINGS_FILE}"
        files = warehouse.files
        return cls(**json.loads(files.read_text(path))) if files.exists(path) else cls()

    def apply_to(self, warehouse: Warehouse) -> None:
        """Save these settings to a new warehouse. Raise ``ValueError`` if stored ones differ."""
        path = f"{warehouse.root}/{_SETTINGS_FILE}"
        if not warehouse.files.exists(path):
            warehouse.files.create_text(path, json.dumps(asdict(self)))
        elif (stored := Settings.of(warehouse)) != self:
            raise ValueError(
                f"The tables were built with {stored}; a full refresh changes that."
            )
