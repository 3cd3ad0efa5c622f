"""Entity definitions: columns, cleaners, data quality rules and quarantine conditions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from backflow.functions.cleaning import (
    clean_amount,
    parse_date,
    reference_or_default,
    trim_lower,
    trim_upper,
)
from backflow.functions.columns import any_null
from backflow.operators.rules import Rules

Cleaner = Callable[[Column], Column]


@dataclass(frozen=True)
class Entity:
    """Configuration for cleaning and validating a source's raw records into a curated table.

    Attributes:
        name: Source name in the manifest.
        cleaners: Maps each column to the function that cleans its raw text. The key comes first.
        rules: Data quality rules that a cleaned record must pass to be curated.
        is_quarantined: Builds the predicate that selects raw records to quarantine.
        quarantine_reason: Reason shown to auditors for a quarantined record.
    """

    name: str
    cleaners: Mapping[str, Cleaner]
    rules: Rules
    is_quarantined: Callable[[], Column]
    quarantine_reason: str

    @property
    def columns(self) -> list[str]:
        """The business columns in table order."""
        return list(self.cleaners)

    @property
    def key(self) -> str:
        """The business key column."""
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        """The non-key business columns."""
        return self.columns[1:]


def _passthrough(text: Column) -> Column:
    return text


def _clean_reference(text: Column) -> Column:
    return reference_or_default(text, trim_lower(F.col("transaction_type")))


def _has_missing_ids_or_zero_amount() -> Column:
    has_missing_id = any_null("transaction_id", "user_id", "merchant_id")
    return has_missing_id | clean_amount(F.col("amount")).eqNullSafe(0)


# Rule names and quarantine reasons appear in reports, so their wording must not change.
TRANSACTIONS = Entity(
    name="transactions",
    cleaners={
        "transaction_id": _passthrough,
        "user_id": _passthrough,
        "merchant_id": _passthrough,
        "channel": trim_lower,
        "transaction_type": trim_lower,
        "amount": clean_amount,
        "currency": trim_upper,
        "transaction_date": parse_date,
        "status": trim_lower,
        "reference_id": _clean_reference,
    },
    rules={
        "transaction_id_valido": "transaction_id IS NOT NULL",
        "user_id_valido": "user_id IS NOT NULL",
        "merchant_id_valido": "merchant_id IS NOT NULL",
        "monto_positivo": "amount > 0",
        "fecha_valida": "transaction_date IS NOT NULL",
    },
    is_quarantined=_has_missing_ids_or_zero_amount,
    quarantine_reason="Campos clave nulos o monto inválido",
)

MERCHANTS = Entity(
    name="merchants",
    cleaners={
        "merchant_id": _passthrough,
        "merchant_name": _passthrough,
        "category": trim_lower,
        "country": trim_upper,
        "affiliation_date": parse_date,
        "status": trim_lower,
        "risk_level": trim_lower,
    },
    rules={
        "merchant_id_valido": "merchant_id IS NOT NULL",
        "nombre_valido": "merchant_name IS NOT NULL",
    },
    is_quarantined=lambda: any_null("merchant_id", "merchant_name"),
    quarantine_reason="Comercio sin ID o sin Nombre",
)

USERS = Entity(
    name="users",
    cleaners={
        "user_id": _passthrough,
        "full_name": F.trim,
        "document_id": _passthrough,
        "email": trim_lower,
        "phone": _passthrough,
        "country": _passthrough,
        "segment": trim_lower,
        "registration_date": parse_date,
    },
    rules={
        "user_id_valido": "user_id IS NOT NULL",
        "email_valido": "email IS NOT NULL",
    },
    is_quarantined=lambda: any_null("user_id", "email"),
    quarantine_reason="Usuario sin ID o sin Email",
)

ENTITIES = (TRANSACTIONS, MERCHANTS, USERS)
