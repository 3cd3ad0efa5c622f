"""Data quality rules: named SQL predicates that valid rows satisfy. A null result is a failure."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from backflow.functions.columns import all_of

Rules = Mapping[str, str]


class RuleOutcome(NamedTuple):
    """Row counts for one rule: checked, failed, and failed this rule only."""

    rule_name: str
    checked: int
    failed: int
    failed_alone: int


def _passes(condition: str) -> Column:
    return F.coalesce(F.expr(condition), F.lit(False))


def passes_all(rules: Rules) -> Column:
    """Return a non-null boolean column that is true when a row passes every rule."""
    return all_of(map(_passes, rules.values()))


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row fails, in rule order."""
    return F.concat_ws(
        ",", *(F.when(~_passes(condition), name) for name, condition in rules.items())
    )


class RuleCheck:
    """Filter out rows that fail any rule and record failure counts.

    The counts are observed during the first action on :attr:`passed`, without an extra scan.
    Reading them blocks until that action completes.
    """

    def __init__(self, rows: DataFrame, rules: Rules):
        self._rules = rules
        self._counts = Observation()
        failure_flags = {name: ~_passes(condition) for name, condition in rules.items()}
        failure_count = sum(
            (failed.cast("int") for failed in failure_flags.values()), F.lit(0)
        )
        metrics = [
            F.count("*").alias("checked"),
            F.count_if(failure_count > 0).alias("dropped"),
        ]
        for name, failed in failure_flags.items():
            metrics.append(F.count_if(failed).alias(f"failed {name}"))
            metrics.append(
                F.count_if(failed & (failure_count == 1)).alias(f"alone {name}")
            )
        self.passed = rows.observe(self._counts, *metrics).where(passes_all(rules))

    def dropped(self) -> int:
        """Return the number of rows that failed at least one rule."""
        return self._counts.get["dropped"]

    def outcomes(self) -> list[RuleOutcome]:
        """Return the row counts for each rule."""
        counts = self._counts.get
        return [
            RuleOutcome(
                name,
                counts["checked"],
                counts[f"failed {name}"],
                counts[f"alone {name}"],
            )
            for name in self._rules
        ]
