"""Named data-quality rules: drop offending rows, or fail before any write.

A rule is a SQL predicate. A row passes a rule only when the predicate is TRUE;
FALSE and NULL both count as a violation. All counts of a rule set come from a
single aggregate, so checking costs one pass whatever the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RuleViolation(RuntimeError):
    """Raised when a fail-rule set finds offending rows."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        broken = ", ".join(f"{k}={v}" for k, v in counts.items() if v)
        super().__init__(f"quality rules violated: {broken}")


@dataclass(frozen=True)
class RuleSet:
    """An ordered mapping of rule name to SQL predicate."""

    rules: dict[str, str]

    def passed(self, name: str) -> Column:
        """TRUE when rule ``name`` holds; a NULL outcome is FALSE."""
        return F.coalesce(F.expr(self.rules[name]), F.lit(False))

    def all_passed(self) -> Column:
        cond = F.lit(True)
        for name in self.rules:
            cond = cond & self.passed(name)
        return cond

    def keep_passing(self, df: DataFrame) -> DataFrame:
        """Rows for which every rule holds (expect-or-drop)."""
        return df.filter(self.all_passed())

    def keep_failing(self, df: DataFrame) -> DataFrame:
        """Rows that break at least one rule."""
        return df.filter(~self.all_passed())

    def failed_rules(self) -> Column:
        """Sorted array of the names of the rules a row breaks."""
        names = [F.when(~self.passed(n), F.lit(n)) for n in self.rules]
        return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))

    def violation_counts(self, df: DataFrame) -> DataFrame:
        """One row per rule: ``rule``, ``violating_rows``; every rule always present."""
        aggs = [F.count_if(~self.passed(n)).alias(n) for n in self.rules]
        wide = df.agg(*aggs)
        return wide.unpivot([], list(self.rules), "rule", "violating_rows").select(
            "rule", F.col("violating_rows").cast("bigint")
        )

    def check(self, df: DataFrame) -> dict[str, int]:
        """Violation counts as a dict; one aggregate job."""
        row = df.agg(*[F.count_if(~self.passed(n)).alias(n) for n in self.rules]).first()
        return {n: int(row[n]) for n in self.rules}

    def assert_clean(self, df: DataFrame) -> None:
        """Raise :class:`RuleViolation` if any row breaks a rule (expect-or-fail).

        Call this before replacing a table, so a failed check leaves the old
        table in place.
        """
        counts = self.check(df)
        if any(counts.values()):
            raise RuleViolation(counts)
