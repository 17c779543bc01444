"""Row rules: named predicates with a severity.

A fail rule stops the job: :func:`enforce` adds a guard that raises as soon
as a computed row breaks one, so a write guarded this way never commits.  A
warn rule keeps the row and is only counted by :func:`rule_report`.  A rule
whose predicate is NULL counts as broken.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAIL = "fail"
WARN = "warn"


class RuleViolation(RuntimeError):
    """A fail rule was broken."""


@dataclass(frozen=True)
class Rule:
    """A named row predicate that should hold; ``severity`` is fail or warn."""

    name: str
    predicate: Callable[[], Column]
    severity: str = FAIL

    def broken(self) -> Column:
        return ~F.coalesce(self.predicate(), F.lit(False))


def not_null(name: str, column: str, severity: str = FAIL) -> Rule:
    return Rule(name, lambda: F.col(column).isNotNull(), severity)


def positive(name: str, column: str, severity: str = FAIL) -> Rule:
    return Rule(name, lambda: F.col(column) > 0, severity)


def is_false(name: str, column: str, severity: str = WARN) -> Rule:
    return Rule(name, lambda: ~F.col(column), severity)


def enforce(df: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """Guard ``df`` with its fail rules; computing a breaking row raises.

    The guard is a filter that is always true or raises, so it costs one
    predicate per row inside the generated code and no extra pass.
    """
    checks = [F.when(r.broken(), F.raise_error(F.lit(f"{table}: fail rule {r.name} broken")))
              for r in rules if r.severity == FAIL]
    if not checks:
        return df
    return df.filter(F.coalesce(*checks, F.lit(True)))


def rule_report(df: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """One row per rule: ``table_name, rule, severity, violations, rows_checked``.

    All rules are counted in one aggregate pass over ``df``.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(r.broken()).alias(f"_v{i}") for i, r in enumerate(rules)])
    entries = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity"),
                                 F.col(f"_v{i}").alias("violations"))
                        for i, r in enumerate(rules)])
    return counts.select(F.col("_rows"), F.explode(entries).alias("_e")).select(
        F.lit(table).alias("table_name"), F.col("_e.rule").alias("rule"),
        F.col("_e.severity").alias("severity"), F.col("_e.violations").cast("long").alias("violations"),
        F.col("_rows").cast("long").alias("rows_checked"))


def broken_rules(df: DataFrame, rules: Sequence[Rule], table: str, *ids: Column) -> DataFrame:
    """One row per row of ``df`` and rule that it breaks: ``table_name, rule, severity`` and ``ids``."""
    broken = F.array_compact(F.array(*[
        F.when(r.broken(), F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity")))
        for r in rules]))
    return df.select(F.lit(table).alias("table_name"), F.inline(broken), *ids)


def raise_on_failures(df: DataFrame, rules: Sequence[Rule], table: str) -> None:
    """Eager check: count fail-rule violations and raise :class:`RuleViolation` if any."""
    fail = [r for r in rules if r.severity == FAIL]
    if not fail:
        return
    row = df.agg(*[F.count_if(r.broken()).alias(r.name) for r in fail]).first()
    broken = {r.name: row[r.name] for r in fail if row[r.name]}
    if broken:
        raise RuleViolation(f"{table}: fail rules broken {broken}")
