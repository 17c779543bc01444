"""Deduplication with a deterministic survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``.

    Every order expression sorts ascending with NULLs last (pass a negated
    value for a descending order).  Remaining ties are broken by all other
    columns, NULLs last, so the survivor never depends on input order or
    partitioning.  A NULL key forms its own group.

    Runs as one aggregation of ``min(struct(...))`` per key: partial
    aggregation collapses repeated copies before the shuffle, so even a key
    repeated across a third of the table does not land whole in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    parts: list[Column] = []
    direct: dict[str, str] = {}
    for i, expr in enumerate(order):
        c = F.col(expr) if isinstance(expr, str) else expr
        parts += [c.isNull().alias(f"n{i}"), c.alias(f"o{i}")]
        if isinstance(expr, str) and expr in rest:
            direct[expr] = f"o{i}"
    for j, name in enumerate(rest):
        if name not in direct:
            parts += [F.col(name).isNull().alias(f"rn{j}"), F.col(name).alias(f"r{j}")]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_best"))
    chosen = {name: F.col(f"_best.{direct.get(name, f'r{j}')}").alias(name)
              for j, name in enumerate(rest)}
    return best.select(*[F.col(c) if c in keys else chosen[c] for c in df.columns])
