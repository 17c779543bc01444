"""Distributed ranking: 1..n positions without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves the whole frame into
one task.  Here the frame is range-partitioned and sorted instead (Spark
samples the full sort key, so even a value shared by a third of the rows is
split across partitions by the tie-break), every partition numbers its own
rows, and the partition offsets are added back from a table of one count per
partition.  The sorted, numbered rows are checkpointed to the session's
checkpoint folder first, so both uses read the same numbering even if tasks
are retried or executors lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcraft.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be reproducible; they are always distinct and consecutive.
    """
    checkpoint_dir(df.sparkSession)
    mid = F.monotonically_increasing_id()
    numbered = (df.orderBy(*order)
                .withColumn("_rank_id", mid)
                .withColumn("_rank_part", F.shiftright(F.col("_rank_id"), _LOCAL_BITS))
                .withColumn("_rank_local",
                            F.col("_rank_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
                .drop("_rank_id")
                .checkpoint(eager=True))
    counts = numbered.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rank_part", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"))
    # one row per partition of the sorted frame: bounded by the partition count
    ranked = numbered.join(F.broadcast(offsets), "_rank_part")
    return ranked.select(
        *[F.col(c) for c in df.columns],
        (F.col("_rank_offset") + F.col("_rank_local") + 1).alias(name))


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                name: str) -> DataFrame:
    """Add ``name``: the 1-based position in ``order`` inside each group.

    The whole frame is ranked once by (group, order); each group's first
    position comes from a per-group minimum (partially aggregated, so a hot
    group costs nothing extra) and is subtracted.
    """
    groups = list(groups)
    ranked = global_rank(df, [*(F.col(g).asc_nulls_first() for g in groups), *order], "_pos")
    starts = ranked.groupBy(*groups).agg(F.min("_pos").alias("_start"))
    starts = starts.select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_start")
    cond = None
    for g in groups:
        eq = F.col(g).eqNullSafe(F.col(f"_g_{g}"))
        cond = eq if cond is None else cond & eq
    joined = ranked.join(starts, cond, "inner")
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.col("_pos") - F.col("_start") + 1).alias(name))
