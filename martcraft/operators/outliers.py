"""Flagging values far above the table mean, with exact moments.

Count, sum and sum of squares are kept as decimals.  Adding them up gives the
same numbers in any order, so the limit never depends on partitioning, and
moments of parts (say, of each day) can be stored and merged later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def moments(df: DataFrame, col: str, *by: str) -> DataFrame:
    """``by``, n, total and squares of the non-NULL values of ``col``, a decimal of two places."""
    x = F.col(col).cast("decimal(10,2)")
    return df.groupBy(*by).agg(F.count(x).alias("n"), F.sum(x).cast("decimal(24,2)").alias("total"),
                               F.sum(x * x).cast("decimal(34,4)").alias("squares"))


def limit_of(parts: DataFrame, k: float = 3.0) -> DataFrame:
    """One row, one column ``limit``: mean + k x sample standard deviation over all given moments.

    NULL with fewer than two values.
    """
    sums = parts.agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(24,2)").alias("total"),
                     F.sum("squares").cast("decimal(34,4)").alias("squares")).filter("n > 1")
    mean = sums.withColumn("mean", (F.col("total") / F.col("n")).cast("decimal(14,6)"))
    # Squares around the mean; the mean's own rounding is taken out again.
    off = F.col("total") - F.col("mean") * F.col("n")
    spread = F.col("squares") - F.col("mean") * (F.col("total") + off)
    deviation = F.sqrt(F.greatest(spread.cast("double"), F.lit(0.0)) / (F.col("n") - 1))
    return mean.agg(F.max(F.col("mean").cast("double") + F.lit(float(k)) * deviation).alias("limit"))


def sigma_limit(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """:func:`limit_of` the values of ``col``: one row, NULL with fewer than two values."""
    return limit_of(moments(df, col), k)


def flag_above_sigma(df: DataFrame, col: str, name: str, k: float = 3.0) -> DataFrame:
    """Add boolean ``name``: ``col`` strictly above mean + k x stddev of the whole frame.

    The limit is a scalar subquery evaluated once, not a join; nothing is
    flagged when there are fewer than two values.
    """
    limit = sigma_limit(df, col, k).scalar()
    return df.withColumn(name, F.coalesce(F.col(col).cast("double") > limit, F.lit(False)))
