"""Top-k reports with a numbered position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1..k ``position`` column first.

    ``order`` should end with a unique key so ties are broken the same way
    every time.  Each task keeps its own k best (TakeOrderedAndProject), so
    only k rows per task reach the final merge; numbering then runs on at
    most k rows.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.select(position, *df.columns)
