"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.llm.scratch import Scratch


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """For each ``a`` the least of itself and its ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))


def _hang(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Link every ``b`` of ``a``, and ``a`` itself, to the least node around ``a``."""
    least = scratch.save(_least_neighbour(edges), "least")
    joined = edges.join(least, "a")
    return joined.select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
        F.struct("a", F.col("least").alias("b")))).alias("e")).select("e.*").filter("a != b").distinct()


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every node of the edge table (a, b): columns node, root.

    ``root`` is the least node of the component; it has a row as well.  Each
    round links nodes to the least node among their larger, then their smaller
    neighbours, which turns every component into a star within a logarithmic
    number of rounds.  The least neighbour is a map-side aggregate saved before
    it is joined back, so both join inputs come straight from a shuffle and
    adaptive execution can split a node with very many links.  Each round is
    saved in the shared folder.  No edges give no rows.
    """
    now = scratch.save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .filter("a != b").distinct(), "edges")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        # Larger neighbours move to the least neighbour; links to smaller ones stay for the second step.
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = scratch.save(_least_neighbour(both), "least")
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a != b").distinct())
        now = scratch.save(_hang(scratch.save(large, "large"), scratch), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
