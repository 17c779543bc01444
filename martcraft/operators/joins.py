"""Row-level fact-to-dimension joins that stay balanced when one key is hot.

A sort-merge join sends every row of a key to one task, so a key holding a
third of the fact table becomes one huge task.  :func:`hot_keys` finds the keys
with more rows than one task should take, whatever their share of the table,
and :func:`skew_safe_left_join` spreads each such key's fact rows, those
without a key too, over ``ceil(rows / rows_per_split)`` salts, and repeats its
single dimension row once per salt.  Cold keys join as usual.  The result is
the plain left join.

Hot keys are found by a mergeable sketch: one aggregate that shuffles no keys
and reads one column.  Give it the table that the fact is made from, and the
search costs a scan of that column instead of computing the fact twice.
Without a list of hot keys, and if the session runs adaptive execution with
skew-join splitting, the ``"auto"`` strategy leaves the join to Spark, which
splits an oversized partition at runtime, though only if both inputs come
straight from a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target number of fact rows per salt of a hot key.
ROWS_PER_SPLIT = 2_000_000

# Keys that the sketch tracks, and the most it may call hot.  It finds every key with more
# than about a 75,000th of all rows.
TRACKED_KEYS = 100_000
MOST_HOT_KEYS = 10_000


def hot_keys(rows: DataFrame, key: str, rows_per_split: float = ROWS_PER_SPLIT) -> DataFrame:
    """``key, _salts``: the keys with over ``rows_per_split`` rows and how many salts each needs.

    The list has ``MOST_HOT_KEYS`` entries at most and passes the driver, so both
    sides of a join see the same one.  Rows without a key count as a key.
    """
    counted = rows.agg(F.expr(f"approx_top_k(`{key}`, {MOST_HOT_KEYS}, {TRACKED_KEYS})").alias("top"),
                       F.count_if(F.col(key).isNull()).alias("without")).first()
    counts = {r["item"]: r["count"] for r in counted["top"] or [] if r["item"] is not None}
    hot = [(k, int(-(-n // rows_per_split))) for k, n in {**counts, None: counted["without"]}.items()
           if n > rows_per_split]
    return rows.sparkSession.createDataFrame(hot, f"`{key}` {rows.schema[key].dataType.simpleString()}, _salts int")


def oversized_keys(source: DataFrame, key: str, rows_per_split: float = ROWS_PER_SPLIT) -> DataFrame | None:
    """:func:`hot_keys` of a stored table; None, without a scan, if all its rows are few enough for one task."""
    return hot_keys(source, key, rows_per_split) if source.count() > rows_per_split else None


def adaptive_skew_join_enabled(df: DataFrame) -> bool:
    """Whether the session splits skewed join partitions at runtime."""
    conf = df.sparkSession.conf
    return (conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true")


def skew_safe_left_join(fact: DataFrame, dim: DataFrame, key: str, salt_by: str,
                        rows_per_split: float = ROWS_PER_SPLIT, strategy: str = "auto",
                        hot: DataFrame | None = None) -> DataFrame:
    """``fact LEFT JOIN dim USING (key)`` for a dimension unique on ``key``.

    ``salt_by`` is a fact column (ideally unique, e.g. the fact id) whose hash
    spreads a hot key's rows over its salts.  ``strategy`` is ``"salt"``,
    ``"adaptive"`` (plain join, split at runtime) or ``"auto"`` (adaptive when
    the session enables skew-join splitting, else salt).  ``hot`` is a list from
    :func:`hot_keys`; with it the join salts those keys.
    """
    if hot is None and strategy == "auto":
        strategy = "adaptive" if adaptive_skew_join_enabled(fact) else "salt"
    if hot is None and strategy == "adaptive":
        return fact.join(dim, key, "left")
    hot = hot_keys(fact, key, rows_per_split) if hot is None else hot
    hot = F.broadcast(hot.withColumnRenamed(key, "_hot"))  # MOST_HOT_KEYS rows at most
    tagged = fact.join(hot, fact[key].eqNullSafe(hot["_hot"]), "left").drop("_hot")
    fact_salt = F.when(F.col("_salts").isNotNull(),
                       F.pmod(F.xxhash64(F.col(salt_by)), F.col("_salts"))).otherwise(F.lit(0))
    salted_fact = tagged.withColumn("_salt", fact_salt.cast("long")).drop("_salts")
    dim_salts = F.when(F.col("_salts").isNotNull(),
                       F.sequence(F.lit(0).cast("long"), (F.col("_salts") - 1).cast("long"))) \
        .otherwise(F.array(F.lit(0).cast("long")))
    salted_dim = (dim.join(hot, dim[key] == hot["_hot"], "left").drop("_hot")
                  .withColumn("_salt", F.explode(dim_salts)).drop("_salts"))
    return salted_fact.join(salted_dim, [key, "_salt"], "left").drop("_salt")
