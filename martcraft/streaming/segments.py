"""Customer segments kept current after each sales load.

Per load, only the customers whose sales changed -- buyers in the load and
owners of the survivors it replaced -- get their totals recomputed from the
merged sales; every other customer's totals are carried over unchanged.
Segments follow from the totals, and the revenue ranks are recomputed over
all customers because any revenue change can move everyone's rank.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.functions.classify import segment
from martcraft.functions.money import TOTAL, half_up_div, zero_total
from martcraft.operators.rank import global_rank
from martcraft.streaming.merge import RAW_COLUMNS, SalesMerge, load_day, load_days

TOTALS_SCHEMA = ("customer_id string, purchases long, revenue decimal(18,2), "
                 "first_purchase date, last_purchase date")


class SegmentUpkeep:
    """Customer totals and segments under ``state_dir``, updated load by load."""

    def __init__(self, spark: SparkSession, state_dir: str, customers: DataFrame):
        self.spark = spark
        self.customers = customers
        base = state_dir.rstrip("/")
        self.totals_root = f"{base}/customer_totals"
        self.segments_root = f"{base}/customer_segments"

    def _latest(self, root: str) -> str | None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(root)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return None
        done = [s.getPath().getName() for s in fs.listStatus(hpath)
                if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
        return f"{root}/{max(done)}" if done else None

    def totals(self) -> DataFrame:
        latest = self._latest(self.totals_root)
        if latest is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(latest)

    def segments(self) -> DataFrame:
        """The current customer segments table."""
        latest = self._latest(self.segments_root)
        if latest is None:
            raise FileNotFoundError("no segments written yet")
        return self.spark.read.parquet(latest)

    def touched_customers(self, merge: SalesMerge, load: DataFrame) -> DataFrame:
        """Customers of the load's records and of the live survivors they may replace.

        Checkpointed, so it is fixed before the merge rewrites the survivors.
        """
        keys = load.select("sale_id").distinct()
        before = merge.live().join(keys, "sale_id", "left_semi").select("customer_id")
        return (load.select("customer_id").unionByName(before).distinct()
                .checkpoint(eager=True))

    def update(self, merge: SalesMerge, touched: DataFrame, version: str) -> None:
        """Recompute the touched customers' totals, carry the rest, rewrite the segments."""
        sales = merge.table().join(touched, "customer_id", "left_semi")
        fresh = sales.groupBy("customer_id").agg(
            F.count(F.lit(1)).cast("long").alias("purchases"),
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.min("sale_date").alias("first_purchase"),
            F.max("sale_date").alias("last_purchase"))
        kept = self.totals().join(touched, "customer_id", "left_anti")
        totals = kept.unionByName(fresh)
        totals.write.mode("errorifexists").parquet(f"{self.totals_root}/{version}")
        self.segments_from(self.spark.read.schema(TOTALS_SCHEMA)
                           .parquet(f"{self.totals_root}/{version}")) \
            .write.mode("errorifexists").parquet(f"{self.segments_root}/{version}")

    def segments_from(self, totals: DataFrame) -> DataFrame:
        joined = self.customers.select("customer_id", "customer_name", "state", "state_name",
                                       "region").join(totals, "customer_id", "left")
        purchases = F.coalesce(F.col("purchases"), F.lit(0).cast("long"))
        revenue = F.coalesce(F.col("revenue"), zero_total())
        rows = joined.select(
            "customer_id", "customer_name", "state", "state_name", "region",
            purchases.alias("purchases"), revenue.alias("revenue"),
            F.coalesce(half_up_div(revenue, purchases), zero_total()).alias("avg_ticket"),
            "first_purchase", "last_purchase", segment(revenue).alias("segment"))
        return global_rank(rows, [F.col("revenue").desc(), F.col("customer_id").asc()],
                           "revenue_rank")


def incremental_segments(spark: SparkSession, raw_sales: DataFrame, products: DataFrame,
                         customers: DataFrame, state_dir: str,
                         days: list[dt.date] | None = None) -> SegmentUpkeep:
    """Merge the sales load by load and keep customer segments current after each load.

    Resumes after the last load whose segments were written.  A load that
    was merged but whose segments were not (a stop in between) recomputes
    every customer's totals once, since the replaced survivors are gone.
    Each write goes to a fresh folder whose name starts with the load day;
    the latest complete one is current.
    """
    merge = SalesMerge(spark, state_dir, products)
    upkeep = SegmentUpkeep(spark, state_dir, customers)
    merged = set(merge.merged_days())
    for day in (days if days is not None else load_days(raw_sales)):
        tag = day.strftime("%Y%m%d")
        latest = upkeep._latest(upkeep.segments_root)
        if latest is not None and latest.rsplit("/", 1)[-1][:8] >= tag:
            continue
        load = raw_sales.filter(load_day() == F.lit(day)).select(*RAW_COLUMNS)
        if day in merged:
            touched = (upkeep.totals().select("customer_id")
                       .unionByName(merge.table().select("customer_id")).distinct())
        else:
            touched = upkeep.touched_customers(merge, load)
            merge.merge(load, day)
        upkeep.update(merge, touched, f"{tag}-{uuid.uuid4().hex[:8]}")
    return upkeep
