"""Analyses over the cleaned tables and marts beyond the dashboards.

Catalogue problems (unregistered and early sales), recency-frequency-monetary
scores, recalibrated segment cuts, approximate distinct buyers and price
variation by channel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martcraft.functions.classify import pct_gap
from martcraft.functions.money import TOTAL, half_up_div, money_sum, to_money
from martcraft.operators.rank import global_rank
from martcraft.plans.cleaning import LOW_QUOTE_RATIO, parse_collection_time
from martcraft.session import checkpoint_dir

# Reference date of the recency score.
RFM_AS_OF = dt.date(2026, 1, 1)

# Score buckets of the RFM scores (1 = worst ... 5 = best).
RFM_BUCKETS = 5

# Target shares of the recalibrated segments: 20% VIP, 30% REGULAR.
VIP_QUANTILE = 0.80
TOP_TIER_QUANTILE = 0.30

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# HyperLogLog sketch size (log2 of buckets): relative standard error 1.04 / 2^(k/2), 0.8% at 14.
HLL_LG_CONFIG_K = 14


def _n() -> Column:
    return F.count(F.lit(1)).cast("long")


def unregistered_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id with unregistered sales: why, how many, their revenue and share of all sales.

    ``missing``: no cleaned product has the id; ``no_listing_time``: it has
    one, with a NULL listing time.
    """
    total = sales.agg(_n().alias("n")).scalar()
    per = (sales.filter(~F.col("product_registered"))
           .groupBy("product_id").agg(_n().alias("sales_count"),
                                      money_sum("revenue").alias("revenue")))
    known = products.select("product_id", F.lit(True).alias("_known"))
    joined = per.join(known, "product_id", "left")
    reason = F.when(F.col("_known"), F.lit("no_listing_time")).otherwise(F.lit("missing"))
    return joined.select("product_id", reason.alias("reason"), "sales_count", "revenue",
                         half_up_div(F.col("sales_count"), total, 6, DecimalType(10, 6))
                         .alias("share"))


def sales_before_listing(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product sold before its listing time: the listing time, early sales and the first."""
    early = (sales.filter(F.col("sold_before_listing"))
             .groupBy("product_id").agg(_n().alias("early_sales"),
                                        money_sum("revenue").alias("early_revenue"),
                                        F.min("sold_at").alias("first_sold_at")))
    listing = products.select("product_id", "listed_at")
    return early.join(listing, "product_id", "left").select(
        "product_id", "listed_at", "early_sales", "early_revenue", "first_sold_at")


def _score(df: DataFrame, order: list[Column], name: str, n: Column,
           buckets: int = RFM_BUCKETS) -> DataFrame:
    """Bucket 1..buckets by 0-based position i in ``order``: 1 + floor(buckets * i / n)."""
    ranked = global_rank(df, order, "_pos")
    i = F.col("_pos") - 1
    scaled = i * F.lit(buckets)
    score = (F.lit(1) + (scaled - scaled % n) / n).cast("int")
    return ranked.withColumn(name, score).drop("_pos")


def rfm_scores(customer_sales: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 of every customer with sales.

    Each score orders the customers from worst to best (recency: most days
    since the last purchase first; frequency and monetary: smallest first),
    ties by customer id, and buckets the position into fifths.
    """
    buyers = customer_sales.filter(F.col("sales_count") > 0).select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_purchase")).cast("int").alias("recency_days"),
        F.col("sales_count").alias("frequency"),
        F.col("revenue").alias("monetary"))
    checkpoint_dir(buyers.sparkSession)
    buyers = buyers.checkpoint(eager=True)
    n = buyers.agg(_n().alias("n")).scalar()
    cid = F.col("customer_id").asc()
    scored = _score(buyers, [F.col("recency_days").desc(), cid], "r_score", n)
    scored = _score(scored, [F.col("frequency").asc(), cid], "f_score", n)
    scored = _score(scored, [F.col("monetary").asc(), cid], "m_score", n)
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm"))


def segment_cut_calibration(segments: DataFrame, vip_quantile: float = VIP_QUANTILE,
                            top_tier_quantile: float = TOP_TIER_QUANTILE,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """New VIP and TOP_TIER revenue cuts at the given quantiles of customer revenue.

    The cuts come from a mergeable quantile sketch (one aggregation pass, no
    sort) whose rank error is at most n / ``accuracy``; each cut is a revenue
    value that occurs in the data.  The customer counts under the returned
    cuts are exact.
    """
    cuts = segments.agg(
        F.percentile_approx("revenue", [vip_quantile, top_tier_quantile], accuracy).alias("q"))
    vip_cut = cuts.select(F.col("q")[0].cast(TOTAL)).scalar()
    top_cut = cuts.select(F.col("q")[1].cast(TOTAL)).scalar()
    counts = segments.agg(
        F.count_if(F.col("revenue") >= vip_cut).cast("long").alias("vip_customers"),
        F.count_if(F.col("revenue") < top_cut).cast("long").alias("regular_customers"))
    return counts.select(vip_cut.alias("vip_cut"), top_cut.alias("top_tier_cut"),
                         "vip_customers", "regular_customers")


def approx_hourly_unique_customers(sales: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Exact sales and revenue with estimated distinct buyers per date, hour and channel.

    Distinct buyers come from a HyperLogLog sketch per group, which is exact
    while a group holds few distinct ids and keeps a fixed size afterwards,
    so the cost no longer grows with the number of distinct customers.
    Sketches merge, so the same groups can be rolled up or kept per load.
    """
    agg = sales.groupBy("sale_date", "hour", "channel").agg(
        _n().alias("sales_count"), money_sum("revenue").alias("revenue"),
        F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch"))
    return agg.select("sale_date", "hour", "channel", "sales_count", "revenue",
                      F.hll_sketch_estimate("_sketch").cast("long").alias("approx_unique_customers"))


def monthly_cohorts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Registered customers grouped by the month of their first purchase, followed month by month.

    One row per (cohort_month, activity_month): the cohort's customers who
    bought that month, their sales and revenue, and months_since_first.
    Sales are first folded to one row per customer and month (partially
    aggregated, so a customer with a third of all sales is one small group),
    and each customer's first month comes from those few rows.
    """
    month = F.trunc("sale_date", "month")
    per_month = sales.groupBy("customer_id", month.alias("activity_month")).agg(
        _n().alias("_sales"), F.sum("revenue").alias("_revenue")).join(
        customers.select("customer_id"), "customer_id", "left_semi")
    first = per_month.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    tagged = per_month.join(first, "customer_id")
    out = tagged.groupBy("cohort_month", "activity_month").agg(
        _n().alias("customers"), F.sum("_sales").cast("long").alias("sales_count"),
        F.sum("_revenue").cast(TOTAL).alias("revenue"))
    return out.select("cohort_month", "activity_month",
                      F.months_between("activity_month", "cohort_month").cast("int")
                      .alias("months_since_first"),
                      "customers", "sales_count", "revenue")


def quote_history(raw_quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct competitor quote of a catalogue product over time, before the
    cleaned table keeps only the latest one per competitor.

    Quotes are parsed and rounded as in the cleaned table; exact repeats
    collapse.  Each carries our current price, the percent gap of our price to
    the quote and the implausibly-low flag, so a competitor's price moves can
    be followed.
    """
    parsed = raw_quotes.select(
        "product_id", "competitor",
        parse_collection_time(F.col("collected_at")).alias("collected_at"),
        to_money("competitor_price").alias("competitor_price")).dropDuplicates()
    ours = products.select("product_id", F.col("current_price").alias("our_price"))
    joined = parsed.join(ours, "product_id", "inner")
    suspect = F.coalesce(F.col("competitor_price") < F.col("our_price") * F.lit(LOW_QUOTE_RATIO),
                         F.lit(False))
    return joined.select("product_id", "competitor", "collected_at", "competitor_price",
                         "our_price",
                         pct_gap(F.col("our_price"), F.col("competitor_price")).alias("pct_vs_quote"),
                         suspect.alias("suspect_price"))


def price_by_channel(sales: DataFrame) -> DataFrame:
    """Lowest, mean and highest cleaned unit price per product and channel."""
    out = sales.groupBy("product_id", "channel").agg(
        _n().alias("sales_count"), F.min("unit_price").alias("min_price"),
        F.sum("unit_price").alias("_sum"), F.max("unit_price").alias("max_price"))
    return out.select("product_id", "channel", "sales_count", "min_price",
                      half_up_div(F.col("_sum"), F.col("sales_count")).alias("avg_price"),
                      "max_price")
