"""Marts built from the cleaned tables.

Every mart that joins a fact to a dimension aggregates the fact first, so the
join runs on one row per key and a hot customer or product never fans out;
only the row-level detail mart joins each sale.  Ranks use the distributed
ranking operator, never a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.functions.calendar import weekday_name
from martcraft.functions.classify import pct_gap, price_class, segment
from martcraft.functions.money import (PRICE, TOTAL, half_up_div, zero_total, money_sum)
from martcraft.operators.catalogue import PRODUCT_PLACEHOLDERS, fill_unregistered, with_product_attributes
from martcraft.operators.joins import skew_safe_left_join
from martcraft.operators.rank import global_rank, rank_within



def zero_long() -> Column:
    return F.lit(0).cast("long")


def _count() -> Column:
    return F.count(F.lit(1)).cast("long")


def _sales_by(sales: DataFrame, key: str, with_dates: bool = False,
              with_price_sum: bool = False) -> DataFrame:
    """Per-key totals of the cleaned sales (partially aggregated before the shuffle)."""
    aggs = [_count().alias("_n"),
            F.sum("quantity").cast("long").alias("_units"),
            F.sum("revenue").cast(TOTAL).alias("_revenue")]
    if with_dates:
        aggs += [F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last")]
    if with_price_sum:
        aggs += [F.sum("unit_price").alias("_price_sum")]
    return sales.groupBy(key).agg(*aggs)


def segment_customers(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every cleaned customer with purchase totals and a revenue segment (no rank).

    Sales of ids that match no customer exactly are ignored.
    """
    totals = _sales_by(sales, "customer_id", with_dates=True)
    joined = customers.select("customer_id", "customer_name", "state", "state_name", "region") \
        .join(totals, "customer_id", "left")
    purchases = F.coalesce(F.col("_n"), zero_long())
    revenue = F.coalesce(F.col("_revenue"), zero_total())
    return joined.select(
        "customer_id", "customer_name", "state", "state_name", "region",
        purchases.alias("purchases"),
        revenue.alias("revenue"),
        F.coalesce(half_up_div(revenue, purchases), zero_total()).alias("avg_ticket"),
        F.col("_first").alias("first_purchase"),
        F.col("_last").alias("last_purchase"),
        segment(revenue).alias("segment"))


def customer_segments(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every customer, segmented by revenue and ranked 1..n by revenue (ties by id).

    Customers without purchases have 0 purchases, revenue and ticket, and
    NULL purchase dates.
    """
    segmented = segment_customers(customers, sales)
    return global_rank(segmented, [F.col("revenue").desc(), F.col("customer_id").asc()],
                       "revenue_rank")


def sales_with_products(sales: DataFrame, products: DataFrame, hot_products: DataFrame | None = None) -> DataFrame:
    """Every cleaned sale with its product's attributes, for uses that need no customer."""
    return with_product_attributes(sales, products, "sale_id", hot_products)


def sales_detail(sales: DataFrame, products: DataFrame, segments: DataFrame, hot_products: DataFrame | None = None,
                 hot_customers: DataFrame | None = None) -> DataFrame:
    """Every cleaned sale with its product, customer and segment.

    ``segments`` supplies the customer's name, state, region and segment
    (one row per customer, as from :func:`segment_customers`).  Unregistered
    products get placeholders; an unknown customer leaves the four customer
    columns NULL.  Both joins are many-to-one, so no sale is dropped or
    repeated; both split hot keys (the walk-in customer, best-selling
    products) over several tasks.
    """
    customer_dim = segments.select(
        "customer_id", F.col("customer_name").alias("_cname"), F.col("state").alias("_state"),
        F.col("region").alias("_region"), F.col("segment").alias("_segment"))
    with_product = sales_with_products(sales, products, hot_products)
    joined = skew_safe_left_join(with_product, customer_dim, "customer_id", "sale_id", hot=hot_customers)
    return joined.select(
        "sale_id", "sold_at", "sale_date", "weekday", "weekday_num", "hour", "channel",
        "product_id", "product_name", "category", "brand", "price_band",
        "customer_id", F.col("_cname").alias("customer_name"), F.col("_state").alias("state"),
        F.col("_region").alias("region"), F.col("_segment").alias("segment"),
        "quantity", "unit_price", "revenue", "product_registered", "sold_before_listing")


def daily_sales(sales: DataFrame) -> DataFrame:
    """Totals per sale date and channel; days without sales are absent."""
    suspect = F.when(F.col("suspect_price"), F.col("revenue"))
    agg = sales.groupBy("sale_date", "channel").agg(
        _count().alias("sales_count"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("revenue").alias("revenue"),
        money_sum(suspect).alias("suspect_revenue"))
    return agg.select("sale_date", "channel", "sales_count", "units", "revenue",
                      half_up_div(F.col("revenue"), F.col("sales_count")).alias("avg_ticket"),
                      "suspect_revenue")


def product_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Every catalogue product with sales totals; sales of unknown ids are left out.

    Unsold products have zero totals and NULL averages.
    """
    totals = _sales_by(sales, "product_id", with_price_sum=True)
    joined = products.select("product_id", "product_name", "category", "brand") \
        .join(totals, "product_id", "left")
    n = F.coalesce(F.col("_n"), zero_long())
    revenue = F.coalesce(F.col("_revenue"), zero_total())
    return joined.select(
        "product_id", "product_name", "category", "brand",
        n.alias("sales_count"),
        F.coalesce(F.col("_units"), zero_long()).alias("units"),
        revenue.alias("revenue"),
        half_up_div(F.col("_price_sum"), F.col("_n")).alias("avg_price"),
        half_up_div(F.col("_revenue"), F.col("_n")).alias("avg_ticket"))


def customer_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every customer with purchase totals and location; ticket NULL without sales."""
    totals = _sales_by(sales, "customer_id", with_dates=True)
    joined = customers.select("customer_id", "customer_name", "state", "region") \
        .join(totals, "customer_id", "left")
    return joined.select(
        "customer_id", "customer_name", "state", "region",
        F.coalesce(F.col("_n"), zero_long()).alias("sales_count"),
        F.coalesce(F.col("_units"), zero_long()).alias("units"),
        F.coalesce(F.col("_revenue"), zero_total()).alias("revenue"),
        half_up_div(F.col("_revenue"), F.col("_n")).alias("avg_ticket"),
        F.col("_first").alias("first_purchase"),
        F.col("_last").alias("last_purchase"))


def sold_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sold product id, registered or not, with its totals and attributes (no ranks).

    Sales are folded per product first, so a hot product is one row per task
    before anything is joined.
    """
    totals = sales.groupBy("product_id").agg(
        _count().alias("sales_count"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue").cast(TOTAL).alias("revenue"))
    listed = products.select("product_id", *[c for c, _ in PRODUCT_PLACEHOLDERS],
                             F.col("listed_at").isNotNull().alias("_listed"))
    joined = fill_unregistered(totals.join(listed, "product_id", "left")).withColumn(
        "product_registered", F.coalesce("_listed", F.lit(False)))
    return joined.select(
        "product_id", "product_name", "category", "brand", "price_band",
        "product_registered", "sales_count", "units",
        "revenue", half_up_div(F.col("revenue"), F.col("sales_count")).alias("avg_ticket"))


def product_ranking(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sold product id, registered or not, ranked by revenue overall and per category.

    Unregistered ids share the placeholder category; case variants of a
    category are separate categories.  Ties are broken by product id.
    """
    rows = sold_products(sales, products)
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    ranked = global_rank(rows, order, "revenue_rank")
    return rank_within(ranked, ["category"], order, "category_rank")


def hourly_sales(sales: DataFrame) -> DataFrame:
    """Totals and exact distinct customers per sale date, hour and channel."""
    agg = sales.groupBy("sale_date", "hour", "channel").agg(
        _count().alias("sales_count"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("revenue").alias("revenue"),
        F.count_distinct("customer_id").cast("long").alias("unique_customers"))
    day_num = F.dayofweek("sale_date")
    return agg.select("sale_date", weekday_name(day_num).alias("weekday"),
                      day_num.alias("weekday_num"), "hour", "channel", "sales_count", "units",
                      "revenue", "unique_customers")


def price_position(products: DataFrame, quotes: DataFrame, sales: DataFrame) -> DataFrame:
    """Our price against the competitor quotes of every quoted catalogue product.

    Quote statistics and sales totals are aggregated per product before the
    joins, so neither fact fans out.  Suspect quotes stay in the statistics.
    """
    stats = quotes.groupBy("product_id").agg(
        F.sum("competitor_price").alias("_quote_sum"),
        _count().alias("competitors"),
        F.min("competitor_price").alias("min_quote"),
        F.max("competitor_price").alias("max_quote"),
        F.bool_or("suspect_price").alias("has_suspect_quote"))
    totals = sales.groupBy("product_id").agg(
        F.sum("revenue").cast(TOTAL).alias("_revenue"),
        F.sum("quantity").cast("long").alias("_units"))
    joined = (products.select("product_id", "product_name", "category", "brand",
                              F.col("current_price").alias("our_price"))
              .join(stats, "product_id", "inner")
              .join(totals, "product_id", "left"))
    avg_quote = half_up_div(F.col("_quote_sum"), F.col("competitors"), 2, PRICE)
    with_avg = joined.withColumn("avg_quote", avg_quote)
    return with_avg.select(
        "product_id", "product_name", "category", "brand", "our_price", "avg_quote",
        "min_quote", "max_quote", "competitors",
        pct_gap(F.col("our_price"), F.col("avg_quote")).alias("pct_vs_avg"),
        pct_gap(F.col("our_price"), F.col("min_quote")).alias("pct_vs_min"),
        price_class(F.col("our_price"), F.col("min_quote"), F.col("avg_quote"),
                    F.col("max_quote")).alias("price_class"),
        "has_suspect_quote",
        F.coalesce(F.col("_revenue"), zero_total()).alias("revenue"),
        F.coalesce(F.col("_units"), zero_long()).alias("units"))
