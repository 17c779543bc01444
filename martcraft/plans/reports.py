"""Report queries over the marts: the datasets behind the dashboards.

Each report is a small aggregate over one mart.  Filters are plain
predicates applied to the mart before the report, so any report accepts a
filtered input; the VIP share is the exception by design and is computed
before filtering (see :func:`customer_vip_share`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martcraft.functions.calendar import day_start, weekday_name
from martcraft.functions.classify import SEGMENT_ORDER, position_in
from martcraft.functions.money import TOTAL, fraction, half_up_div, money_sum
from martcraft.functions.text import CHANNEL_LABELS, relabel
from martcraft.operators.topk import top_k


def _n() -> Column:
    return F.count(F.lit(1)).cast("long")


def _totals(df: DataFrame, keys: list[str], units: bool = True) -> DataFrame:
    aggs = [_n().alias("sales_count")]
    if units:
        aggs.append(F.sum("quantity").cast("long").alias("units"))
    aggs.append(money_sum("revenue").alias("revenue"))
    out = df.groupBy(*keys).agg(*aggs)
    return out.withColumn("avg_ticket", half_up_div(F.col("revenue"), F.col("sales_count")))


# --- filters ------------------------------------------------------------------------------

def date_between(col: str, start: dt.date | str | None, end: dt.date | str | None) -> Column:
    """Inclusive date range on ``col``; an open end is not checked."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return cond


def filter_predicate(filters: Mapping[str, object]) -> Column:
    """AND of dashboard filters: a (start, end) tuple is a date range, a list or set
    a value set, anything else one exact value.  NULL never passes a value filter."""
    cond = F.lit(True)
    for col, value in filters.items():
        if isinstance(value, tuple):
            cond = cond & date_between(col, value[0], value[1])
        elif isinstance(value, (list, set, frozenset)):
            cond = cond & F.coalesce(F.col(col).isin(*sorted(value)), F.lit(False))
        else:
            cond = cond & F.coalesce(F.col(col) == F.lit(value), F.lit(False))
    return cond


def apply_filters(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Rows passing every filter (see :func:`filter_predicate`)."""
    return df.filter(filter_predicate(filters)) if filters else df


def facet_counts(df: DataFrame, field: str, filters: Mapping[str, object], weight: str | None = None) -> DataFrame:
    """Each non-NULL value of ``field`` with the number of rows passing the other filters.

    Values with no passing row are listed with 0.  If rows were folded before,
    ``weight`` is the column with their numbers.
    """
    each = F.lit(1) if weight is None else F.col(weight)
    others = {k: v for k, v in filters.items() if k != field}
    passing = filter_predicate(others)
    return (df.filter(F.col(field).isNotNull())
            .groupBy(field).agg(F.sum(F.when(passing, each).otherwise(0)).cast("long").alias("rows")))


def all_facet_counts(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """:func:`facet_counts` of every filter field in one pass, as ``field, value, rows``."""
    facets = F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(field).alias("value"),
                 filter_predicate({k: v for k, v in filters.items() if k != field}).alias("passes"))
        for field in filters])
    return (df.select(F.inline(facets)).filter(F.col("value").isNotNull())
            .groupBy("field", "value").agg(F.count_if("passes").cast("long").alias("rows")))


# --- commercial reports over sales_detail -------------------------------------------------

def sales_kpis(detail: DataFrame) -> DataFrame:
    """Revenue, dated sales, units and revenue per row, in one row."""
    revenue = money_sum("revenue", zero_when_empty=False)
    return detail.agg(
        revenue.alias("revenue"),
        F.count("sale_date").cast("long").alias("sales"),
        F.sum("quantity").cast("long").alias("units"),
        half_up_div(revenue, _n()).alias("avg_ticket"))


def revenue_by_day_channel(detail: DataFrame, labels: dict[str, str] = CHANNEL_LABELS) -> DataFrame:
    """Daily revenue per channel display label (day as a UTC midnight timestamp)."""
    return (detail.groupBy(day_start(F.col("sale_date")).alias("day"),
                           relabel(F.col("channel"), labels).alias("channel_label"))
            .agg(money_sum("revenue").alias("revenue")))


def revenue_by_channel(detail: DataFrame, labels: dict[str, str] = CHANNEL_LABELS) -> DataFrame:
    """Revenue per channel display label."""
    return (detail.groupBy(relabel(F.col("channel"), labels).alias("channel_label"))
            .agg(money_sum("revenue").alias("revenue")))


def avg_revenue_by_weekday(detail: DataFrame) -> DataFrame:
    """Mean daily revenue per weekday over the dates that had sales, Sunday first."""
    daily = detail.groupBy("sale_date").agg(F.sum("revenue").alias("_day_revenue"))
    num = F.dayofweek("sale_date")
    per_day = daily.select(num.alias("weekday_num"), "_day_revenue")
    out = per_day.groupBy("weekday_num").agg(
        _n().alias("days"), F.sum("_day_revenue").alias("_sum"))
    return out.select(weekday_name(F.col("weekday_num")).alias("weekday"), "weekday_num", "days",
                      half_up_div(F.col("_sum"), F.col("days")).alias("avg_daily_revenue")) \
        .orderBy("weekday_num")


def revenue_by_hour(detail: DataFrame) -> DataFrame:
    """Revenue per UTC hour of day across all dates, hour ascending."""
    return detail.groupBy("hour").agg(money_sum("revenue").alias("revenue")).orderBy("hour")


def revenue_by_category(sold: DataFrame) -> DataFrame:
    """Revenue per category over the sold products, the unregistered placeholder included."""
    return sold.groupBy("category").agg(money_sum("revenue").alias("revenue"))


def top_products(sold: DataFrame, k: int = 10) -> DataFrame:
    """The k sold products with the highest revenue (ties by id), numbered from 1."""
    rows = sold.select("product_id", "product_name", "category", "revenue", "units", "sales_count")
    return top_k(rows, [F.col("revenue").desc(), F.col("product_id").asc()], k)


def sales_by_region_category(detail: DataFrame) -> DataFrame:
    """Totals and ticket per customer region and product category."""
    return _totals(detail, ["region", "category"])


def sales_by_brand(sold: DataFrame) -> DataFrame:
    """Totals and ticket per brand over the sold products, the placeholder included."""
    brands = sold.groupBy("brand").agg(F.sum("sales_count").alias("sales_count"), F.sum("units").alias("units"),
                                       money_sum("revenue").alias("revenue"))
    return brands.withColumn("avg_ticket", half_up_div(F.col("revenue"), F.col("sales_count")))


def ticket_by_channel(detail: DataFrame) -> DataFrame:
    """Sales, revenue and average ticket per channel code."""
    return _totals(detail, ["channel"], units=False)


def sales_breakdown(detail: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Sales, units, revenue and ticket grouped by any ``sales_detail`` dimensions."""
    return _totals(detail, list(by))


def vip_channel_mix(detail: DataFrame, vip: str = "VIP") -> DataFrame:
    """Sales, revenue and share of VIP revenue per channel, over VIP customers' sales."""
    vip_sales = detail.filter(F.col("segment") == vip)
    total = vip_sales.agg(F.sum("revenue").alias("t")).scalar()
    per = vip_sales.groupBy("channel").agg(_n().alias("sales_count"),
                                           money_sum("revenue").alias("revenue"))
    return per.withColumn("revenue_share",
                          half_up_div(F.col("revenue"), total, 4, DecimalType(10, 4)))


def executive_kpis(detail: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Revenue, sales, ticket and online sales over the rows passing the board filters."""
    rows = apply_filters(detail, filters)
    revenue = money_sum("revenue", zero_when_empty=False)
    return rows.agg(revenue.alias("revenue"), _n().alias("sales"),
                    half_up_div(revenue, _n()).alias("avg_ticket"),
                    F.count_if(F.col("channel") == "online").cast("long").alias("online_sales"))


# --- customer reports over customer_segments ----------------------------------------------

def customer_vip_share(segments: DataFrame, vip: str = "VIP") -> DataFrame:
    """Segments plus ``is_vip``, ``vip_revenue`` and the table-wide VIP revenue share.

    The share is one scalar over the whole input, so filtering the result
    afterwards keeps it.
    """
    is_vip = F.when(F.col("segment") == vip, 1).otherwise(0)
    vip_revenue = F.when(F.col("segment") == vip, F.col("revenue")).otherwise(
        F.lit(0).cast(TOTAL)).cast(TOTAL)
    totals = segments.agg(fraction(F.sum(F.when(F.col("segment") == vip, F.col("revenue"))
                                         .otherwise(F.lit(0).cast(TOTAL))),
                                   F.sum("revenue")).alias("share"))
    return segments.select("*", is_vip.alias("is_vip"), vip_revenue.alias("vip_revenue"),
                           totals.scalar().alias("vip_share"))


def customer_kpis(vip_share: DataFrame) -> DataFrame:
    """Customers, VIP customers, mean of the customer tickets and the VIP share."""
    return vip_share.agg(
        F.count_distinct("customer_id").cast("long").alias("customers"),
        F.coalesce(F.sum("is_vip"), F.lit(0)).cast("long").alias("vip_customers"),
        half_up_div(F.sum("avg_ticket"), F.count("avg_ticket")).alias("avg_ticket"),
        F.max("vip_share").alias("vip_share"))


def segment_summary(segments: DataFrame, order: tuple[str, ...] = SEGMENT_ORDER) -> DataFrame:
    """Customers and revenue per segment with its display position."""
    out = segments.groupBy("segment").agg(_n().alias("customers"),
                                          money_sum("revenue").alias("revenue"))
    return out.select("segment", position_in(F.col("segment"), order).alias("position"),
                      "customers", "revenue").orderBy("position")


def revenue_by_region(segments: DataFrame) -> DataFrame:
    """Customer revenue per region, largest first."""
    return (segments.groupBy("region").agg(money_sum("revenue").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("region").asc()))


def top_customers(segments: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the highest revenue (ties by id) with their revenue rank.

    Ranks count all customers.  To rank a selection, as the VIPs of a region,
    filter the published ``customer_segments``: it has ``revenue_rank``, and the
    k best of the selection keep theirs.  A frame without that column must
    hold all customers; positions 1..k are then their ranks.  Both ways need
    only a per-task top-k, not a sort of every customer.
    """
    cols = ("customer_id", "customer_name", "segment", "region", "purchases", "revenue",
            "avg_ticket")
    if "revenue_rank" in segments.columns:
        return segments.select("revenue_rank", *cols).orderBy("revenue_rank").limit(k)
    best = top_k(segments.select(*cols), [F.col("revenue").desc(), F.col("customer_id").asc()],
                 k, "revenue_rank")
    return best.orderBy("revenue_rank")


def vip_summary(segments: DataFrame, vip: str = "VIP") -> DataFrame:
    """VIP customers, their revenue, purchases and revenue per purchase."""
    vips = segments.filter(F.col("segment") == vip)
    revenue = money_sum("revenue")
    purchases = F.coalesce(F.sum("purchases"), F.lit(0)).cast("long")
    return vips.agg(_n().alias("vip_customers"), revenue.alias("vip_revenue"),
                    purchases.alias("vip_purchases"),
                    half_up_div(revenue, purchases).alias("vip_avg_ticket"))


# --- pricing reports over price_position --------------------------------------------------

def pricing_kpis(position: DataFrame) -> DataFrame:
    """Monitored products, confirmed most-expensive ones, revenue and suspect products."""
    confirmed = (F.col("price_class") == "ABOVE_ALL") & ~F.col("has_suspect_quote")
    return position.agg(
        F.count_distinct("product_id").cast("long").alias("products"),
        F.count_if(confirmed).cast("long").alias("confirmed_above_all"),
        money_sum("revenue", zero_when_empty=False).alias("revenue"),
        F.count_if(F.col("has_suspect_quote")).cast("long").alias("suspect_products"))


def price_class_summary(position: DataFrame) -> DataFrame:
    """Products and revenue per price class, most products first."""
    return (position.groupBy("price_class")
            .agg(_n().alias("products"), money_sum("revenue").alias("revenue"))
            .orderBy(F.col("products").desc(), F.col("price_class").asc()))


def price_gap_by_category(position: DataFrame) -> DataFrame:
    """Unweighted mean of the gap to the average quote per category, largest first."""
    out = position.groupBy("category").agg(
        _n().alias("products"),
        half_up_div(F.sum("pct_vs_avg"), F.count("pct_vs_avg")).alias("avg_pct_vs_avg"))
    return out.orderBy(F.col("avg_pct_vs_avg").desc_nulls_last(), F.col("category").asc())


def overpriced_products(position: DataFrame, k: int = 20) -> DataFrame:
    """The k best-selling products priced above every quote, suspect quotes included."""
    above = position.filter(F.col("price_class") == "ABOVE_ALL").select(
        "product_id", "product_name", "category", "brand", "our_price", "avg_quote", "max_quote",
        "pct_vs_avg", "revenue", "units")
    return top_k(above, [F.col("revenue").desc(), F.col("product_id").asc()], k)


def flag_pricing_rows(position: DataFrame) -> DataFrame:
    """Price position plus 0/1 markers for confirmed most-expensive and suspect rows."""
    confirmed = (F.col("price_class") == "ABOVE_ALL") & ~F.col("has_suspect_quote")
    return position.select("*", F.when(confirmed, 1).otherwise(0).alias("confirmed_above_all"),
                           F.when(F.col("has_suspect_quote"), 1).otherwise(0).alias("is_suspect"))


# --- catalogue reports --------------------------------------------------------------------

def catalogue_kpis(product_sales: DataFrame) -> DataFrame:
    """Registered products, distinct categories, their revenue and units."""
    return product_sales.agg(
        _n().alias("products"),
        F.count_distinct("category").cast("long").alias("categories"),
        money_sum("revenue").alias("revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"))


def best_sellers(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The k products selling the most units (ties by id), numbered from 1."""
    rows = ranking.select("product_id", "product_name", "category", "units", "sales_count",
                          "revenue")
    return top_k(rows, [F.col("units").desc(), F.col("product_id").asc()], k)


def peak_hour(hourly: DataFrame) -> DataFrame:
    """Per channel, the hour of day with the most revenue over all dates (ties: earlier hour)."""
    per_hour = hourly.groupBy("channel", "hour").agg(money_sum("revenue").alias("revenue"))
    best = per_hour.groupBy("channel").agg(
        F.max(F.struct(F.col("revenue"), (-F.col("hour")).alias("neg_hour"))).alias("_best"))
    return best.select("channel", (-F.col("_best.neg_hour")).cast("int").alias("hour"),
                       F.col("_best.revenue").alias("revenue"))


def suspect_revenue_by_day(daily: DataFrame) -> DataFrame:
    """Outlier revenue and all revenue per date, channels together."""
    return daily.groupBy("sale_date").agg(money_sum("suspect_revenue").alias("suspect_revenue"),
                                          money_sum("revenue").alias("revenue"))
