"""What the deliveries themselves tell: corrected sales, daily loads, and prices that competitors undercut."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.functions.calendar import calendar_columns
from martcraft.functions.money import TOTAL, half_up_div, line_revenue, to_money

# What a correction can change, in the order in which it is reported.
SALE_VALUES = ("sold_at", "customer_id", "product_id", "channel", "quantity", "unit_price")


def _record(*names: str) -> Column:
    """The columns as one value that sorts by them, NULLs last."""
    return F.struct(*[part for n in names for part in (F.isnull(n).alias(f"no_{n}"), F.col(n).alias(n))])


def sale_corrections(raw: DataFrame) -> DataFrame:
    """Sales whose last delivered record differs from the first, what changed, and the revenue of both.

    ``reported_revenue`` is that of the record which the cleaned table keeps,
    so a difference to ``last_revenue`` shows a correction that reports do not
    follow.  First, last and kept record are map-side minima and maxima, so a
    sale delivered very often costs each task one row.
    """
    delivered = _record("loaded_at", *SALE_VALUES)
    sales = raw.groupBy("sale_id").agg(F.min(delivered).alias("first"), F.max(delivered).alias("last"),
                                       F.min(_record(*SALE_VALUES, "loaded_at")).alias("reported"))
    changed = F.concat_ws(",", *[F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")), F.lit(c)) for c in SALE_VALUES])
    return sales.select(
        "sale_id", F.col("last.loaded_at").alias("corrected_at"), changed.alias("changed"),
        *[line_revenue(F.col(f"{r}.quantity"), to_money(F.col(f"{r}.unit_price"))).alias(f"{r}_revenue")
          for r in ("first", "last", "reported")]).filter("changed != ''")


def delivery_monitor(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row for every date from the first load to the last, with what was loaded and what is odd about it.

    All three tables are as delivered.  Product and customer ids are counted
    per date before they are looked up, so a hot id is as many rows as there
    are dates, and repeated catalogue or register rows multiply nothing.
    """
    loaded, sold = (calendar_columns(F.col(c))["sale_date"] for c in ("loaded_at", "sold_at"))
    dated = sales.withColumn("load_date", loaded)
    incomplete = F.greatest(*[F.isnull(c) for c in sales.columns])
    per_day = dated.groupBy("load_date").agg(
        F.count("*").alias("records"), F.count_if(F.date_diff("load_date", sold) > 1).alias("late_records"),
        F.count_if(incomplete).alias("incomplete_records"))
    new = (dated.groupBy("sale_id").agg(F.min("load_date").alias("load_date"))
           .groupBy("load_date").agg(F.count("*").alias("new_sales")))

    def unknown(key: str, known: DataFrame, name: str) -> DataFrame:
        counted = dated.filter(F.col(key).isNotNull()).groupBy("load_date", key).agg(F.count("*").alias("n"))
        return counted.join(known.select(key), key, "left_anti").groupBy("load_date").agg(F.sum("n").alias(name))

    days = per_day.agg(F.sequence(F.min("load_date"), F.max("load_date")).alias("days")).select(
        F.explode("days").alias("load_date"))
    for counts in (per_day, new, unknown("product_id", products, "unknown_products"),
                   unknown("customer_id", customers, "unknown_customers")):
        days = days.join(counts, "load_date", "left")
    names = ("records", "new_sales", "late_records", "incomplete_records", "unknown_products", "unknown_customers")
    return days.select("load_date", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])


def price_match_plan(products: DataFrame, quotes: DataFrame, sales: DataFrame) -> DataFrame:
    """Products dearer than the cheapest plausible quote: the cut to match it, its cost, and the units that make up for it.

    Suspect quotes are left out, as they must be confirmed before anyone
    reacts.  ``break_even_units`` bring at least today's revenue at the lower
    price.  Sales are summed per product before they are joined.
    """
    cheapest = quotes.filter(~F.col("suspect_price")).groupBy("product_id").agg(
        F.min("competitor_price").alias("target_price"))
    units = sales.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    ours, target, sold = F.col("current_price"), F.col("target_price"), F.col("units").cast("decimal(20,0)")
    revenue, over = sold * ours, (sold * ours) % target
    return (products.join(cheapest, "product_id").filter(ours > target).join(units, "product_id", "left")
            .fillna(0, ["units"]).select(
                "product_id", "category", ours.alias("our_price"), "target_price",
                half_up_div((ours - target) * 100, ours).alias("cut_pct"), "units",
                (sold * (ours - target)).cast(TOTAL).alias("given_up"),
                (((revenue - over) / target).cast("long") + (over > 0).cast("long")).alias("break_even_units")))
