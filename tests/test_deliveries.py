"""Corrected sales, daily loads and price matching, against SQL and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from martcraft import jobs
from martcraft.plans import deliveries, deliveries_sql

SALES = ("sale_id string, sold_at timestamp, customer_id string, product_id string, channel string, quantity long, "
         "unit_price double, loaded_at timestamp")


def day(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 7, n, hour)


@pytest.mark.parametrize("name,folder", [("sale_corrections", "sf0.01"), ("delivery_monitor", "sf0.01"),
                                         ("price_match_plan", "sf0.01"), ("sale_corrections", "odd"), ("delivery_monitor", "odd")])
def test_delivery_analysis_matches_sql(spark, against_sql, name, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    against_sql(getattr(jobs, name)(spark, source), getattr(deliveries_sql, f"{name.upper()}_SQL"), source)


def test_corrections_compare_the_first_record_with_the_last(spark):
    raw = spark.createDataFrame([
        ("a", day(1), "c", "p", "store", 1, 10.005, day(1)), ("a", day(1), "c", "p", "online", 3, 10.0, day(4)),
        ("b", day(1), "c", "p", "store", 1, 10.0, day(1)), ("b", day(1), "c", "p", "store", 2, 10.0, day(2)),
        ("b", day(1), "c", "p", "store", 1, 10.0, day(3)),  # taken back
        ("d", day(1), None, "p", "store", 1, 10.0, day(1)), ("d", day(1), None, "p", "store", None, 10.0, day(2))], SALES)
    got = {r["sale_id"]: tuple(r)[1:] for r in deliveries.sale_corrections(raw).collect()}
    assert got == {"a": (day(4), "channel,quantity,unit_price", Decimal("10.01"), Decimal("30.00"), Decimal("30.00")),
                   "d": (day(2), "quantity", Decimal("10.00"), None, Decimal("10.00"))}


def test_monitor_has_a_row_for_a_day_without_a_load(spark):
    sales = spark.createDataFrame([
        ("a", day(1), "c", "p", "store", 1, 1.0, day(1)), ("a", day(1), "c", "P", "store", 1, 1.0, day(3)),
        ("b", None, "x", None, "store", 1, 1.0, day(3)), ("e", day(1), "c", "p", "store", 1, 1.0, day(3))], SALES)
    known = spark.createDataFrame([("p", "c"), ("p", "c")], "product_id string, customer_id string")
    got = [tuple(r)[1:] for r in deliveries.delivery_monitor(sales, known, known).orderBy("load_date").collect()]
    assert got == [(1, 1, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0), (3, 2, 2, 1, 1, 1)]
    assert deliveries.delivery_monitor(sales.limit(0), known, known).count() == 0


def test_price_match_plan_by_hand(spark):
    products = spark.createDataFrame([("p", "x", Decimal("10.00")), ("q", None, Decimal("3.00")), ("r", "x", Decimal("1.00"))],
                                     "product_id string, category string, current_price decimal(10,2)")
    quotes = spark.createDataFrame([("p", Decimal("1.00"), True), ("p", Decimal("7.00"), False), ("p", Decimal("8.00"), False),
                                    ("q", Decimal("2.00"), False), ("r", Decimal("1.00"), False)],
                                   "product_id string, competitor_price decimal(10,2), suspect_price boolean")
    sales = spark.createDataFrame([("p", 4), ("p", 1)], "product_id string, quantity long")
    got = {r["product_id"]: tuple(r)[1:] for r in deliveries.price_match_plan(products, quotes, sales).collect()}
    assert got == {"p": ("x", Decimal("10.00"), Decimal("7.00"), Decimal("30.00"), 5, Decimal("15.00"), 8),
                   "q": (None, Decimal("3.00"), Decimal("2.00"), Decimal("33.33"), 0, Decimal("0.00"), 0)}
