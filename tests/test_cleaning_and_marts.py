"""Cleaning and mart rules on small tables built here (ids and names are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martcraft.graph import TableGraph
from martcraft.plans import reports
from martcraft.sources.lookup import state_lookup
from martcraft.sources.schemas import (COMPETITOR_QUOTES, SHOP_CUSTOMERS, SHOP_PRODUCTS,
                                       SHOP_SALES)

T0 = dt.datetime(2025, 11, 10, 12, 0, 0)
LOAD = dt.datetime(2025, 11, 11, 3, 0, 0)


def make_graph(spark, sales, products, customers, quotes=()):
    raw = {
        "shop_sales": spark.createDataFrame(list(sales), SHOP_SALES),
        "shop_products": spark.createDataFrame(list(products), SHOP_PRODUCTS),
        "shop_customers": spark.createDataFrame(list(customers), SHOP_CUSTOMERS),
        "competitor_quotes": spark.createDataFrame(list(quotes), COMPETITOR_QUOTES),
        "br_states": state_lookup(spark),
    }
    return TableGraph(spark, raw=raw)


@pytest.fixture(scope="module")
def small(spark):
    products = [
        ("prd_1", " Fone  ", "Áudio", "Marca", 5.15, dt.datetime(2025, 1, 1)),
        ("prd_1", "Zeta", "Áudio", "Marca", 9.99, dt.datetime(2025, 1, 1)),   # repeat, loses
        ("prd_2", "Mesa\t", None, None, 1000.01, T0),                          # listed at T0
        ("prd_3", "Sem data", "Casa", "X", 500.0, None),                       # no listing time
        ("prd_4", "Sem venda", "Casa", "X", 120.0, dt.datetime(2024, 1, 1)),   # never sold
    ]
    customers = [
        ("cus_1", "Dra. ANA DA SILVA", "sp", "Brasil", dt.datetime(2020, 1, 1)),
        ("cus_2", "sr. joão", "RJ", "Brazil", None),
        ("cus_3", "Sem Compra", "ba", "BR", None),
    ]
    sales = [
        ("s1", T0, "cus_1", "prd_1", "online", 2, 5.005, LOAD),
        ("s1", T0, "cus_1", "prd_1", "online", 2, 5.005, LOAD),               # exact copy
        ("s2", T0, "cus_1", "prd_2", "store", 1, 1000.01, LOAD),              # sold at listing
        ("s3", T0 - dt.timedelta(seconds=1), "cus_2", "prd_2", "online", 1, 990.0, LOAD),
        ("s4", T0, "cus_2", "prd_3", "online", 3, 10.0, LOAD),                # no listing time
        ("s5", T0, "cus_9", "prd_9", "store", 1, 20.0, LOAD),                 # unknown both
        ("s6", T0, " cus_1", "prd_1", "online", 1, 5.15, LOAD),               # padded id
        ("s6", T0, " cus_1", "prd_1", "online", 4, 5.15, LOAD + dt.timedelta(days=3)),
    ]
    quotes = [
        ("prd_1", "Loja A", 3.09, "2025-11-01 10:00:00"),   # exactly 60% of 5.15: not suspect
        ("prd_1", "Loja A", 3.50, "2025-10-01"),            # older, loses
        ("prd_1", "loja a", 3.08, "2025-11-02T08:00:00Z"),  # another competitor text: suspect
        ("prd_1", None, 6.00, "01/11/2025 10:00"),          # unparsable time
        ("prd_4", "Loja A", 100.0, ""),
        ("prd_9", "Loja A", 1.0, None),                     # product not in the catalogue
    ]
    return make_graph(spark, sales, products, customers, quotes)


def by_key(df, key="sale_id"):
    return {r[key]: r for r in df.collect()}


def test_clean_products(small):
    rows = by_key(small.clean_products, "product_id")
    assert rows["prd_1"]["product_name"] == "Fone" and rows["prd_1"]["current_price"] == Decimal("5.15")
    assert rows["prd_2"]["product_name"] == "Mesa\t" and rows["prd_2"]["price_band"] == "PREMIUM"
    assert rows["prd_3"]["price_band"] == "BASIC" and len(rows) == 4


def test_clean_customers(small):
    rows = by_key(small.clean_customers, "customer_id")
    assert rows["cus_1"]["customer_name"] == "Ana Da Silva"
    assert (rows["cus_1"]["state"], rows["cus_1"]["state_name"], rows["cus_1"]["region"]) == \
        ("SP", "São Paulo", "Sudeste")
    assert rows["cus_2"]["customer_name"] == "Sr. João" and rows["cus_2"]["original_name"] == "sr. joão"


def test_unknown_state_fails(spark):
    p = make_graph(spark, [], [], [("cus_x", "Nome", "XX", "Brasil", None)])
    with pytest.raises(Exception, match="region_not_null"):
        p.clean_customers.collect()


def test_clean_sales_flags(small):
    rows = by_key(small.clean_sales)
    assert len(rows) == 6
    assert rows["s1"]["unit_price"] == Decimal("5.01") and rows["s1"]["revenue"] == Decimal("10.02")
    assert rows["s2"]["product_registered"] and not rows["s2"]["sold_before_listing"]
    assert rows["s3"]["sold_before_listing"] and not rows["s3"]["sold_after_listing"]
    assert not rows["s4"]["product_registered"] and not rows["s4"]["sold_before_listing"]
    assert not rows["s5"]["product_registered"] and rows["s5"]["customer_id"] == "cus_9"
    assert rows["s6"]["quantity"] == 1
    assert (rows["s1"]["weekday"], rows["s1"]["hour"]) == ("Monday", 12)


def test_clean_competitor_prices(small):
    rows = {(r["product_id"], r["competitor"]): r for r in small.clean_competitor_prices.collect()}
    assert len(rows) == 5
    assert rows[("prd_1", "Loja A")]["competitor_price"] == Decimal("3.09")
    assert not rows[("prd_1", "Loja A")]["suspect_price"]
    assert rows[("prd_1", "loja a")]["suspect_price"]
    assert rows[("prd_1", "loja a")]["collected_at"] == dt.datetime(2025, 11, 2, 8, 0, 0)
    assert rows[("prd_1", None)]["collected_at"] is None
    assert not rows[("prd_9", "Loja A")]["suspect_price"]


def test_price_rule_fails_on_rounded_zero(spark):
    p = make_graph(spark, [], [("prd_z", "Z", "C", "B", 0.004, None)], [])
    with pytest.raises(Exception, match="price_positive"):
        p.clean_products.collect()


def test_segments_and_customer_sales_tickets(small):
    seg = by_key(small.customer_segments, "customer_id")
    cs = by_key(small.customer_sales, "customer_id")
    assert seg["cus_3"]["avg_ticket"] == Decimal("0.00") and seg["cus_3"]["first_purchase"] is None
    assert cs["cus_3"]["avg_ticket"] is None and cs["cus_3"]["sales_count"] == 0
    assert sorted(r["revenue_rank"] for r in seg.values()) == [1, 2, 3]
    assert seg["cus_1"]["revenue"] == Decimal("1010.03")   # s6 belongs to ' cus_1'


def test_product_marts_handle_unregistered(small):
    ps = by_key(small.product_sales, "product_id")
    assert "prd_9" not in ps and ps["prd_4"]["sales_count"] == 0 and ps["prd_4"]["avg_price"] is None
    pr = by_key(small.product_ranking, "product_id")
    assert pr["prd_9"]["category"] == "Unregistered product" and pr["prd_9"]["brand"] == "Unregistered"
    assert pr["prd_2"]["category"] == "Unregistered product"      # NULL category gets the placeholder
    assert sorted(r["revenue_rank"] for r in pr.values()) == list(range(1, len(pr) + 1))


def test_price_position_only_quoted_catalogue_products(small):
    pp = by_key(small.price_position, "product_id")
    assert set(pp) == {"prd_1", "prd_4"}
    assert pp["prd_4"]["revenue"] == Decimal("0.00") and pp["prd_4"]["units"] == 0
    assert pp["prd_1"]["competitors"] == 3 and pp["prd_1"]["has_suspect_quote"]


def test_sales_detail_keeps_every_sale(small):
    detail = by_key(small.sales_detail)
    assert len(detail) == 6
    assert detail["s5"]["customer_name"] is None and detail["s5"]["segment"] is None
    assert detail["s5"]["product_name"] == "Unregistered product"
    assert detail["s6"]["region"] is None


def test_top_customers_of_a_selection_keep_their_rank(spark):
    regions = ["Sul", "Norte", "Sul", "Norte", "Sul"]
    segments = spark.createDataFrame(
        [(f"c{i}", f"Customer {i}", "VIP", region, 2, Decimal(500 - 100 * i), Decimal(250 - 50 * i), i + 1)
         for i, region in enumerate(regions)],
        "customer_id string, customer_name string, segment string, region string, purchases long,"
        "revenue decimal(18,2), avg_ticket decimal(18,2), revenue_rank long")
    north = reports.top_customers(segments.filter("region = 'Norte'"), k=2)
    assert [(r["revenue_rank"], r["customer_id"]) for r in north.collect()] == [(2, "c1"), (4, "c3")]
    ranked, plain = (reports.top_customers(df, k=3).collect() for df in (segments, segments.drop("revenue_rank")))
    assert ranked == plain and [r["revenue_rank"] for r in plain] == [1, 2, 3]
