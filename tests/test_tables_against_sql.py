"""Cleaned tables and marts against SQL stating their expected results on the sf0.01 tables."""

from __future__ import annotations

import pytest

from martcraft.graph import TableGraph
from martcraft.plans import cleaning_sql, marts_sql

CASES = {
    "clean_products": cleaning_sql.CLEAN_PRODUCTS_SQL,
    "clean_customers": cleaning_sql.CLEAN_CUSTOMERS_SQL,
    "clean_competitor_prices": cleaning_sql.CLEAN_COMPETITOR_PRICES_SQL,
    "clean_sales": cleaning_sql.CLEAN_SALES_SQL,
    "customer_segments": marts_sql.CUSTOMER_SEGMENTS_SQL,
    "sales_detail": marts_sql.SALES_DETAIL_SQL,
    "daily_sales": marts_sql.DAILY_SALES_SQL,
    "product_sales": marts_sql.PRODUCT_SALES_SQL,
    "customer_sales": marts_sql.CUSTOMER_SALES_SQL,
    "product_ranking": marts_sql.PRODUCT_RANKING_SQL,
    "hourly_sales": marts_sql.HOURLY_SALES_SQL,
    "price_position": marts_sql.PRICE_POSITION_SQL,
}


@pytest.fixture(scope="module")
def graph(spark, sf001):
    return TableGraph(spark, sf001)


@pytest.mark.parametrize("name", list(CASES))
def test_table_matches_sql(graph, sf001, against_sql, name):
    against_sql(graph.table(name), CASES[name], sf001)
