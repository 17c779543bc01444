"""Declared schemas of the raw retail sources."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_SALES = _schema(
    ("sale_id", StringType()),
    ("sold_at", TimestampType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("channel", StringType()),
    ("quantity", LongType()),
    ("unit_price", DoubleType()),
    ("loaded_at", TimestampType()),
)

SHOP_PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("current_price", DoubleType()),
    ("listed_at", TimestampType()),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("registered_at", TimestampType()),
)

COMPETITOR_QUOTES = _schema(
    ("product_id", StringType()),
    ("competitor", StringType()),
    ("competitor_price", DoubleType()),
    ("collected_at", StringType()),
)

BR_STATES = _schema(
    ("state", StringType()),
    ("state_name", StringType()),
    ("region", StringType()),
)

# Raw source name -> declared schema.
SOURCE_SCHEMAS = {
    "shop_sales": SHOP_SALES,
    "shop_products": SHOP_PRODUCTS,
    "shop_customers": SHOP_CUSTOMERS,
    "competitor_quotes": COMPETITOR_QUOTES,
    "br_states": BR_STATES,
}

# The four sources the ingestion job copies to the raw layer.
RAW_SOURCES = ("shop_sales", "shop_products", "shop_customers", "competitor_quotes")
