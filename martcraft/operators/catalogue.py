"""Checks and lookups of fact rows against the product catalogue."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.functions.classify import UNREGISTERED, UNREGISTERED_PRODUCT
from martcraft.operators.joins import skew_safe_left_join

# Product attributes a sale is described with, and the placeholder used when missing.
PRODUCT_PLACEHOLDERS = (("product_name", UNREGISTERED_PRODUCT), ("category", UNREGISTERED_PRODUCT),
                        ("brand", UNREGISTERED), ("price_band", UNREGISTERED))


def flag_catalogue(sales: DataFrame, products: DataFrame, salt_by: str = "sale_id",
                   hot: DataFrame | None = None) -> DataFrame:
    """Add ``product_registered``, ``sold_before_listing`` and ``sold_after_listing``.

    Registered means the product id matches a catalogue product whose listing
    time is set; a sale is early when registered and strictly before that
    time; ``sold_after_listing`` is its negation (true for unregistered sales).
    ``hot`` lists the products whose sales must be split (see ``hot_keys``).
    """
    listing = products.select("product_id", F.col("listed_at").alias("_listed_at"))
    joined = skew_safe_left_join(sales, listing, "product_id", salt_by, hot=hot)
    registered = F.col("_listed_at").isNotNull()
    before = F.coalesce(registered & (F.col("sold_at") < F.col("_listed_at")), F.lit(False))
    return (joined.withColumn("product_registered", registered)
            .withColumn("sold_before_listing", before)
            .withColumn("sold_after_listing", ~before)
            .drop("_listed_at"))


def flag_low_quotes(quotes: DataFrame, products: DataFrame, ratio: Decimal) -> DataFrame:
    """Add ``suspect_price``: the quote is strictly under ``ratio`` x our price.

    Compared on exact decimals; quotes of products missing from the catalogue
    are not suspect.
    """
    ours = products.select("product_id", F.col("current_price").alias("_our_price"))
    joined = quotes.join(ours, "product_id", "left")
    suspect = F.coalesce(F.col("competitor_price") < F.col("_our_price") * F.lit(ratio),
                         F.lit(False))
    return joined.withColumn("suspect_price", suspect).drop("_our_price")


def fill_unregistered(df: DataFrame) -> DataFrame:
    """Replace NULL product attributes with the unregistered-product placeholders."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(label))
                           for c, label in PRODUCT_PLACEHOLDERS})


def with_product_attributes(facts: DataFrame, products: DataFrame, salt_by: str,
                            hot: DataFrame | None = None) -> DataFrame:
    """Attach name, category, brand and price band to fact rows, with placeholders for
    unknown products or missing values (a many-to-one join: no row is added or lost)."""
    attrs = products.select("product_id", *[c for c, _ in PRODUCT_PLACEHOLDERS])
    return fill_unregistered(skew_safe_left_join(facts, attrs, "product_id", salt_by, hot=hot))
