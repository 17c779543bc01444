"""The table graph: raw sources -> cleaned tables -> marts, built lazily.

A :class:`TableGraph` reads the raw sources of one folder (or takes already
loaded frames) and exposes every cleaned table and mart as a lazily built
DataFrame, each built at most once per graph.  Nothing runs until a
result is collected or written, except the distributed ranks, which
checkpoint their sorted input.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martcraft.operators.joins import ROWS_PER_SPLIT, oversized_keys
from martcraft.plans import cleaning, marts
from martcraft.session import checkpoint_dir, use_utc
from martcraft.sources.readers import load_source


class TableGraph:
    """Cleaned tables and marts over one set of raw sources."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 raw: dict[str, DataFrame] | None = None, enforce_rules: bool = True,
                 materialize: Collection[str] = (), rows_per_split: int = ROWS_PER_SPLIT):
        """``materialize`` names cleaned tables (or segmented_customers) to checkpoint
        once, in the session's checkpoint folder.  A table that several marts
        need is then not recomputed for each, and a saved dimension lets Spark
        split the hot keys of the facts joined to it.  Products and customers
        with more than ``rows_per_split`` sales are always split."""
        use_utc(spark)
        self.spark = spark
        self.source_dir = source_dir
        self._raw = dict(raw or {})
        self.enforce_rules = enforce_rules
        self.materialize = materialize
        self.rows_per_split = rows_per_split

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.materialize:
            return df
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    def raw(self, name: str) -> DataFrame:
        """A raw source, read with its declared schema on first use."""
        if name not in self._raw:
            if self.source_dir is None:
                raise KeyError(f"no raw frame or source folder for {name}")
            self._raw[name] = load_source(self.spark, self.source_dir, name)
        return self._raw[name]

    @cached_property
    def hot_products(self) -> DataFrame | None:
        """Products with too many sales for one task."""
        return oversized_keys(self.raw("shop_sales"), "product_id", self.rows_per_split)

    @cached_property
    def hot_customers(self) -> DataFrame | None:
        return oversized_keys(self.raw("shop_sales"), "customer_id", self.rows_per_split)

    # cleaned tables
    @cached_property
    def clean_products(self) -> DataFrame:
        return self._keep("clean_products", cleaning.clean_products(self.raw("shop_products"), self.enforce_rules))

    @cached_property
    def clean_customers(self) -> DataFrame:
        return self._keep("clean_customers", cleaning.clean_customers(
            self.raw("shop_customers"), self.raw("br_states"), self.enforce_rules))

    @cached_property
    def clean_competitor_prices(self) -> DataFrame:
        return self._keep("clean_competitor_prices", cleaning.clean_competitor_prices(
            self.raw("competitor_quotes"), self.clean_products, self.enforce_rules))

    @cached_property
    def clean_sales(self) -> DataFrame:
        return self._keep("clean_sales", cleaning.clean_sales(
            self.raw("shop_sales"), self.clean_products, self.enforce_rules, hot_products=self.hot_products))

    @cached_property
    def priced_sales(self) -> DataFrame:
        """The cleaned sales for tables and reports that need no catalogue flags."""
        if "clean_sales" in self.materialize:
            return self.clean_sales
        return cleaning.priced_sales(self.raw("shop_sales"), self.enforce_rules)

    # marts
    @cached_property
    def segmented_customers(self) -> DataFrame:
        return self._keep("segmented_customers", marts.segment_customers(self.clean_customers, self.priced_sales))

    @cached_property
    def customer_segments(self) -> DataFrame:
        return marts.customer_segments(self.clean_customers, self.priced_sales)

    @cached_property
    def sales_with_products(self) -> DataFrame:
        return marts.sales_with_products(self.clean_sales, self.clean_products, self.hot_products)

    @cached_property
    def sales_detail(self) -> DataFrame:
        return marts.sales_detail(self.clean_sales, self.clean_products, self.segmented_customers,
                                  self.hot_products, self.hot_customers)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return marts.daily_sales(self.priced_sales)

    @cached_property
    def product_sales(self) -> DataFrame:
        return marts.product_sales(self.clean_products, self.priced_sales)

    @cached_property
    def customer_sales(self) -> DataFrame:
        return marts.customer_sales(self.clean_customers, self.priced_sales)

    @cached_property
    def sold_products(self) -> DataFrame:
        return marts.sold_products(self.priced_sales, self.clean_products)

    @cached_property
    def product_ranking(self) -> DataFrame:
        return marts.product_ranking(self.priced_sales, self.clean_products)

    @cached_property
    def hourly_sales(self) -> DataFrame:
        return marts.hourly_sales(self.priced_sales)

    @cached_property
    def price_position(self) -> DataFrame:
        return marts.price_position(self.clean_products, self.clean_competitor_prices,
                                    self.priced_sales)

    def table(self, name: str) -> DataFrame:
        """A cleaned table or mart by name."""
        return getattr(self, name)


# Cleaned tables and marts in the order a full refresh rebuilds them.
CLEANED_TABLES = ("clean_products", "clean_customers", "clean_sales", "clean_competitor_prices")
MART_TABLES = ("customer_segments", "daily_sales", "product_sales", "customer_sales",
               "product_ranking", "hourly_sales", "price_position", "sales_detail")
