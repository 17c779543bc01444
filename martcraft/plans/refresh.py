"""Batch jobs that write tables: ingestion, mart publishing and the full refresh.

The refresh rebuilds in dependency order and each step reads the tables the
previous steps wrote, so every cleaned table is computed once.  A broken fail
rule raises inside the write of that table, so it and every later table
keep their previous contents; a rerun rebuilds everything from the sources
and gives identical tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from martcraft.graph import TableGraph
from martcraft.operators.joins import oversized_keys
from martcraft.plans import cleaning, marts, quality
from martcraft.plans.contracts import TABLE_CONTRACTS
from martcraft.sources.readers import load_source
from martcraft.sources.schemas import RAW_SOURCES
from martcraft.sources.tables import TableStore, WriteResult

RESULT_SCHEMA = "table_name string, rows long"


def results_frame(spark: SparkSession, results: list[WriteResult]) -> DataFrame:
    """The written tables and their row counts as a small DataFrame."""
    return spark.createDataFrame([(r.table, r.rows) for r in results], RESULT_SCHEMA)


def ingest_sources(spark: SparkSession, source_dir: str, store: TableStore,
                   sources: tuple[str, ...] = RAW_SOURCES) -> list[WriteResult]:
    """Copy each raw source unchanged into a raw-layer table of the same name.

    Each source is read with its declared schema (a mismatch fails before
    anything is written); rows are neither deduplicated, trimmed, cast nor
    filtered.  The row count is observed during the write.
    """
    frames = {name: load_source(spark, source_dir, name) for name in sources}
    return [store.replace(name, frames[name]) for name in sources]


def ingest_frames(frames: Mapping[str, DataFrame], store: TableStore) -> list[WriteResult]:
    """Copy already-read raw sources unchanged into raw-layer tables of the same names."""
    return [store.replace(name, df) for name, df in frames.items()]


def publish_marts(spark: SparkSession, graph: TableGraph, store: TableStore) -> list[WriteResult]:
    """Write the eight marts with comments, table comments and clustering."""
    return [store.replace(name, graph.table(name), TABLE_CONTRACTS[name], graph.source_dir)
            for name in ("customer_segments", "daily_sales", "product_sales", "customer_sales",
                         "product_ranking", "hourly_sales", "price_position", "sales_detail")]


# Writes the table that a function builds, and returns it as read back.
Publish = Callable[[str, Callable[[], DataFrame]], DataFrame]


def publish_cleaned(raw: Mapping[str, DataFrame], publish: Publish
                    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The cleaned products, customers, sales and quotes, published in the order in which they need each other."""
    products = publish("clean_products", lambda: cleaning.clean_products(raw["shop_products"]))
    customers = publish("clean_customers",
                        lambda: cleaning.clean_customers(raw["shop_customers"], raw["br_states"]))
    sales = publish("clean_sales", lambda: cleaning.clean_sales(
        raw["shop_sales"], products, hot_products=oversized_keys(raw["shop_sales"], "product_id")))
    quotes = publish("clean_competitor_prices",
                     lambda: cleaning.clean_competitor_prices(raw["competitor_quotes"], products))
    return products, customers, sales, quotes


def publish_all(raw: Mapping[str, DataFrame], publish: Publish) -> None:
    """The 4 cleaned tables and 8 marts, published in dependency order."""
    products, customers, sales, quotes = publish_cleaned(raw, publish)
    segments = publish("customer_segments", lambda: marts.customer_segments(customers, sales))
    publish("daily_sales", lambda: marts.daily_sales(sales))
    publish("product_sales", lambda: marts.product_sales(products, sales))
    publish("customer_sales", lambda: marts.customer_sales(customers, sales))
    publish("product_ranking", lambda: marts.product_ranking(sales, products))
    publish("hourly_sales", lambda: marts.hourly_sales(sales))
    publish("price_position", lambda: marts.price_position(products, quotes, sales))
    publish("sales_detail", lambda: marts.sales_detail(
        sales, products, segments, *[oversized_keys(sales, key) for key in ("product_id", "customer_id")]))


def refresh_all(spark: SparkSession, raw: Mapping[str, DataFrame], store: TableStore,
                raise_on_failed_checks: bool = True, source: str | None = None) -> tuple[list[WriteResult], list]:
    """Rebuild the 4 cleaned tables and 8 marts in dependency order, then run the checks.

    ``raw`` maps each raw source name to its frame.  Returns the write
    results and the collected quality report; raises
    :class:`martcraft.plans.quality.QualityCheckFailed` after writing when a
    check fails.
    """
    results: list[WriteResult] = []
    written: dict[str, DataFrame] = {}

    def publish(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        results.append(store.replace(name, build(), TABLE_CONTRACTS[name], source))
        written[name] = store.read(name)
        return written[name]

    publish_all(raw, publish)
    report = quality.quality_report(spark, written).collect()
    if raise_on_failed_checks:
        quality.raise_on_failed_checks(report)
    return results, report


def published_tables(raw: Mapping[str, DataFrame], store: TableStore, source: str) -> dict[str, DataFrame]:
    """The 12 tables as last published from the folder ``source``; only those that never were are built now."""
    tables: dict[str, DataFrame] = {}

    def publish(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if store.source_of(name) != source:
            store.replace(name, build(), TABLE_CONTRACTS[name], source)
        tables[name] = store.read(name)
        return tables[name]

    publish_all(raw, publish)
    return tables
