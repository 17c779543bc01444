"""Runnable jobs: each takes a session and the folder of raw sources and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Every job reads
the raw ``<name>.parquet`` sources of ``source_dir`` with their declared
schemas and builds what it needs through :class:`martcraft.graph.TableGraph`.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.graph import CLEANED_TABLES, TableGraph
from martcraft.operators.catalogue import with_product_attributes
from martcraft.plans import analytics, deliveries, insights, profiling, quality, refresh, releases, reports
from martcraft.plans.contracts import TABLE_CONTRACTS
from martcraft.sources.object_store import read_from_object_store
from martcraft.sources.schemas import RAW_SOURCES, SOURCE_SCHEMAS
from martcraft.session import checkpoint_dir
from martcraft.sources.tables import TableStore
from martcraft.streaming.merge import merge_loads
from martcraft.streaming.segments import incremental_segments

# Databases the writing jobs use: raw copies of the sources, and cleaned tables plus marts.
RAW_DATABASE = "retail_raw"
DATABASE = "retail"

# The raw source of each cleaned table.
CLEANED_FROM = {"clean_products": "shop_products", "clean_customers": "shop_customers",
                "clean_sales": "shop_sales", "clean_competitor_prices": "competitor_quotes"}

# Example filter selections of the dashboards, used as job defaults.
COMMERCIAL_FILTERS = {"sale_date": (dt.date(2025, 11, 1), dt.date(2025, 11, 30)),
                      "channel": "online"}
CUSTOMER_FILTERS = {"segment": {"VIP", "TOP_TIER"}, "region": {"Sudeste", "Nordeste"}}
PRICING_FILTERS = {"category": {"Eletrônicos", "Informática", "Celulares"},
                   "price_class": {"ABOVE_ALL", "ABOVE_AVG"}}
BOARD_FILTERS = {"sale_date": (dt.date(2025, 12, 1), dt.date(2025, 12, 31)),
                 "region": {"Sudeste", "Sul"}, "segment": {"VIP", "TOP_TIER"}}
FACET_FIELD = "category"
# First day of the sales forecast, the day after the delivered sales end.
FORECAST_START = dt.date(2026, 1, 1)
# Sales from this day on do not count for offers, so they show how good the offers are.
OFFERS_FROM = dt.date(2025, 12, 1)
# Default dimensions of the generic sales breakdown.
BREAKDOWN_DIMENSIONS = ("segment", "channel")


def _graph(spark: SparkSession, source_dir: str) -> TableGraph:
    """Tables of one source folder; the products are saved, as every sale is joined to them."""
    return TableGraph(spark, source_dir, materialize=["clean_products"])


def _detail_graph(spark: SparkSession, source_dir: str) -> TableGraph:
    """Tables for jobs on sales_detail, which joins every sale to its customer's segment as well."""
    return TableGraph(spark, source_dir, materialize=["clean_products", "clean_sales", "segmented_customers"])


def _store(spark: SparkSession, database: str, root: str | None) -> TableStore:
    """Tables under ``root``, else in the session's warehouse."""
    return TableStore(spark, root or spark.conf.get("spark.sql.warehouse.dir"), database)


def _replaced(spark: SparkSession, name: str, df: DataFrame, root: str | None, source_dir: str) -> DataFrame:
    """Replace a table and read it back."""
    store = _store(spark, DATABASE, root)
    store.replace(name, df, TABLE_CONTRACTS[name], source_dir)
    return store.read(name)


# --- cleaned tables and marts: each job replaces its table and returns it ------------------

def clean_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "clean_products", _graph(spark, source_dir).clean_products, root, source_dir)


def clean_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "clean_customers", _graph(spark, source_dir).clean_customers, root, source_dir)


def clean_competitor_prices(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "clean_competitor_prices", _graph(spark, source_dir).clean_competitor_prices, root, source_dir)


def clean_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "clean_sales", _graph(spark, source_dir).clean_sales, root, source_dir)


# --- marts --------------------------------------------------------------------------------

def customer_segments(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "customer_segments", _graph(spark, source_dir).customer_segments, root, source_dir)


def sales_detail(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "sales_detail", _detail_graph(spark, source_dir).sales_detail, root, source_dir)


def daily_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "daily_sales", _graph(spark, source_dir).daily_sales, root, source_dir)


def product_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "product_sales", _graph(spark, source_dir).product_sales, root, source_dir)


def customer_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "customer_sales", _graph(spark, source_dir).customer_sales, root, source_dir)


def product_ranking(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "product_ranking", _graph(spark, source_dir).product_ranking, root, source_dir)


def hourly_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "hourly_sales", _graph(spark, source_dir).hourly_sales, root, source_dir)


def price_position(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, "price_position", _graph(spark, source_dir).price_position, root, source_dir)


# --- commercial reports -------------------------------------------------------------------

def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_kpis(_graph(spark, source_dir).priced_sales)


def filtered_sales_kpis(spark: SparkSession, source_dir: str,
                        filters: dict | None = None) -> DataFrame:
    sales = _graph(spark, source_dir).priced_sales
    return reports.sales_kpis(reports.apply_filters(sales, filters or COMMERCIAL_FILTERS))


def revenue_by_day_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_day_channel(_graph(spark, source_dir).priced_sales)


def revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_channel(_graph(spark, source_dir).priced_sales)


def avg_revenue_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_revenue_by_weekday(_graph(spark, source_dir).priced_sales)


def revenue_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_hour(_graph(spark, source_dir).priced_sales)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_category(_graph(spark, source_dir).sold_products)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products(_graph(spark, source_dir).sold_products)


def facet_counts(spark: SparkSession, source_dir: str, field: str = FACET_FIELD,
                 filters: dict | None = None) -> DataFrame:
    """Counts for a filter of the commercial dashboard; sales are folded per product and other filter values first."""
    g, filters = _graph(spark, source_dir), filters or COMMERCIAL_FILTERS
    own = [c for c in dict.fromkeys((field, *filters)) if c in g.priced_sales.columns and c != "product_id"]
    folded = g.priced_sales.groupBy("product_id", *own).agg(F.count(F.lit(1)).alias("sales_count"))
    return reports.facet_counts(with_product_attributes(folded, g.clean_products, "product_id"), field, filters,
                                "sales_count")


def executive_kpis(spark: SparkSession, source_dir: str, filters: dict | None = None) -> DataFrame:
    return reports.executive_kpis(_detail_graph(spark, source_dir).sales_detail,
                                  filters or BOARD_FILTERS)


def sales_by_region_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_region_category(_detail_graph(spark, source_dir).sales_detail)


def sales_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_brand(_graph(spark, source_dir).sold_products)


def ticket_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ticket_by_channel(_graph(spark, source_dir).priced_sales)


def sales_breakdown(spark: SparkSession, source_dir: str,
                    by: tuple[str, ...] = BREAKDOWN_DIMENSIONS) -> DataFrame:
    return reports.sales_breakdown(_detail_graph(spark, source_dir).sales_detail, by)


def vip_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.vip_channel_mix(_detail_graph(spark, source_dir).sales_detail)


# --- customer reports ---------------------------------------------------------------------

def customer_vip_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_vip_share(_graph(spark, source_dir).customer_segments)


def filtered_customer_segments(spark: SparkSession, source_dir: str,
                               filters: dict | None = None) -> DataFrame:
    shares = reports.customer_vip_share(_graph(spark, source_dir).customer_segments)
    return reports.apply_filters(shares, filters or CUSTOMER_FILTERS)


def customer_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    shares = reports.customer_vip_share(_graph(spark, source_dir).segmented_customers)
    return reports.customer_kpis(shares)


def customer_facet_counts(spark: SparkSession, source_dir: str, filters: dict | None = None) -> DataFrame:
    return reports.all_facet_counts(_graph(spark, source_dir).segmented_customers, filters or CUSTOMER_FILTERS)


def segment_entry_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return insights.segment_entry_dates(g.clean_customers, g.priced_sales)


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_summary(_graph(spark, source_dir).segmented_customers)


def revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_region(_graph(spark, source_dir).segmented_customers)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(_graph(spark, source_dir).segmented_customers)


def vip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.vip_summary(_graph(spark, source_dir).segmented_customers)


# --- pricing reports ----------------------------------------------------------------------

def pricing_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pricing_kpis(_graph(spark, source_dir).price_position)


def price_class_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_class_summary(_graph(spark, source_dir).price_position)


def price_gap_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_gap_by_category(_graph(spark, source_dir).price_position)


def overpriced_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overpriced_products(_graph(spark, source_dir).price_position)


def filtered_price_position(spark: SparkSession, source_dir: str,
                            filters: dict | None = None) -> DataFrame:
    position = _graph(spark, source_dir).price_position
    return reports.flag_pricing_rows(reports.apply_filters(position, filters or PRICING_FILTERS))


def pricing_facet_counts(spark: SparkSession, source_dir: str, filters: dict | None = None) -> DataFrame:
    return reports.all_facet_counts(_graph(spark, source_dir).price_position, filters or PRICING_FILTERS)


def competitor_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return insights.competitor_comparison(g.clean_competitor_prices, g.clean_products)


# --- catalogue and product analyses -------------------------------------------------------

def catalogue_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.catalogue_kpis(_graph(spark, source_dir).product_sales)


def best_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.best_sellers(_graph(spark, source_dir).sold_products)


def peak_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.peak_hour(_graph(spark, source_dir).hourly_sales)


def suspect_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.suspect_revenue_by_day(_graph(spark, source_dir).daily_sales)


def unregistered_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _graph(spark, source_dir)
    return analytics.unregistered_product_sales(p.clean_sales, p.clean_products)


def sales_before_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _graph(spark, source_dir)
    return analytics.sales_before_listing(p.clean_sales, p.clean_products)


def quote_history(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return analytics.quote_history(g.raw("competitor_quotes"), g.clean_products)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.products_bought_together(_graph(spark, source_dir).priced_sales)


def sales_forecast(spark: SparkSession, source_dir: str, start: dt.date = FORECAST_START) -> DataFrame:
    return insights.sales_forecast(_graph(spark, source_dir).daily_sales, start)


def price_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.price_by_channel(_graph(spark, source_dir).priced_sales)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rfm_scores(_graph(spark, source_dir).customer_sales)


def segment_cut_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.segment_cut_calibration(_graph(spark, source_dir).segmented_customers)


def monthly_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _graph(spark, source_dir)
    return analytics.monthly_cohorts(p.priced_sales, p.clean_customers)


def approx_hourly_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_hourly_unique_customers(_graph(spark, source_dir).priced_sales)


# --- raw profiling ------------------------------------------------------------------------

def profile_defects(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_defects(_graph(spark, source_dir).raw("shop_sales"))


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_numeric(_graph(spark, source_dir).raw("shop_sales"))


def multi_price_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.multi_price_products(_graph(spark, source_dir).raw("shop_sales"))


def channel_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.channel_value_counts(_graph(spark, source_dir).raw("shop_sales"))


def duplicate_sale_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_sale_ids(_graph(spark, source_dir).raw("shop_sales"))


# --- quality ------------------------------------------------------------------------------

def _published(spark: SparkSession, source_dir: str, root: str | None) -> dict[str, DataFrame]:
    """All tables as last published from the source folder."""
    g = _graph(spark, source_dir)
    return refresh.published_tables({name: g.raw(name) for name in SOURCE_SCHEMAS}, _store(spark, DATABASE, root),
                                    source_dir)


def quality_report(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The assertions over the published tables."""
    return quality.quality_report(spark, _published(spark, source_dir, root))


def published_data_catalogue(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every column of the published tables, for everyone who queries them."""
    return profiling.describe_columns(_published(spark, source_dir, root))


def _unguarded(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The cleaned tables with the rows that break fail rules."""
    p = TableGraph(spark, source_dir, enforce_rules=False)
    return {name: p.table(name) for name in CLEANED_TABLES}


def row_rule_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.row_rule_report(_unguarded(spark, source_dir))


def quality_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_alerts(_unguarded(spark, source_dir))


# --- deliveries and price matching --------------------------------------------------------

def sale_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.sale_corrections(_graph(spark, source_dir).raw("shop_sales"))


def delivery_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return deliveries.delivery_monitor(g.raw("shop_sales"), g.raw("shop_products"), g.raw("shop_customers"))


def price_match_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return deliveries.price_match_plan(g.clean_products, g.clean_competitor_prices, g.priced_sales)


def product_recommendations(spark: SparkSession, source_dir: str, before: dt.date = OFFERS_FROM) -> DataFrame:
    g = _graph(spark, source_dir)
    return insights.product_recommendations(g.clean_customers, g.clean_products, g.priced_sales, before)


# --- jobs that write tables ---------------------------------------------------------------

def ingest_sources(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Copy the four raw sources into raw-layer tables; one row per table with its row count."""
    store = _store(spark, RAW_DATABASE, root)
    return refresh.results_frame(spark, refresh.ingest_sources(spark, source_dir, store))


def object_store_ingest(spark: SparkSession, env: dict[str, str] | None = None,
                        root: str | None = None) -> DataFrame:
    """Read the four raw sources from the S3-compatible bucket named by the environment
    and copy them into raw-layer tables; raises when a required setting is missing."""
    settings = dict(os.environ if env is None else env)
    frames = {name: read_from_object_store(spark, settings, name) for name in RAW_SOURCES}
    return refresh.results_frame(spark, refresh.ingest_frames(frames,
                                                              _store(spark, RAW_DATABASE, root)))


def refresh_all(spark: SparkSession, source_dir: str, root: str | None = None, scheduled: bool = False) -> DataFrame:
    """Rebuild and replace every cleaned table and mart, then run the quality checks and print their report.

    Returns one row per written table with its row count.  A ``scheduled`` run
    ends in error after the report when a check failed.
    """
    g = _graph(spark, source_dir)
    raw = {name: g.raw(name) for name in SOURCE_SCHEMAS}
    results, report = refresh.refresh_all(spark, raw, _store(spark, DATABASE, root), False, source_dir)
    for check in report:
        print(f"{check['status']} {check['check']}: {check['violations']} violations")
    if scheduled:
        quality.raise_on_failed_checks(report)
    return refresh.results_frame(spark, results)


def publish_cleaned_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild and replace the four cleaned tables; rows of each source and of each table as read back."""
    g, store, written = _graph(spark, source_dir), _store(spark, DATABASE, root), {}

    def publish(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        store.replace(name, build(), TABLE_CONTRACTS[name], source_dir)
        written[name] = store.read(name)
        return written[name]

    refresh.publish_cleaned({name: g.raw(name) for name in SOURCE_SCHEMAS}, publish)
    counts = [(name, g.raw(CLEANED_FROM[name]).count(), table.count()) for name, table in written.items()]
    return spark.createDataFrame(counts, "table_name string, source_rows long, rows long")


def sales_metric_cube(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the cube of sales measures that all dashboards share."""
    g = _graph(spark, source_dir)
    cube = insights.sales_metric_cube(g.priced_sales, g.clean_products, g.clean_customers)
    return _replaced(spark, "sales_metric_cube", cube, root, source_dir)


def repair_sale_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the sales with mistyped customer ids put right; returns every id that no customer has."""
    g = TableGraph(spark, source_dir, materialize=CLEANED_TABLES)
    unknown = releases.unknown_buyers(g.clean_sales, g.clean_customers).checkpoint(eager=True)
    _replaced(spark, "repaired_sales", releases.repaired_sales(g.clean_sales, unknown), root, source_dir)
    return unknown


def anonymised_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the sales without personal data; the secret behind the buyer keys is new in each run and not kept."""
    g = TableGraph(spark, source_dir, materialize=CLEANED_TABLES)
    public = releases.anonymised_sales(g.sales_with_products, g.clean_customers, secrets.token_hex(32))
    return _replaced(spark, "anonymised_sales", public, root, source_dir)


def publish_marts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build and publish the eight marts with comments and clustering; rows per table."""
    results = refresh.publish_marts(spark, TableGraph(
        spark, source_dir, materialize=(*CLEANED_TABLES, "segmented_customers")),
                                    _store(spark, DATABASE, root))
    return refresh.results_frame(spark, results)


# --- incremental upkeep -------------------------------------------------------------------

def _state_dir(spark: SparkSession, state_dir: str | None, name: str) -> str:
    if state_dir:
        return state_dir
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}"


def incremental_sales_merge(spark: SparkSession, source_dir: str,
                            state_dir: str | None = None) -> DataFrame:
    """Merge the raw sales into the cleaned sales one load day at a time.

    Resumes after the last merged day recorded under ``state_dir`` (default:
    a folder in the session's checkpoint folder); returns the cleaned table.
    """
    g = _graph(spark, source_dir)
    merge = merge_loads(spark, g.raw("shop_sales"), g.clean_products.checkpoint(eager=True),
                        _state_dir(spark, state_dir, "incremental_sales_merge"))
    return merge.table()


def incremental_customer_segments(spark: SparkSession, source_dir: str,
                                  state_dir: str | None = None) -> DataFrame:
    """Keep customer segments current load day by load day; returns the current segments."""
    g = _graph(spark, source_dir)
    upkeep = incremental_segments(
        spark, g.raw("shop_sales"), g.clean_products.checkpoint(eager=True),
        g.clean_customers.checkpoint(eager=True),
        _state_dir(spark, state_dir, "incremental_customer_segments"))
    return upkeep.segments()
