"""What each published table declares: column comments, a table comment, clustering.

Column types are fixed by the functions that build the tables; this module
adds the documentation every published column carries and the columns each
mart is laid out by, so readers filtering on them skip whole files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One description per column name; a name means the same thing in every table.
COLUMN_COMMENTS = {
    "sale_id": "Sale id; one row per id after cleaning",
    "sold_at": "When the sale happened (UTC)",
    "sale_date": "UTC date of the sale",
    "hour": "UTC hour of the sale, 0-23",
    "weekday_num": "Weekday number, 1 = Sunday ... 7 = Saturday",
    "weekday": "Weekday name",
    "customer_id": "Customer id, compared as exact text",
    "product_id": "Product id, compared as exact text",
    "channel": "Sales channel code: online or store",
    "quantity": "Units sold",
    "unit_price": "Unit price rounded half-up to cents (BRL)",
    "suspect_price": "True when the price is an outlier or implausibly low",
    "revenue": "Revenue in BRL: quantity x rounded unit price, summed where aggregated",
    "product_registered": "True when the product is in the catalogue with a listing time",
    "sold_before_listing": "True when sold before the product's listing time",
    "sold_after_listing": "Negation of sold_before_listing",
    "product_name": "Product display name (placeholder when unregistered)",
    "category": "Product category (placeholder when unregistered)",
    "brand": "Product brand (placeholder when unregistered)",
    "current_price": "Our list price rounded to cents (BRL)",
    "listed_at": "When the product entered the catalogue (UTC)",
    "price_band": "PREMIUM above 1000, MID above 500, else BASIC",
    "original_name": "Customer name as delivered, kept for audit",
    "customer_name": "Customer name without title, title-cased",
    "state": "Upper-case two-letter state code",
    "state_name": "State name from the state lookup",
    "region": "Brazilian region of the state",
    "country": "Country as delivered",
    "registered_at": "Customer registration time (UTC)",
    "competitor": "Competitor name as delivered",
    "competitor_price": "Competitor's price rounded to cents (BRL)",
    "collected_at": "When the quote was collected (UTC)",
    "purchases": "Number of cleaned sales of the customer",
    "avg_ticket": "Revenue per sale rounded half-up to cents",
    "first_purchase": "Date of the first purchase",
    "last_purchase": "Date of the last purchase",
    "segment": "VIP from 22000 revenue, TOP_TIER from 17000, else REGULAR",
    "revenue_rank": "Position by revenue descending, ties by id",
    "sales_count": "Number of cleaned sales",
    "units": "Units sold",
    "suspect_revenue": "Revenue of sales with an outlier price",
    "avg_price": "Mean unit price rounded half-up to cents",
    "category_rank": "Position by revenue inside the category, ties by id",
    "unique_customers": "Exact number of distinct customer ids",
    "our_price": "Our list price (BRL)",
    "avg_quote": "Mean competitor quote rounded half-up to cents",
    "min_quote": "Lowest competitor quote",
    "max_quote": "Highest competitor quote",
    "competitors": "Number of cleaned quotes",
    "pct_vs_avg": "Percent gap of our price to the mean quote",
    "pct_vs_min": "Percent gap of our price to the lowest quote",
    "price_class": "ABOVE_ALL, BELOW_ALL, ABOVE_AVG, BELOW_AVG or AT_AVG",
    "has_suspect_quote": "True when any quote of the product is suspect",
    "level": "Dimensions this row is grouped by; total for none",
    "month": "First day of the sale date's month",
    "buyer_key": "Stands in for the buyer; equal for all sales of one buyer",
    "delivered_customer_id": "Customer id as delivered with the sale",
}


@dataclass(frozen=True)
class TableContract:
    """Declared documentation and layout of one published table.

    Filters on ``cluster_by`` skip whole files.  Single values of
    ``looked_up_by`` are found by Bloom filters, which skip the row groups
    without them.
    """

    comment: str
    cluster_by: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()
    column_comments: dict[str, str] = field(default_factory=lambda: COLUMN_COMMENTS)


TABLE_CONTRACTS = {
    "clean_products": TableContract("Deduplicated product catalogue with price bands"),
    "clean_customers": TableContract("Deduplicated customers with cleaned names and regions"),
    "clean_competitor_prices": TableContract("Latest competitor quote per product and competitor"),
    "clean_sales": TableContract("Deduplicated sales with revenue, calendar and quality flags",
                                 ("sale_date",), ("sale_id", "customer_id")),
    "customer_segments": TableContract("Every customer with revenue segment and rank",
                                       ("segment", "region")),
    "sales_detail": TableContract("Every cleaned sale with product, customer and segment",
                                  ("sale_date",), ("sale_id", "customer_id")),
    "daily_sales": TableContract("Sales per day and channel", ("sale_date", "channel")),
    "product_sales": TableContract("Sales totals for every catalogue product",
                                   ("category", "brand")),
    "customer_sales": TableContract("Purchase totals for every customer", ("region", "state")),
    "product_ranking": TableContract("Every sold product ranked by revenue"),
    "hourly_sales": TableContract("Sales per day, hour and channel"),
    "price_position": TableContract("Our price against competitor quotes per product"),
    "sales_metric_cube": TableContract("Sales measures at every level of month, channel, region and category",
                                       ("level",)),
    "repaired_sales": TableContract("Cleaned sales with mistyped customer ids put right", ("sale_date",)),
    "anonymised_sales": TableContract("Sales without personal data", ("sale_date",)),
}


def with_comments(df: DataFrame, contract: TableContract) -> DataFrame:
    """Attach each column's comment as column metadata (kept in the written files)."""
    cols = []
    for f in df.schema.fields:
        text = contract.column_comments.get(f.name)
        meta = {**f.metadata, "comment": text} if text else dict(f.metadata)
        cols.append(F.col(f.name).alias(f.name, metadata=meta))
    return df.select(*cols)


def uncommented_columns(df: DataFrame) -> int:
    """Number of columns of ``df`` without a non-empty comment."""
    return sum(1 for f in df.schema.fields if not f.metadata.get("comment"))
