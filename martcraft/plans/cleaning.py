"""Cleaned tables: deduplicated, typed and flagged, never filtered.

Doubtful rows are flagged and kept, because dropping them would change
revenue.  Each cleaner returns a lazy DataFrame; ``enforce=True`` (the
default) guards it with the table's fail rules so computing or writing it
raises on the first broken row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.functions.calendar import calendar_columns
from martcraft.functions.classify import price_band
from martcraft.functions.money import line_revenue, to_money
from martcraft.functions.text import clean_name, trim_spaces
from martcraft.operators.catalogue import flag_catalogue, flag_low_quotes
from martcraft.operators.dedup import keep_first
from martcraft.operators.outliers import flag_above_sigma
from martcraft.operators.rules import FAIL, WARN, Rule, enforce, is_false, not_null, positive

# Channel codes a cleaned sale may carry.
CHANNELS = ("online", "store")

# A competitor quote under this share of our price is suspect.
LOW_QUOTE_RATIO = Decimal("0.60")

# Standard deviations above the mean that make a unit price an outlier.
OUTLIER_SIGMAS = 3.0

PRODUCT_RULES = (
    not_null("product_id_not_null", "product_id"),
    positive("price_positive", "current_price"),
)

CUSTOMER_RULES = (
    not_null("customer_id_not_null", "customer_id"),
    not_null("region_not_null", "region"),
)

QUOTE_RULES = (
    not_null("product_id_not_null", "product_id"),
    positive("price_positive", "competitor_price"),
    is_false("price_plausible", "suspect_price", WARN),
)

SALE_RULES = (
    not_null("sale_id_not_null", "sale_id"),
    not_null("sold_at_not_null", "sold_at"),
    not_null("customer_id_not_null", "customer_id"),
    not_null("product_id_not_null", "product_id"),
    not_null("quantity_not_null", "quantity"),
    not_null("unit_price_not_null", "unit_price"),
    positive("quantity_positive", "quantity"),
    positive("price_positive", "unit_price"),
    Rule("channel_valid", lambda: F.col("channel").isin(*CHANNELS), FAIL),
    Rule("product_registered", lambda: F.col("product_registered"), WARN),
    Rule("sold_after_listing", lambda: F.col("sold_after_listing"), WARN),
    is_false("price_in_range", "suspect_price", WARN),
)

# Cleaned table name -> its rules.
TABLE_RULES = {
    "clean_products": PRODUCT_RULES,
    "clean_customers": CUSTOMER_RULES,
    "clean_competitor_prices": QUOTE_RULES,
    "clean_sales": SALE_RULES,
}


def _guard(df: DataFrame, table: str, on: bool) -> DataFrame:
    return enforce(df, TABLE_RULES[table], table) if on else df


def clean_products(raw: DataFrame, enforce_rules: bool = True) -> DataFrame:
    """One row per product id with a trimmed name, a price in cents and a price band.

    Among repeated ids the survivor is the smallest by name, category,
    brand, price and listing time (NULLs last).
    """
    first = keep_first(raw, ["product_id"],
                       ["product_name", "category", "brand", "current_price", "listed_at"])
    price = to_money("current_price")
    out = first.select(
        "product_id",
        trim_spaces(F.col("product_name")).alias("product_name"),
        "category", "brand",
        price.alias("current_price"),
        "listed_at",
        price_band(price).alias("price_band"))
    return _guard(out, "clean_products", enforce_rules)


def clean_customers(raw: DataFrame, states: DataFrame, enforce_rules: bool = True) -> DataFrame:
    """One row per customer id with a cleaned name, an upper-case state and its region.

    The raw name is kept as ``original_name`` for audit.  The state lookup is
    a fixed 27-row table, so it is broadcast.
    """
    first = keep_first(raw, ["customer_id"],
                       ["customer_name", "state", "country", "registered_at"])
    named = first.select(
        "customer_id",
        F.col("customer_name").alias("original_name"),
        clean_name(F.col("customer_name")).alias("customer_name"),
        F.upper("state").alias("state"),
        "country", "registered_at")
    lookup = F.broadcast(states.select("state", "state_name", "region"))
    out = named.join(lookup, "state", "left").select(
        "customer_id", "original_name", "customer_name", "state", "state_name", "region",
        "country", "registered_at")
    return _guard(out, "clean_customers", enforce_rules)


# Collection-time texts accepted as UTC times; anything else becomes NULL.
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?$"


def parse_collection_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SS[Z]`` as UTC.

    Other text, empty text or NULL gives NULL without failing.
    """
    normal = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return (F.when(text.rlike(_DATE_ONLY), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
            .when(text.rlike(_DATE_TIME),
                  F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss"))))


def clean_competitor_prices(raw: DataFrame, products: DataFrame,
                            enforce_rules: bool = True) -> DataFrame:
    """The latest quote per product and competitor, in cents, flagged when implausibly low.

    The competitor name is compared as exact text (a NULL name is one
    group).  Among a pair's quotes the latest parsed time wins (NULL is
    oldest), then the lowest price.  A quote is suspect when it is strictly
    under 60% of our cleaned price, compared on exact decimals; quotes of
    products missing from the catalogue are kept and not suspect.
    """
    parsed = raw.select(
        "product_id", "competitor",
        to_money("competitor_price").alias("competitor_price"),
        parse_collection_time(F.col("collected_at")).alias("collected_at"))
    latest = keep_first(parsed, ["product_id", "competitor"],
                        [-F.unix_micros("collected_at"), F.col("competitor_price")])
    out = flag_low_quotes(latest, products, LOW_QUOTE_RATIO).select(
        "product_id", "competitor", "competitor_price", "collected_at", "suspect_price")
    return _guard(out, "clean_competitor_prices", enforce_rules)


# Survivor order among repeated sale ids (ascending, NULLs last); remaining ties by all columns.
SALE_ORDER = ("sold_at", "customer_id", "product_id", "channel", "quantity", "unit_price",
              "loaded_at")

# Columns of the cleaned sales table, in order.
CLEAN_SALES_COLUMNS = ("sale_id", "sold_at", "sale_date", "hour", "weekday_num", "weekday",
                       "customer_id", "product_id", "channel", "quantity", "unit_price",
                       "suspect_price", "revenue", "product_registered", "sold_before_listing",
                       "sold_after_listing")


def sale_survivors(raw: DataFrame) -> DataFrame:
    """One raw row per sale id: the smallest repeat in :data:`SALE_ORDER`."""
    return keep_first(raw, ["sale_id"], list(SALE_ORDER))


def price_sales(survivors: DataFrame, suspect: Column | None = None, sigmas: float = OUTLIER_SIGMAS,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned sales columns from deduplicated raw rows, all but the catalogue flags.

    ``suspect`` is the outlier flag as a function of the rounded ``unit_price``
    column; by default it is computed against mean + ``sigmas`` sigma of
    ``survivors`` itself.  ``keep`` names raw columns to carry along.
    """
    priced = survivors.select(
        "sale_id", "sold_at", "customer_id", "product_id", "channel", "quantity",
        to_money("unit_price").alias("unit_price"),
        *[F.col(c).alias(f"_keep_{c}") for c in keep])
    if suspect is None:
        flagged = flag_above_sigma(priced, "unit_price", "suspect_price", sigmas)
    else:
        flagged = priced.withColumn("suspect_price", F.coalesce(suspect, F.lit(False)))
    cal = calendar_columns(F.col("sold_at"))
    return flagged.select(
        "sale_id", "sold_at",
        cal["sale_date"].alias("sale_date"), cal["hour"].alias("hour"),
        cal["weekday_num"].alias("weekday_num"), cal["weekday"].alias("weekday"),
        "customer_id", "product_id", "channel", "quantity", "unit_price", "suspect_price",
        line_revenue("quantity", "unit_price").alias("revenue"),
        *[F.col(f"_keep_{c}").alias(c) for c in keep])


def finish_sales(survivors: DataFrame, products: DataFrame, suspect: Column | None = None,
                 sigmas: float = OUTLIER_SIGMAS, keep: tuple[str, ...] = (),
                 hot_products: DataFrame | None = None) -> DataFrame:
    """:func:`price_sales` with the catalogue flags; the columns of ``keep`` come last."""
    flagged = flag_catalogue(price_sales(survivors, suspect, sigmas, keep), products, hot=hot_products)
    return flagged.select(*CLEAN_SALES_COLUMNS, *keep)


def priced_sales(raw: DataFrame, enforce_rules: bool = True, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """:func:`clean_sales` without the catalogue flags, for all that needs none: no product is read."""
    return _guard(price_sales(sale_survivors(raw), sigmas=sigmas), "clean_sales", enforce_rules)


def clean_sales(raw: DataFrame, products: DataFrame, enforce_rules: bool = True,
                sigmas: float = OUTLIER_SIGMAS, hot_products: DataFrame | None = None) -> DataFrame:
    """One row per sale id: rounded price, revenue, calendar parts and quality flags.

    In order: keep the smallest repeat by sold_at, customer, product,
    channel, quantity, unit price and loaded_at (NULLs last); round the unit
    price to cents; flag prices above mean + 3 sigma of all cleaned prices;
    compute revenue as quantity x rounded price; add UTC calendar parts; and
    flag sales of products without a listing time and sales made before it.
    Unknown customers and products stay.  The sales of ``hot_products`` are
    split over several tasks.
    """
    out = finish_sales(sale_survivors(raw), products, sigmas=sigmas, hot_products=hot_products)
    return _guard(out, "clean_sales", enforce_rules)
