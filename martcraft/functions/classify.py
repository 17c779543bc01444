"""Business classifications: price bands, customer segments, price classes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from martcraft.functions.money import half_up_div

# Price band cuts on our list price (strict bounds): above 1000 PREMIUM, above 500 MID.
PRICE_BAND_CUTS = (("PREMIUM", Decimal("1000")), ("MID", Decimal("500")))
PRICE_BAND_DEFAULT = "BASIC"

# Customer segment cuts on revenue (inclusive bounds).
SEGMENT_CUTS = (("VIP", Decimal("22000")), ("TOP_TIER", Decimal("17000")))
SEGMENT_DEFAULT = "REGULAR"
SEGMENT_ORDER = ("VIP", "TOP_TIER", "REGULAR")

# Competitive price classes, in the order they are tested.
PRICE_CLASSES = ("ABOVE_ALL", "BELOW_ALL", "ABOVE_AVG", "BELOW_AVG", "AT_AVG")

# Placeholders for sales of products that are not (fully) in the catalogue.
UNREGISTERED_PRODUCT = "Unregistered product"
UNREGISTERED = "Unregistered"


def price_band(price: Column, cuts=PRICE_BAND_CUTS, default: str = PRICE_BAND_DEFAULT) -> Column:
    """Band a price: the first cut it is strictly above, else the default."""
    expr = None
    for label, bound in cuts:
        cond = price > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def segment(revenue: Column, cuts=SEGMENT_CUTS, default: str = SEGMENT_DEFAULT) -> Column:
    """Segment a customer: the first cut its revenue reaches (inclusive), else the default."""
    expr = None
    for label, bound in cuts:
        cond = revenue >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def price_class(price: Column, low: Column, mean: Column, high: Column) -> Column:
    """First match of above max, below min, above mean, below mean, else at mean.

    ``mean`` is expected already rounded to cents.
    """
    return (F.when(price > high, F.lit("ABOVE_ALL"))
            .when(price < low, F.lit("BELOW_ALL"))
            .when(price > mean, F.lit("ABOVE_AVG"))
            .when(price < mean, F.lit("BELOW_AVG"))
            .otherwise(F.lit("AT_AVG")))


def pct_gap(price: Column, base: Column) -> Column:
    """``(price - base) / base * 100`` rounded half-up to 2 decimals."""
    return half_up_div((price - base) * F.lit(100), base, 2)


def position_in(col: Column, values: tuple[str, ...]) -> Column:
    """1-based position of ``col`` in a fixed display order, NULL when absent."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), col)
    return F.when(pos > 0, pos.cast("int"))
