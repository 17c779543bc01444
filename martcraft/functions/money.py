"""Exact money arithmetic on Spark decimal columns.

Prices are stored as ``decimal(10,2)``; revenue, totals and percentages as
``decimal(18,2)`` so that sums over a large fact table cannot overflow the
price type.  Every average, ticket and percentage in the marts is rounded
half-up exactly once, with integer arithmetic, so results do not depend on
how many partial aggregates a group was split into.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(10, 2)
TOTAL = DecimalType(18, 2)


def zero_total() -> Column:
    """A ``decimal(18,2)`` zero."""
    return F.lit(Decimal("0.00")).cast(TOTAL)


def to_money(col: Column | str, dtype: DecimalType = PRICE) -> Column:
    """Round a double price half-up to cents.

    Spark converts the double through its shortest decimal text, so 1.005
    becomes 1.01, the value a person typing the price meant.
    """
    return F.col(col).cast(dtype) if isinstance(col, str) else col.cast(dtype)


def line_revenue(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times the already rounded unit price, as a total."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q * p).cast(TOTAL)


def money_sum(col: Column | str, zero_when_empty: bool = True) -> Column:
    """Sum of a money column as ``decimal(18,2)``; 0 for an empty group by default."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c).cast(TOTAL)
    return F.coalesce(total, zero_total()) if zero_when_empty else total


def half_up_div(num: Column, den: Column, scale: int = 2,
                dtype: DecimalType | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    Both inputs must be exact numbers (decimal or integral).  The quotient is
    taken as ``floor((2*|num|*10^scale + |den|) / (2*|den|))`` on exact
    decimals, so no intermediate rounding can move a value across a half
    unit, however large the group.  NULL when ``den`` is 0 or NULL.
    """
    out = dtype or DecimalType(18, scale)
    a = F.abs(num) * F.lit(2 * 10 ** scale)
    b = F.abs(den)
    x = a + b
    y = b * F.lit(2)
    quotient = (x - x % y) / y
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    scaled = signed / F.lit(Decimal(10) ** scale)
    return F.when(den != 0, scaled.cast(out))


def fraction(num: Column, den: Column) -> Column:
    """A plain double ratio, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
