"""Boundary cases of the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martcraft.functions.calendar import calendar_columns
from martcraft.functions.classify import pct_gap, price_band, price_class, segment
from martcraft.functions.money import PRICE, half_up_div, to_money
from martcraft.functions.text import CHANNEL_LABELS, clean_name, relabel, trim_spaces


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_money_rounds_half_up_on_the_typed_value(spark):
    df = one_col(spark, [1.005, 0.004, 2.675, -1.005, None], "double")
    got = [r[0] for r in df.select(to_money(F.col("v"))).collect()]
    assert got == [Decimal("1.01"), Decimal("0.00"), Decimal("2.68"), Decimal("-1.01"), None]


def test_price_band_bounds_are_strict(spark):
    df = one_col(spark, ["500.00", "500.01", "1000.00", "1000.01"], "string")
    got = [r[0] for r in df.select(price_band(F.col("v").cast(PRICE))).collect()]
    assert got == ["BASIC", "MID", "MID", "PREMIUM"]


def test_segment_bounds_are_inclusive(spark):
    df = one_col(spark, ["16999.99", "17000.00", "21999.99", "22000.00"], "string")
    got = [r[0] for r in df.select(segment(F.col("v").cast("decimal(18,2)"))).collect()]
    assert got == ["REGULAR", "TOP_TIER", "TOP_TIER", "VIP"]


def test_clean_name_examples(spark):
    # Names made up for the test.
    names = ["Dra. ANA DA SILVA", "dr. joão", "Sr. Dr. Rui", "Dr.Rui", "sr. joão",
             "Srta.  maria  souza", None, "silva-COSTA"]
    got = [r[0] for r in one_col(spark, names, "string").select(clean_name(F.col("v"))).collect()]
    assert got == ["Ana Da Silva", "Dr. João", "Dr. Rui", "Dr.rui", "Sr. João",
                   "Maria  Souza", None, "Silva-costa"]


def test_trim_keeps_tabs(spark):
    got = [r[0] for r in one_col(spark, ["  a b ", "x\t", "\ty "], "string")
           .select(trim_spaces(F.col("v"))).collect()]
    assert got == ["a b", "x\t", "\ty"]


def test_calendar_parts_are_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 14, 23, 59, 59),)], "ts timestamp")
    cols = calendar_columns(F.col("ts"))
    row = df.select(*[c.alias(n) for n, c in cols.items()]).first()
    assert row["sale_date"] == dt.date(2025, 12, 14)
    assert (row["hour"], row["weekday_num"], row["weekday"]) == (23, 1, "Sunday")


def test_price_class_order_and_rounded_mean(spark):
    rows = [("111", "90", "100", "110"), ("110", "90", "100", "110"), ("100", "90", "100", "110"),
            ("90", "90", "100", "110"), ("89", "90", "100", "110"),
            ("10.01", "10.00", "10.01", "10.01")]
    df = spark.createDataFrame(rows, "p string, lo string, m string, hi string").select(
        *[F.col(c).cast(PRICE).alias(c) for c in ("p", "lo", "m", "hi")])
    got = [r[0] for r in df.select(price_class(F.col("p"), F.col("lo"), F.col("m"),
                                               F.col("hi"))).collect()]
    assert got == ["ABOVE_ALL", "ABOVE_AVG", "AT_AVG", "BELOW_AVG", "BELOW_ALL", "AT_AVG"]


def test_pct_gap_rounds_half_up_both_signs(spark):
    df = spark.createDataFrame([("89.90", "89.70"), ("1169.10", "1407.05"), ("1.00", "8.00")],
                               "p string, b string")
    got = [r[0] for r in df.select(pct_gap(F.col("p").cast(PRICE), F.col("b").cast(PRICE))).collect()]
    assert got == [Decimal("0.22"), Decimal("-16.91"), Decimal("-87.50")]


def test_relabel_exact_match_only(spark):
    got = [r[0] for r in one_col(spark, ["online", "store", "Online", None], "string")
           .select(relabel(F.col("v"), CHANNEL_LABELS)).collect()]
    assert got == ["E-commerce", "Loja física", None, None]


def python_half_up(num: Decimal, den: int, scale: int) -> Decimal:
    q = Decimal(10) ** -scale
    return (num / Decimal(den)).quantize(q, rounding=ROUND_HALF_UP)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**9)),
                min_size=1, max_size=20))
def test_half_up_div_is_exact(spark, pairs):
    rows = [(Decimal(c).scaleb(-2), n) for c, n in pairs]
    df = spark.createDataFrame(rows, "num decimal(18,2), den long")
    got = [r[0] for r in df.select(half_up_div(F.col("num"), F.col("den"))).collect()]
    want = [python_half_up(num, den, 2) for num, den in rows]
    assert got == want


def test_half_up_div_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(Decimal("5.00"), 0), (Decimal("5.00"), None)],
                               "num decimal(18,2), den long")
    assert [r[0] for r in df.select(half_up_div(F.col("num"), F.col("den"))).collect()] == [None, None]


def test_sizing_conf_scales_with_input():
    from martcraft.session import sizing_conf
    small = sizing_conf(10 * 1024 ** 2, 8)
    big = sizing_conf(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (128 * 1024 ** 2))
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "128m"
