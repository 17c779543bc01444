"""Post-refresh assertions and row-rule reports.

Each assertion gives a violation count (0 passes).  What the assertions need
of a table is measured in one read of it (:class:`TablePass`), and the report
is a single query over all tables.  A scheduled refresh raises after reporting
when any check failed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.functions.classify import SEGMENT_CUTS, SEGMENT_ORDER
from martcraft.operators.rules import broken_rules, rule_report
from martcraft.plans.cleaning import TABLE_RULES
from martcraft.plans.contracts import uncommented_columns

# Allowed gap between a mart's total revenue and the cleaned sales' total.
REVENUE_TOLERANCE = Decimal("0.01")

# Unregistered sales at or above this share of all sales fail the check (percent).
MAX_UNREGISTERED_PERCENT = 1

# The key of each table whose uniqueness is asserted.
TABLE_KEYS = {
    "clean_products": ("product_id",),
    "clean_customers": ("customer_id",),
    "clean_competitor_prices": ("product_id", "competitor"),
    "clean_sales": ("sale_id",),
    "customer_segments": ("customer_id",),
    "sales_detail": ("sale_id",),
    "price_position": ("product_id",),
}

# Report name of each key check, in report order.
KEY_CHECKS = (
    ("key_products", "clean_products"),
    ("key_customers", "clean_customers"),
    ("key_competitor_prices", "clean_competitor_prices"),
    ("key_sales", "clean_sales"),
    ("key_customer_segments", "customer_segments"),
    ("key_sales_detail", "sales_detail"),
    ("key_price_position", "price_position"),
)

# Name of each cleaned table in the rule reports, and the column that identifies its records.
REPORTED_TABLES = {
    "clean_products": ("products", "product_id"),
    "clean_customers": ("customers", "customer_id"),
    "clean_competitor_prices": ("competitor_prices", "product_id"),
    "clean_sales": ("sales", "sale_id"),
}

MARTS_WITH_REVENUE = (
    ("segment_revenue", "customer_segments"),
    ("hourly_revenue", "hourly_sales"),
    ("ranking_revenue", "product_ranking"),
    ("detail_revenue", "sales_detail"),
)

MART_NAMES = ("customer_segments", "sales_detail", "daily_sales", "product_sales",
              "customer_sales", "product_ranking", "hourly_sales", "price_position")


class TablePass:
    """A table under check, with all that its checks measure taken in one read.

    Checks add measures and return columns over :func:`measured`.  With ``keys``
    the measures are summed per key on the way, so that repeated keys are
    counted in the same read.
    """

    def __init__(self, name: str, df: DataFrame, keys: tuple[str, ...] = ()):
        self.name, self.df, self.keys = name, df, keys
        self.values: list[Column] = [F.lit(1)]

    def total(self, value: Column) -> Column:
        """The sum of ``value`` over all rows; 0 without any."""
        self.values.append(value)
        return F.coalesce(F.col(f"{self.name}.m{len(self.values) - 1}"), F.lit(0))

    def rows(self, where: Column | None = None) -> Column:
        """The number of rows where the condition is true (SQL WHERE semantics: NULL is not counted)."""
        if where is None:
            return F.coalesce(F.col(f"{self.name}.m0"), F.lit(0))
        return self.total(F.when(where, 1).otherwise(0))

    def repeated_keys(self) -> Column:
        return F.col(f"{self.name}.repeated")

    def measures(self) -> Column:
        """All measures as one struct (a scalar)."""
        sums = [F.sum(v).alias(f"m{i}") for i, v in enumerate(self.values)]
        if not self.keys:
            return self.df.agg(F.struct(*sums)).scalar()
        per_key = self.df.groupBy(*self.keys).agg(*sums)
        return per_key.agg(F.struct(F.count_if(F.col("m0") > 1).alias("repeated"), *[
            F.sum(f"m{i}").alias(f"m{i}") for i in range(len(sums))])).scalar()


def measured(spark: SparkSession, tables: Iterable[TablePass]) -> DataFrame:
    """One row with the measures of each table."""
    return spark.range(1).select(*[t.measures().alias(t.name) for t in tables])


def check_unique(table: TablePass) -> Column:
    """Number of key values held by more than one row."""
    return table.repeated_keys()


def check_share(table: TablePass, predicate: Column, max_percent: float) -> Column:
    """1 when rows matching ``predicate`` are at least ``max_percent`` % of the rows, else 0.

    An empty table passes.
    """
    n = table.rows()
    return F.when((n > 0) & (table.rows(predicate) * 100 >= n * F.lit(max_percent)), 1).otherwise(0)


def check_totals(a: TablePass, b: TablePass, col: str = "revenue",
                 tolerance: Decimal = REVENUE_TOLERANCE) -> Column:
    """1 when the totals of ``col`` differ by more than ``tolerance`` (empty sums are 0)."""
    return F.when(F.abs(a.total(F.col(col)) - b.total(F.col(col))) > F.lit(tolerance), 1).otherwise(0)


def check_rows(table: TablePass, violation: Column) -> Column:
    """Rows where ``violation`` is true."""
    return table.rows(violation)


def check_values(table: TablePass, col: str, allowed: tuple[str, ...]) -> Column:
    """Rows whose ``col`` is outside ``allowed``; NULL is not counted."""
    return check_rows(table, ~F.col(col).isin(*allowed))


def check_not_null(table: TablePass, cols: tuple[str, ...]) -> Column:
    """Rows with a NULL in any of ``cols``."""
    return check_rows(table, reduce(Column.__or__, [F.col(c).isNull() for c in cols]))


def check_row_count(a: TablePass, b: TablePass) -> Column:
    """Absolute difference of the two row counts."""
    return F.abs(a.rows() - b.rows())


def quality_checks(tables: Mapping[str, DataFrame]) -> tuple[list[TablePass], list[tuple[str, Column]]]:
    """The tables to read and the 18 assertions as (name, violation count) pairs, in report order."""
    names = dict.fromkeys([*TABLE_KEYS, *[mart for _, mart in MARTS_WITH_REVENUE]])
    t = {name: TablePass(name, tables[name], TABLE_KEYS.get(name, ())) for name in names}
    sales, segments, detail = t["clean_sales"], t["customer_segments"], t["sales_detail"]
    vip_label, vip_floor = SEGMENT_CUTS[0]
    checks = [
        *[(name, check_unique(t[table])) for name, table in KEY_CHECKS],
        ("revenue_formula", check_rows(sales, F.col("revenue") != F.col("quantity") * F.col("unit_price"))),
        ("unregistered_share", check_share(sales, ~F.col("product_registered"), MAX_UNREGISTERED_PERCENT)),
        *[(name, check_totals(t[mart], sales)) for name, mart in MARTS_WITH_REVENUE],
        ("segment_values", check_values(segments, "segment", SEGMENT_ORDER)),
        ("vip_floor", check_rows(segments, (F.col("segment") == vip_label) & (F.col("revenue") < F.lit(vip_floor)))),
        ("detail_rows", check_row_count(detail, sales)),
        ("detail_missing", check_not_null(detail, ("segment", "region"))),
        ("column_comments", F.lit(sum(uncommented_columns(tables[m]) for m in MART_NAMES))),
    ]
    return list(t.values()), checks


def quality_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: ``check, violations, status`` (PASS when violations is 0).

    ``tables`` are the written tables as read back, so that comments count
    only if they were stored.
    """
    read, checks = quality_checks(tables)
    found = F.inline(F.array(*[F.struct(F.lit(name).alias("check"), count.cast("long").alias("violations"))
                               for name, count in checks]))
    return measured(spark, read).select(found).withColumn(
        "status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL"))


class QualityCheckFailed(RuntimeError):
    """At least one post-refresh assertion failed."""


def raise_on_failed_checks(report_rows) -> None:
    """Raise :class:`QualityCheckFailed` listing the failed checks of collected report rows."""
    failed = {r["check"]: r["violations"] for r in report_rows if r["status"] != "PASS"}
    if failed:
        raise QualityCheckFailed(f"quality checks failed: {failed}")


def row_rule_report(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of every fail and warn rule on the four cleaned tables, all rows kept.

    ``cleaned`` maps each cleaned-table name to its rows computed without the
    fail-rule guard.
    """
    return reduce(DataFrame.unionByName, [rule_report(cleaned[t], TABLE_RULES[t], name)
                                          for t, (name, _) in REPORTED_TABLES.items()])


def quality_alerts(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Every record of the cleaned tables with each rule it breaks, for its owner to mend.

    Takes the same tables as :func:`row_rule_report` and lists the records
    counted there.  ``competitor`` completes the key of a quote.
    """
    def alerts(table: str, name: str, record: str) -> DataFrame:
        df = cleaned[table]
        competitor = F.col("competitor") if "competitor" in df.columns else F.lit(None).cast("string")
        return broken_rules(df, TABLE_RULES[table], name, F.col(record).alias("record_id"),
                            competitor.alias("competitor"))

    return reduce(DataFrame.unionByName, [alerts(t, *names) for t, names in REPORTED_TABLES.items()])
