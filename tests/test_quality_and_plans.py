"""Each check seen to pass and to fail; plan properties of the jobs."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martcraft import jobs
from martcraft.graph import TableGraph
from martcraft.plans import quality, refresh
from martcraft.plans.cleaning import clean_sales
from martcraft.sources.schemas import SOURCE_SCHEMAS
from martcraft.sources.tables import TableStore


def violations(spark, check, *tables):
    passes = [quality.TablePass(f"t{i}", df, keys) for i, (df, keys) in enumerate(tables)]
    found = check(*passes)
    return quality.measured(spark, passes).select(found.alias("v")).first()["v"]


def test_check_unique(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("c", 1), ("c", 1)], "k string, v int")
    assert violations(spark, quality.check_unique, (df, ("k",))) == 2
    assert violations(spark, quality.check_unique, (df, ("k", "v"))) == 1


@pytest.mark.parametrize("unregistered,total,expected", [(1, 100, 1), (1, 101, 0), (0, 0, 0)])
def test_check_share(spark, unregistered, total, expected):
    rows = [(i, i >= unregistered) for i in range(total)]
    df = spark.createDataFrame(rows, "id int, registered boolean")
    for keys in ((), ("id",)):
        assert violations(spark, lambda t: quality.check_share(t, ~F.col("registered"), 1), (df, keys)) == expected


@pytest.mark.parametrize("gap,expected", [("0.01", 0), ("0.02", 1)])
def test_check_totals(spark, gap, expected):
    a = spark.createDataFrame([(Decimal("10.00"),)], "revenue decimal(18,2)")
    b = spark.createDataFrame([(Decimal("10.00") + Decimal(gap),)], "revenue decimal(18,2)")
    assert violations(spark, quality.check_totals, (a, ()), (b, ())) == expected
    empty = spark.createDataFrame([], "revenue decimal(18,2)")
    assert violations(spark, quality.check_totals, (empty, ()), (empty, ("revenue",))) == 0


def test_row_checks(spark):
    df = spark.createDataFrame([("VIP", "Sul"), ("GOLD", None), (None, "Norte")],
                               "segment string, region string")
    assert violations(spark, lambda t: quality.check_values(t, "segment", ("VIP", "REGULAR")), (df, ())) == 1
    assert violations(spark, lambda t: quality.check_not_null(t, ("segment", "region")), (df, ("region",))) == 2
    assert violations(spark, quality.check_row_count, (df, ()), (df.limit(1), ("region",))) == 2


@pytest.fixture(scope="module")
def published(spark, sf0001, tmp_path_factory):
    g = TableGraph(spark, sf0001)
    store = TableStore(spark, str(tmp_path_factory.mktemp("published")), "r_checked")
    return store, lambda: refresh.published_tables({name: g.raw(name) for name in SOURCE_SCHEMAS}, store, sf0001)


def test_quality_report_fails_on_broken_tables(spark, published):
    tables = published[1]()
    tables["sales_detail"] = tables["sales_detail"].unionByName(tables["sales_detail"].limit(1))
    tables["daily_sales"] = tables["daily_sales"].withMetadata("units", {})
    report = {r["check"]: (r["violations"], r["status"]) for r in
              quality.quality_report(spark, tables).collect()}
    assert report["key_sales_detail"] == (1, "FAIL")
    assert report["detail_rows"] == (1, "FAIL")
    assert report["column_comments"] == (1, "FAIL")
    assert report["key_sales"] == (0, "PASS")
    with pytest.raises(quality.QualityCheckFailed):
        quality.raise_on_failed_checks(quality.quality_report(spark, tables).collect())


def test_quality_report_reads_each_published_table_once(spark, published):
    store, tables = published
    tables()
    before = {name: df.inputFiles() for name, df in tables().items()}
    plan = quality.quality_report(spark, tables())._jdf.queryExecution().optimizedPlan().toString()
    read = re.findall(r"Relation \[sale_id#|Relation \[[^\]]*\] parquet", plan)
    assert len(read) == len({*quality.TABLE_KEYS, *[mart for _, mart in quality.MARTS_WITH_REVENUE]})
    assert {name: df.inputFiles() for name, df in tables().items()} == before  # published tables stay as they are


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_sales", "sales_detail", "customer_segments",
                                  "product_ranking", "hourly_sales", "price_position",
                                  "approx_hourly_unique_customers", "rfm_scores"])
def test_no_python_in_plans(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_profile_reads_only_the_price_column(spark, sf0001):
    text = jobs.profile_numeric(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<unit_price:double>" in text


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    p = TableGraph(spark, sf0001)
    raw = p.raw("shop_sales")
    products = p.clean_products
    a = clean_sales(raw, products)
    b = clean_sales(raw.repartition(7, "loaded_at").sortWithinPartitions(F.rand(3)), products)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
