"""Analyses for marketing, pricing and planning, and the sales tables prepared for others."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martcraft import jobs
from martcraft.plans import insights_sql


@pytest.mark.parametrize("name", ["customer_facet_counts", "pricing_facet_counts", "competitor_comparison",
                                  "segment_entry_dates", "products_bought_together", "product_recommendations"])
def test_analysis_matches_sql(spark, sf001, against_sql, name):
    against_sql(getattr(jobs, name)(spark, sf001), getattr(insights_sql, f"{name.upper()}_SQL"), sf001)


def test_written_cube_matches_sql_and_is_described(spark, sf001, against_sql, tmp_path):
    cube = jobs.sales_metric_cube(spark, sf001, str(tmp_path))
    against_sql(cube, insights_sql.SALES_METRIC_CUBE_SQL, sf001)
    assert all(f.metadata.get("comment") for f in cube.schema.fields)


def test_repaired_sales_keep_every_sale(spark, sf001, against_sql, tmp_path):
    unknown = jobs.repair_sale_customers(spark, sf001, str(tmp_path))
    against_sql(unknown, insights_sql.REPAIR_SALE_CUSTOMERS_SQL, sf001)
    repaired, sales = spark.table("retail.repaired_sales"), jobs.clean_sales(spark, sf001)
    delivered = repaired.withColumn("customer_id", F.col("delivered_customer_id")).select(*sales.columns)
    assert delivered.exceptAll(sales).count() == 0 and sales.exceptAll(delivered).count() == 0
    changed = repaired.filter("customer_id != delivered_customer_id")
    assert changed.count() == unknown.filter("matched_customer_id is not null").agg(F.sum("sales_count")).first()[0] > 0


def test_anonymised_sales_have_one_key_per_buyer(spark, sf001, tmp_path):
    public, detail = jobs.anonymised_sales(spark, sf001, str(tmp_path)), jobs.sales_detail(spark, sf001)
    shared = [c for c in public.columns if c != "buyer_key"]
    assert public.select(shared).exceptAll(detail.select(shared)).count() == 0
    pairs = public.join(detail.select("sale_id", "customer_id"), "sale_id").select("buyer_key", "customer_id")
    n, keys, buyers, both = pairs.agg(F.count("*"), F.count_distinct("buyer_key"), F.count_distinct("customer_id"),
                                      F.count_distinct("buyer_key", "customer_id")).first()
    assert n == detail.count() and keys == buyers == both


def test_alerts_list_what_the_rule_report_counts(spark, odd_dir):
    report = {(r["table_name"], r["rule"], r["severity"]): r["violations"]
              for r in jobs.row_rule_report(spark, odd_dir).collect() if r["violations"]}
    alerts = jobs.quality_alerts(spark, odd_dir).groupBy("table_name", "rule", "severity").count().collect()
    assert {tuple(r)[:3]: r["count"] for r in alerts} == report


def test_cleaned_tables_have_one_row_per_key(spark, sf0001, tmp_path):
    keys = {"clean_products": ("shop_products", ["product_id"]), "clean_customers": ("shop_customers", ["customer_id"]),
            "clean_sales": ("shop_sales", ["sale_id"]),
            "clean_competitor_prices": ("competitor_quotes", ["product_id", "competitor"])}
    got = {r["table_name"]: (r["source_rows"], r["rows"])
           for r in jobs.publish_cleaned_tables(spark, sf0001, str(tmp_path)).collect()}
    raw = {table: spark.read.parquet(f"{sf0001}/{source}.parquet").select(key) for table, (source, key) in keys.items()}
    assert got == {table: (df.count(), df.distinct().count()) for table, df in raw.items()}
