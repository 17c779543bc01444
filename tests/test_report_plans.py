"""Plans of whole jobs: no needless customer join, and hot customers and products split."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from martcraft import jobs
from martcraft.graph import TableGraph

WITHOUT_CUSTOMERS = ("sales_kpis", "filtered_sales_kpis", "revenue_by_day_channel", "revenue_by_channel", "avg_revenue_by_weekday",
                     "revenue_by_hour", "revenue_by_category", "top_products", "facet_counts", "sales_by_brand",
                     "ticket_by_channel")


@pytest.mark.parametrize("name", WITHOUT_CUSTOMERS)
def test_customers_are_not_read(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_name" not in plan and "registered_at" not in plan


def test_sales_detail_splits_hot_customers_and_products(spark, sf001):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        saved = ["clean_products", "clean_sales", "segmented_customers"]
        detail = TableGraph(spark, sf001, materialize=saved).sales_detail
        detail.collect()
        plan = detail._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        joins = re.findall(r"SortMergeJoin(?:\(skew=true\))? \[(\w+?)#[^\n]*", plan)
        split = re.findall(r"SortMergeJoin\(skew=true\) \[(\w+?)#", plan)
        assert sorted(joins) == sorted(split) == ["customer_id", "product_id"]
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_products_and_customers_are_split_without_adaptive_help(spark, sf001):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    plain = TableGraph(spark, sf001)
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        split = TableGraph(spark, sf001, enforce_rules=False, rows_per_split=100)
        for table, key, value in (("clean_sales", "product_id", "prd_00000000"), ("sales_detail", "customer_id", "cus_000000000")):
            tasks = (split.table(table).select(key, F.spark_partition_id().alias("task"))
                     .groupBy("task").agg(F.count_if(F.col(key) == value).alias("n")).filter("n > 0").collect())
            assert len(tasks) > 4 and max(r["n"] for r in tasks) < sum(r["n"] for r in tasks) / 2
            assert split.table(table).exceptAll(plain.table(table)).count() == 0
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["revenue_by_category", "top_products", "facet_counts", "sales_by_brand"])
def test_sales_are_folded_before_products_are_joined(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join LeftOuter"):].splitlines()[1]
    assert plan.count("Join") == 1 and re.search(r"Aggregate \[product_id", joined)


def test_distinct_sale_ids_are_counted_without_the_other_defects(spark, sf0001):
    plan = jobs.profile_defects(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    carried = re.findall(r"HashAggregate\(keys=\[sale_id[^\]]*\], functions=\[([^\]]*)\]", plan)
    assert carried and not any(carried)
