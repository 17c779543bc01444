"""Ingestion, the full refresh and versioned table replacement."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martcraft import jobs
from martcraft.graph import TableGraph
from martcraft.plans import refresh
from martcraft.plans.contracts import TABLE_CONTRACTS
from martcraft.plans.quality import QualityCheckFailed
from martcraft.sources.lookup import BRAZILIAN_STATES, state_lookup
from martcraft.sources.readers import SchemaMismatch, read_source
from martcraft.sources.schemas import SHOP_SALES, SOURCE_SCHEMAS
from martcraft.sources.tables import TableStore


def test_store_keeps_previous_table_when_a_write_fails(spark, tmp_path):
    root = str(tmp_path / "wh")
    TableStore(spark, root, "t_keep", "run1").replace("x", spark.range(3))
    TableStore(spark, root, "t_keep", "run2").replace("x", spark.range(5))
    failing = spark.range(5).filter(
        F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.lit(True)))
    with pytest.raises(Exception):
        TableStore(spark, root, "t_keep", "run3").replace("x", failing)
    assert spark.table("t_keep.x").count() == 5
    assert sorted(p.name for p in (tmp_path / "wh" / "t_keep" / "x").iterdir()) == ["run1", "run2"]


def test_store_takes_over_new_columns_and_comments(spark, tmp_path):
    root = str(tmp_path / "wh")
    TableStore(spark, root, "t_new", "run1").replace("x", spark.range(3))
    wider = spark.range(4).withColumn("name", F.lit("n")).withMetadata("name", {"comment": "a name"})
    TableStore(spark, root, "t_new", "run2").replace("x", wider)
    table = spark.table("t_new.x")
    assert table.columns == ["id", "name"] and table.filter("name = 'n'").count() == 4
    assert table.schema["name"].metadata["comment"] == "a name"


def test_a_stop_at_any_moment_leaves_a_readable_table(spark, tmp_path):
    root = str(tmp_path / "wh")
    TableStore(spark, root, "t_stop").replace("x", spark.range(3), source="a")

    class Stopping:
        """The session, until it was asked for ``left`` more statements."""

        def __init__(self, left):
            self.left = left

        def __getattr__(self, name):
            return getattr(spark, name)

        def sql(self, text):
            if not self.left:
                raise KeyboardInterrupt
            self.left -= 1
            return spark.sql(text)

    seen = set()
    for statements in range(4):
        store = TableStore(spark, root, "t_stop")
        store.spark = Stopping(statements)
        new = spark.range(5).select(F.lit(str(statements)).alias("name"), "id")
        try:
            store.replace("x", new, source="b")
        except KeyboardInterrupt:
            pass
        table = TableStore(spark, root, "t_stop")
        rows = (tuple(table.read("x").columns), table.read("x").count())
        assert rows in {(("id",), 3), (("name", "id"), 5)}
        seen.add((rows[1], table.source_of("x")))
    assert seen == {(3, "a"), (3, None), (5, None), (5, "b")}


def test_segments_are_clustered_by_both_columns(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), "r_curve")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")     # keep the small table spread over several files
    try:
        store.replace("customer_segments", TableGraph(spark, sf001).segmented_customers, TABLE_CONTRACTS["customer_segments"])
    finally:
        spark.conf.set(key, "true")
    ranges = store.read("customer_segments").groupBy(F.input_file_name()).agg(
        *[f(c).alias(f"{c}_{n}") for c in ("segment", "region") for n, f in (("from", F.min), ("to", F.max))]).collect()
    for column, value in (("region", "Sul"), ("segment", "VIP")):
        skipped = [r for r in ranges if not r[f"{column}_from"] <= value <= r[f"{column}_to"]]
        assert len(skipped) >= len(ranges) / 3


def test_bloom_filters_skip_row_groups(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), "r_bloom")
    sales = TableGraph(spark, sf001).clean_sales
    store.replace("clean_sales", sales, TABLE_CONTRACTS["clean_sales"])
    low, high = sales.agg(F.min("sale_id"), F.max("sale_id")).first()
    absent = next(f"{low}{i}" for i in range(9) if low < f"{low}{i}" < high)   # within the range, but no sale has it

    def rows_read(value):
        found = store.read("clean_sales").filter(F.col("sale_id") == value)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan()
        return plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    assert rows_read(absent) == 0 < rows_read(high)


def test_ingest_copies_sources_unchanged(spark, sf0001, tmp_path):
    counts = {r["table_name"]: r["rows"] for r in
              jobs.ingest_sources(spark, sf0001, str(tmp_path / "wh")).collect()}
    for name in ("shop_sales", "shop_products", "shop_customers", "competitor_quotes"):
        source = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table = spark.table(f"retail_raw.{name}")
        assert counts[name] == source.count()
        assert table.exceptAll(source).count() == 0 and source.exceptAll(table).count() == 0


def test_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "bad.parquet")
    spark.range(3).withColumnRenamed("id", "sale_id").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_source(spark, path, SHOP_SALES, "shop_sales")


def test_state_lookup_matches_the_table(spark, sf0001):
    table = {tuple(r) for r in spark.read.parquet(f"{sf0001}/br_states.parquet").collect()}
    assert table == set(BRAZILIAN_STATES)


def _raw(spark, source_dir):
    p = TableGraph(spark, source_dir)
    return {name: p.raw(name) for name in SOURCE_SCHEMAS}


def test_refresh_writes_all_tables_then_reports(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), "r_full")
    results, report = refresh.refresh_all(spark, _raw(spark, sf0001), store,
                                          raise_on_failed_checks=False)
    assert [r.table for r in results] == [
        "clean_products", "clean_customers", "clean_sales", "clean_competitor_prices",
        "customer_segments", "daily_sales", "product_sales", "customer_sales",
        "product_ranking", "hourly_sales", "price_position", "sales_detail"]
    p = TableGraph(spark, sf0001)
    for r in results:
        expected = p.table(r.table)
        written = spark.table(f"r_full.{r.table}")
        assert r.rows == expected.count()
        assert written.exceptAll(expected).count() == 0
    checks = {r["check"]: r["violations"] for r in report}
    assert len(checks) == 18 and checks["column_comments"] == 0
    # a rerun gives identical tables
    before = {r.table: spark.table(f"r_full.{r.table}").collect() for r in results}
    store2 = TableStore(spark, str(tmp_path / "wh"), "r_full")
    refresh.refresh_all(spark, _raw(spark, sf0001), store2, raise_on_failed_checks=False)
    for name, rows in before.items():
        assert sorted(map(tuple, spark.table(f"r_full.{name}").collect()), key=str) == \
            sorted(map(tuple, rows), key=str)


def test_refresh_raises_after_writing_when_a_check_fails(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), "r_fail")
    with pytest.raises(QualityCheckFailed):
        refresh.refresh_all(spark, _raw(spark, sf0001), store)
    assert spark.table("r_fail.sales_detail").count() > 0


def test_fail_rule_stops_before_replacing(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    refresh.refresh_all(spark, _raw(spark, sf0001), TableStore(spark, root, "r_stop"),
                        raise_on_failed_checks=False)
    kept = {n: spark.table(f"r_stop.{n}").count() for n in ("clean_products", "clean_sales")}
    raw = _raw(spark, sf0001)
    # a made-up broken delivery: one sale with a non-positive quantity
    bad = spark.createDataFrame([("sal_broken", dt.datetime(2025, 8, 1), "cus_000000001",
                                  "prd_00000001", "online", 0, 10.0, dt.datetime(2025, 8, 2))],
                                SHOP_SALES)
    raw["shop_sales"] = raw["shop_sales"].unionByName(bad)
    with pytest.raises(Exception, match="quantity_positive"):
        refresh.refresh_all(spark, raw, TableStore(spark, root, "r_stop"))
    assert spark.table("r_stop.clean_sales").count() == kept["clean_sales"]
    assert spark.table("r_stop.clean_sales").filter(F.col("sale_id") == "sal_broken").count() == 0


def test_inline_lookup_has_27_states(spark):
    assert state_lookup(spark).count() == 27


def test_published_detail_files_cover_narrow_date_ranges(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), "r_layout")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")     # keep the small table spread over several files
    try:
        refresh.publish_marts(spark, TableGraph(spark, sf0001), store)
    finally:
        spark.conf.set(key, "true")
    ranges = (spark.table("r_layout.sales_detail")
              .groupBy(F.input_file_name().alias("f"))
              .agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
              .orderBy("lo", "hi").collect())
    assert len(ranges) > 1
    for before, after in zip(ranges, ranges[1:]):
        assert after["lo"] >= before["hi"]


def test_cluster_needs_a_chosen_warehouse():
    """Any warehouse folder counts as chosen, also the one of that name in the working folder."""
    def session(master, folder):
        return SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf={"spark.sql.warehouse.dir": folder},
                               sql=lambda text: None)

    default = f"file:{os.path.abspath('spark-warehouse')}"
    assert jobs._store(session("yarn", default), "retail", None).location("x").startswith(f"{default}/retail/x/")


def test_rows_written_out_of_sight_stop_the_replacement(spark, tmp_path):
    root = tmp_path / "wh"
    TableStore(spark, str(root), "t_sight", "run1").replace("x", spark.range(3))

    class Elsewhere:
        """The session of a machine that does not see the files of its executors."""

        def __getattr__(self, name):
            if name == "read":
                for part in (root / "t_sight" / "x" / "run2").glob("part-*"):
                    part.unlink()
            return getattr(spark, name)

    store = TableStore(spark, str(root), "t_sight", "run2")
    store.spark = Elsewhere()
    with pytest.raises(RuntimeError, match="0 of 5 rows"):
        store.replace("x", spark.range(5))
    assert spark.table("t_sight.x").count() == 3


@pytest.fixture(scope="module")
def small_shop(spark, tmp_path_factory):
    """A source folder with one product, customer and quote, and two sales."""
    at, folder = dt.datetime(2025, 1, 2), tmp_path_factory.mktemp("small_shop")
    rows = {"shop_sales": [(i, at, "c1", "p1", "online", 2, 10.0, at) for i in ("s1", "s2")],
            "shop_products": [("p1", "Lamp", "Home", "Lux", 10.0, at)],
            "shop_customers": [("c1", "Ana Lima", "SP", "Brasil", at)],
            "competitor_quotes": [("p1", "Other shop", 9.0, "2025-01-02 10:00:00")],
            "br_states": BRAZILIAN_STATES}
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job, rows", [
    ("clean_competitor_prices", 1),
    ("clean_products", 1),
    ("clean_customers", 1),
    ("clean_sales", 2),
    ("customer_sales", 1),
    ("daily_sales", 1),
    ("customer_segments", 1),
    ("hourly_sales", 1),
    ("ingest_sources", 4),
    ("product_sales", 1),
    ("price_position", 1),
    ("product_ranking", 1),
    ("publish_cleaned_tables", 4),
    ("publish_marts", 8),
    ("quality_report", 18),
    ("published_data_catalogue", None),
    ("refresh_all", 12),
    ("repair_sale_customers", 0),
    ("sales_metric_cube", None),
    ("sales_detail", 2),
])
def test_table_jobs_run_on_a_cluster_with_the_default_warehouse(spark, small_shop, tmp_path, monkeypatch, job, rows):
    monkeypatch.chdir(tmp_path)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    found = getattr(jobs, job)(spark, small_shop, root=str(tmp_path / "spark-warehouse")).count()
    assert found == rows if rows is not None else found > 0
