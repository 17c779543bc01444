"""Object-store settings and the analyses whose results are approximate or rank-based."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martcraft import jobs
from martcraft.graph import TableGraph
from martcraft.plans import analytics, marts
from martcraft.sources.object_store import MissingSetting, object_store_config, \
    object_store_options

# Made-up credentials for the test.
ENV = {"AWS_ACCESS_KEY_ID": "test-key", "AWS_SECRET_ACCESS_KEY": "test-secret",
       "SOURCE_BUCKET": "retail-raw", "AWS_ENDPOINT_URL": "http://localhost:9000",
       "SOURCE_PREFIX": "/landing/"}


def test_object_store_settings():
    config = object_store_config(ENV)
    assert config.source_uri == "s3a://retail-raw/landing"
    opts = config.hadoop_options()
    assert opts["fs.s3a.endpoint"] == "http://localhost:9000"
    assert opts["fs.s3a.path.style.access"] == "true"
    assert opts["fs.s3a.connection.ssl.enabled"] == "false"
    assert object_store_options(ENV) == opts


@pytest.mark.parametrize("missing", ["AWS_ACCESS_KEY_ID", "AWS_SECRET_ACCESS_KEY", "SOURCE_BUCKET"])
def test_object_store_missing_setting_raises(missing):
    env = {k: v for k, v in ENV.items() if k != missing}
    with pytest.raises(MissingSetting, match=missing):
        object_store_config(env)


def test_object_store_ingest_needs_its_settings(spark):
    with pytest.raises(MissingSetting, match="SOURCE_BUCKET"):
        jobs.object_store_ingest(spark, {k: v for k, v in ENV.items() if k != "SOURCE_BUCKET"})


def test_approx_unique_customers_within_error(spark, sf001):
    p = TableGraph(spark, sf001)
    approx = analytics.approx_hourly_unique_customers(p.clean_sales)
    exact = marts.hourly_sales(p.clean_sales)
    keys = ["sale_date", "hour", "channel"]
    joined = approx.join(exact, keys, "full_outer").collect()
    assert len(joined) == exact.count()
    for r in joined:
        true, est = r["unique_customers"], r["approx_unique_customers"]
        assert true is not None and est is not None
        if true <= 10:
            assert est == true
        else:
            assert abs(est - true) <= 0.05 * true


def test_segment_cut_calibration_within_allowed_positions(spark, sf001):
    got = jobs.segment_cut_calibration(spark, sf001).first()
    revenues = sorted(r["revenue"] for r in
                      TableGraph(spark, sf001).segmented_customers.select("revenue").collect())
    n = len(revenues)
    slack = max(1, int(0.005 * n))
    for cut, q in ((got["vip_cut"], 0.80), (got["top_tier_cut"], 0.30)):
        target = int(q * n)
        window = revenues[max(0, target - slack):target + slack + 1]
        assert cut in window
    assert got["vip_customers"] == sum(1 for v in revenues if v >= got["vip_cut"])
    assert got["regular_customers"] == sum(1 for v in revenues if v < got["top_tier_cut"])


def test_rfm_scores_cover_buyers_and_fifths(spark, sf0001):
    scores = jobs.rfm_scores(spark, sf0001)
    buyers = TableGraph(spark, sf0001).customer_sales.filter(F.col("sales_count") > 0).count()
    assert scores.count() == buyers
    counts = {r["r_score"]: r["count"] for r in scores.groupBy("r_score").count().collect()}
    assert set(counts) == {1, 2, 3, 4, 5} and max(counts.values()) - min(counts.values()) <= 1
