"""Operators against brute-force Python versions, on rows built here."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martcraft.operators.catalogue import fill_unregistered, flag_catalogue, flag_low_quotes
from martcraft.operators.dedup import keep_first
from martcraft.operators.joins import hot_keys, skew_safe_left_join
from martcraft.operators.outliers import flag_above_sigma, limit_of, moments, sigma_limit
from martcraft.operators.rank import global_rank, rank_within
from martcraft.operators.rules import RuleViolation, enforce, not_null, positive, \
    raise_on_failures, rule_report
from martcraft.operators.topk import top_k


def test_keep_first_survivor_ignores_input_order(spark):
    rows = [("a", 2, "x"), ("a", 1, "y"), ("a", 1, "b"), ("b", None, "z"), ("b", 5, None),
            (None, 3, "n"), (None, 1, "m")]
    expected = {("a", 1, "b"), ("b", 5, None), (None, 1, "m")}
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "k string, o int, t string").repartition(3)
        got = {tuple(r) for r in keep_first(df, ["k"], ["o"]).collect()}
        assert got == expected


def test_keep_first_hot_key_collapses_to_one_row(spark):
    rows = [("hot", i % 97, f"v{i}") for i in range(3000)] + [("cold", 1, "c")]
    df = spark.createDataFrame(rows, "k string, o int, t string").repartition(8)
    got = {r["k"]: (r["o"], r["t"]) for r in keep_first(df, ["k"], ["o"]).collect()}
    assert got == {"hot": (0, "v0"), "cold": (1, "c")}


def brute_rank(rows, key):
    ordered = sorted(rows, key=key)
    return {r[0]: i + 1 for i, r in enumerate(ordered)}


def test_global_rank_matches_sorting(spark):
    rng = random.Random(7)
    # a third of the rows share one value, so ties decide most positions
    rows = [(f"id{i:05d}", 0 if i % 3 == 0 else rng.randint(1, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(7)
    got = {r["id"]: r["rank"] for r in
           global_rank(df, [F.col("v").desc(), F.col("id").asc()], "rank").collect()}
    assert got == brute_rank(rows, lambda r: (-r[1], r[0]))


def test_global_rank_empty_frame(spark):
    df = spark.createDataFrame([], "id string, v int")
    assert global_rank(df, [F.col("v").desc(), F.col("id")], "rank").count() == 0


def test_rank_within_groups(spark):
    rng = random.Random(3)
    rows = [(f"p{i:04d}", "big" if i % 2 else rng.choice(["a", "b", None]), rng.randint(0, 9))
            for i in range(600)]
    df = spark.createDataFrame(rows, "id string, g string, v int").repartition(5)
    got = {r["id"]: r["r"] for r in
           rank_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "r").collect()}
    want = {}
    for g in {r[1] for r in rows}:
        want.update(brute_rank([r for r in rows if r[1] == g], lambda r: (-r[2], r[0])))
    assert got == want


def test_top_k_positions_and_ties(spark):
    rows = [("c", 5), ("a", 5), ("b", 9), ("d", 1)]
    df = spark.createDataFrame(rows, "id string, v int")
    got = [tuple(r) for r in top_k(df, [F.col("v").desc(), F.col("id")], 3).collect()]
    assert got == [(1, "b", 9), (2, "a", 5), (3, "c", 5)]


@pytest.mark.parametrize("values,flagged", [
    ([10.0] * 10 + [1000.0], [1000.0]),
    ([10.0] * 9 + [1000.0], []),
    ([], []),
    ([5.0], []),
])
def test_flag_above_sigma(spark, values, flagged):
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r["p"] for r in flag_above_sigma(df, "p", "s").filter("s").collect()]
    assert got == flagged


def test_outlier_limit_is_exact_in_any_partitioning(spark):
    # Made-up prices; the last case has one price only, which must not exceed its own mean.
    for prices in ([0.1 * i for i in range(1, 400)] + [99999.99] * 3, [1234567.89, 0.01], [5.15] * 999):
        df = spark.createDataFrame([(p, i % 7) for i, p in enumerate(prices)], "p double, day int")
        limits = {sigma_limit(df.repartition(n), "p").first()["limit"] for n in (1, 3, 8)}
        limits.add(limit_of(moments(df, "p", "day")).first()["limit"])
        exact = [Decimal(p).quantize(Decimal("0.01")) for p in prices]
        assert len(limits) == 1
        assert limits.pop() == pytest.approx(float(statistics.mean(exact)) + 3 * float(statistics.stdev(exact)), abs=1e-4)


def test_enforce_raises_only_on_broken_rows(spark):
    rules = [not_null("id_not_null", "id"), positive("price_positive", "price")]
    good = spark.createDataFrame([("a", 1.0)], "id string, price double")
    assert enforce(good, rules, "t").count() == 1
    bad = spark.createDataFrame([("a", 1.0), ("b", None)], "id string, price double")
    with pytest.raises(Exception, match="price_positive"):
        enforce(bad, rules, "t").collect()
    with pytest.raises(RuleViolation):
        raise_on_failures(bad, rules, "t")


def test_rule_report_counts_null_as_violation(spark):
    rules = [not_null("id_not_null", "id"), positive("price_positive", "price")]
    df = spark.createDataFrame([("a", 1.0), (None, 0.0), ("c", None)], "id string, price double")
    got = {r["rule"]: (r["violations"], r["rows_checked"]) for r in
           rule_report(df, rules, "t").collect()}
    assert got == {"id_not_null": (1, 3), "price_positive": (2, 3)}


def test_skew_safe_left_join_equals_plain_join(spark):
    facts = [(f"f{i}", "hot" if i % 3 == 0 else f"k{i % 17}", i) for i in range(3000)]
    facts += [("fn", None, -1), ("fu", "unknown", -2)]
    fact = spark.createDataFrame(facts, "fid string, key string, v int").repartition(6)
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(17)],
                                "key string, label string")
    hot = {r["key"]: r["_salts"] for r in hot_keys(fact, "key", 200).collect()}
    assert hot == {"hot": 5}
    got = skew_safe_left_join(fact, dim, "key", "fid", 200, strategy="salt")
    want = fact.join(dim, "key", "left")
    assert got.count() == len(facts)
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_skew_safe_join_salts_when_adaptive_splitting_is_off(spark):
    fact = spark.createDataFrame([("f1", "a"), ("f2", "a"), ("f3", "b")], "fid string, key string")
    dim = spark.createDataFrame([("a", 1)], "key string, x int")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        got = skew_safe_left_join(fact, dim, "key", "fid", 0.1, 1)
        assert sorted(tuple(r) for r in got.collect()) == [("a", "f1", 1), ("a", "f2", 1),
                                                           ("b", "f3", None)]
        assert "_salt" in got._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def test_adaptive_strategy_splits_a_hot_key(spark):
    rows = [(f"f{i}", "hot" if i % 3 == 0 else f"k{i % 500}", i) for i in range(30000)]
    fact = spark.createDataFrame(rows, "fid string, key string, v int").repartition(8)
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(500)],
                                "key string, label string").repartition(8)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = skew_safe_left_join(fact, dim, "key", "fid", strategy="adaptive")
        assert len(joined.collect()) == len(rows)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan and "skew=true" in plan
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_catalogue_operators(spark):
    products = spark.createDataFrame(
        [("p1", Decimal("5.15"), dt.datetime(2025, 1, 2)), ("p2", Decimal("9.00"), None)],
        "product_id string, current_price decimal(10,2), listed_at timestamp")
    sales = spark.createDataFrame(
        [("s1", "p1", dt.datetime(2025, 1, 2)), ("s2", "p1", dt.datetime(2025, 1, 1)),
         ("s3", "p2", dt.datetime(2025, 1, 1)), ("s4", "p9", dt.datetime(2025, 1, 1))],
        "sale_id string, product_id string, sold_at timestamp")
    got = {r["sale_id"]: (r["product_registered"], r["sold_before_listing"], r["sold_after_listing"])
           for r in flag_catalogue(sales, products).collect()}
    assert got == {"s1": (True, False, True), "s2": (True, True, False),
                   "s3": (False, False, True), "s4": (False, False, True)}
    quotes = spark.createDataFrame([("p1", Decimal("3.09")), ("p1", Decimal("3.08")),
                                    ("p9", Decimal("0.01"))],
                                   "product_id string, competitor_price decimal(10,2)")
    flags = [r["suspect_price"] for r in
             flag_low_quotes(quotes, products, Decimal("0.60")).orderBy("competitor_price").collect()]
    assert sorted(flags) == [False, False, True]
    filled = fill_unregistered(spark.createDataFrame(
        [(None, "Cat", None, None)],
        "product_name string, category string, brand string, price_band string")).first()
    assert tuple(filled) == ("Unregistered product", "Cat", "Unregistered", "Unregistered")
