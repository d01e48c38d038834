"""Approximate summaries stay within their error bounds; samples are repeatable."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from frames import tables_dir
from ordermill.functions.tags import tag_set
from ordermill.operators.sketches import frequent_items, stratified_sample
from ordermill.plans import estimates
from ordermill.tables import read_table


def test_frequent_items_bound(spark):
    rng = random.Random(11)
    values = [("hot",) if rng.random() < 0.3 else (f"v{rng.randint(0, 5000)}",) for _ in range(40_000)]
    df = spark.createDataFrame(values, "x string").repartition(8)
    capacity = 50
    got = {r.item: r["count"] for r in frequent_items(df, "x", capacity).collect()}
    exact = {}
    for (v,) in values:
        exact[v] = exact.get(v, 0) + 1
    bound = len(values) / (capacity + 1)
    assert got["hot"] <= exact["hot"] and exact["hot"] - got["hot"] <= bound
    for item, est in got.items():
        assert est <= exact[item] and exact[item] - est <= bound


def test_approx_top_tags_bound(spark):
    tables = tables_dir("sf0.01")
    got = {r.tag: r.posts for r in estimates.approx_top_tags(spark, tables).collect()}
    posts = read_table(spark, tables, "question_posts")
    n = posts.count()
    exact = {r.tag: r.c for r in posts.select(F.explode(tag_set("tags")).alias("tag")).groupBy("tag").agg(F.count("*").alias("c")).collect()}
    c20 = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.005 * n
        assert exact[tag] >= c20 - 0.005 * n
    for tag, c in exact.items():
        if c > c20 + 0.005 * n:
            assert tag in got


def test_approx_distinct_customers_bound(spark):
    tables = tables_dir("sf0.01")
    got = {r.order_day: r.customers for r in estimates.approx_daily_distinct_customers(spark, tables).collect()}
    orders = read_table(spark, tables, "shop_orders")
    exact = {r.d: r.c for r in orders.groupBy(F.to_date("order_date").alias("d")).agg(F.count_distinct("order_customer_id").alias("c")).collect()}
    assert got.keys() == exact.keys()
    off = [abs(got[d] - exact[d]) / max(exact[d], 1) for d in exact]
    assert all(o <= 0.25 for o in off)
    assert sum(o <= 0.10 for o in off) >= 0.95 * len(off)
    assert all(got[d] == 0 for d in exact if exact[d] == 0)


def test_stratified_sample(spark):
    tables = tables_dir("sf0.01")
    a = estimates.stratified_order_sample(spark, tables, seed=1)
    b = estimates.stratified_order_sample(spark, tables, seed=1)
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())
    orders = read_table(spark, tables, "shop_orders")
    stratum = F.nullif(F.upper(F.trim("order_status")), F.lit(""))
    sizes = {r.s: r.n for r in orders.groupBy(stratum.alias("s")).agg(F.count("*").alias("n")).collect()}
    kept = {r.s: r.n for r in a.groupBy(stratum.alias("s")).agg(F.count("*").alias("n")).collect()}
    for s, n in sizes.items():
        if s == "SUSPECTED_FRAUD":
            assert kept.get(s, 0) == n
        else:
            assert abs(kept.get(s, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 2
    assert a.count() == a.select("order_id").distinct().count()


def test_stratified_sample_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    one = stratified_sample(df.coalesce(1), "k", F.lit("x"), {}, 0.2, seed=9)
    many = stratified_sample(df.repartition(7), "k", F.lit("x"), {}, 0.2, seed=9)
    assert sorted(r.k for r in one.collect()) == sorted(r.k for r in many.collect())
