"""Streaming jobs: restarts neither lose nor repeat input, and results equal the batch reports."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from frames import tables_dir
from ordermill.sinks.warehouse import WarehouseTable, read_latest
from ordermill.streaming import jobs
from ordermill.tables import read_table


def folder(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ordermill-stream-"), name)


def drop_files(df, target: str, parts: int) -> None:
    """Write ``df`` into ``target`` as ``parts`` new files."""
    df.repartition(parts).write.mode("append").parquet(target)


def test_item_load_survives_restart(spark):
    items = read_table(spark, tables_dir("sf0.001"), "order_items")
    source, target, ckpt = folder("in"), folder("out"), folder("ckpt")
    first, second = items.randomSplit([0.5, 0.5], seed=3)
    drop_files(first, source, 3)
    jobs.start_item_load(spark, source, target, ckpt).awaitTermination()
    jobs.start_item_load(spark, source, target, ckpt).awaitTermination()
    drop_files(second, source, 3)
    jobs.start_item_load(spark, source, target, ckpt).awaitTermination()
    got = spark.read.parquet(target)
    assert got.count() == items.count()
    assert got.exceptAll(items).count() == 0 and items.exceptAll(got).count() == 0


def test_daily_counts_and_dedupe_streams(spark):
    tables = tables_dir("odd")
    orders = read_table(spark, tables, "shop_orders")
    source, ckpt = folder("orders"), folder("ckpt")
    target = WarehouseTable(path=folder("daily"))
    a, b = orders.randomSplit([0.5, 0.5], seed=1)
    drop_files(a, source, 2)
    jobs.start_daily_order_counts(spark, source, target, ckpt).awaitTermination()
    drop_files(b, source, 2)
    jobs.start_daily_order_counts(spark, source, target, ckpt).awaitTermination()
    want = orders.groupBy(F.to_date("order_date").alias("order_day")).agg(F.count("*").alias("orders"))
    got = read_latest(spark, target, "order_day").select("order_day", "orders")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0

    changes = read_table(spark, tables, "order_changes")
    src2, out2, ck2 = folder("c"), folder("o"), folder("k")
    drop_files(changes, src2, 4)
    jobs.start_change_dedupe(spark, src2, out2, ck2).awaitTermination()
    drop_files(changes.limit(50), src2, 1)
    jobs.start_change_dedupe(spark, src2, out2, ck2).awaitTermination()
    got = spark.read.parquet(out2)
    assert got.count() == changes.select("change_id").distinct().count()
    assert got.select("change_id").distinct().count() == got.count()


def test_hourly_revenue_accounts_for_every_line(spark):
    # Made-up orders, one an hour; order 0 has a placeholder date and arrives first.
    day = F.make_timestamp_ntz(*(F.lit(x) for x in (2014, 1, 1, 0, 0, 0)))
    orders = spark.range(40).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") == 0, F.lit("2099-12-31 00:00:00").cast("timestamp_ntz"))
        .otherwise(day + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("order_date"),
    )
    items = read_table(spark, tables_dir("sf0.001"), "order_items")
    items = items.where("order_item_id is not null").dropDuplicates(["order_item_id"]).limit(400)
    items = items.withColumn("order_item_order_id", (F.col("order_item_id") % 40).cast(items.schema["order_item_order_id"].dataType)).cache()
    source, target, ckpt = folder("lines"), folder("hourly"), folder("ckpt")
    for low, high in ((0, 20), (20, 39), (39, 40)):
        drop_files(items.where(F.col("order_item_order_id").between(low, high - 1)), source, 1)
        jobs.start_hourly_revenue(spark, source, orders, target, ckpt).awaitTermination()
    ahead = jobs.lines_dated_ahead(items, orders)
    assert {r.order_item_order_id for r in ahead.collect()} == {0}
    reported = spark.read.parquet(target)
    hours = reported.count()
    # The watermark is two hours behind the last order, so the last hours are still open.
    assert 35 <= hours < 39
    still_open = items.where(F.col("order_item_order_id") > hours).count()
    assert reported.agg(F.sum("lines")).first()[0] + still_open + ahead.count() == items.count()
