"""Jobs that keep stored order tables in shape: refresh a report after a load, move old orders to an archive.

Both touch only what they must, and both can be stopped at any point and run
again: a repeated run finds what the stopped one did and completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.time import calendar_day
from ordermill.operators.joins import ITEM_KEY, ITEM_ORDER_KEY, ORDER_KEY, join_orders_items
from ordermill.plans.order_analytics import usd_revenue_by_day
from ordermill.session import cut_lineage, scratch_path
from ordermill.sinks.warehouse import WarehouseTable, append, append_changes, exists, overwrite, read
from ordermill.tables import read_table

#: Day that the order system enters for an unknown date of the past.
UNKNOWN_DAY = "1970-01-01"


def refresh_daily_revenue(orders: DataFrame, items: DataFrame, loaded: DataFrame, report: WarehouseTable, run: int) -> None:
    """Bring the stored daily revenue report up to date after ``loaded`` was added to ``items``.

    Only days for which ``loaded`` has a line are computed again, from all their
    lines.  ``report`` is a change table with a row per ``order_day`` (null dates
    form one day), read with :func:`~ordermill.sinks.warehouse.read_latest`: the
    rows of these days are replaced, and ``last_run`` names the ``run`` that did
    so.  Run numbers grow; a run that is repeated changes nothing.
    """
    dated = orders.select(ORDER_KEY, "order_date", calendar_day("order_date").alias("day"))
    keys = loaded.select(F.col(ITEM_ORDER_KEY).alias(ORDER_KEY)).where(F.col(ORDER_KEY).isNotNull()).distinct()
    touched = cut_lineage(dated.join(keys, ORDER_KEY, "left_semi").select(F.col("day").alias("touched")).distinct())
    # One row per calendar day, so small however much was loaded.
    again = dated.join(F.broadcast(touched), F.col("day").eqNullSafe(F.col("touched")), "left_semi").drop("day")
    lines = join_orders_items(again, items).dropDuplicates([ITEM_ORDER_KEY, ITEM_KEY])
    append_changes(usd_revenue_by_day(lines).withColumn("last_run", F.lit(run)), report, "order_day", run)


def _append_new(spark: SparkSession, rows: DataFrame, table: WarehouseTable, key: str) -> None:
    """Append the rows whose key the table lacks, creating it if it is missing."""
    if exists(spark, table):
        rows = rows.join(read(spark, table).select(key), key, "left_anti").select(rows.columns)
        if rows.isEmpty():
            return
    append(rows, table)


def _remove(spark: SparkSession, table: WarehouseTable, column: str, keys: DataFrame) -> None:
    """Rewrite the table without the rows whose ``column`` is in ``keys``; leave it alone if there are none."""
    rows = read(spark, table)
    found = rows[column] == keys[keys.columns[0]]
    if not rows.join(keys, found, "left_semi").isEmpty():
        overwrite(rows.join(keys, found, "left_anti"), table, reads_target=True)


def archive_old_orders(
    spark: SparkSession, orders: WarehouseTable, items: WarehouseTable, archive: WarehouseTable, cutoff: str
) -> None:
    """Move orders dated before ``cutoff``, with all their item rows, to the tables ``orders`` and ``order_items`` of ``archive``.

    Orders without a date, or with the placeholder for an unknown one, stay.
    Item rows that arrive after their order was archived follow it in the next
    run.  Rows are removed only once the archive has them, so a stopped run loses
    nothing and the next one completes it.  For this the archive takes each order
    and each line key in one run only: a line delivered once more after it was
    archived is removed as a repetition.
    """
    old_orders, old_items = archive.child("orders"), archive.child("order_items")
    known = F.col("order_date").isNotNull() & (calendar_day("order_date") != F.lit(UNKNOWN_DAY).cast("date"))
    old = read(spark, orders).where(known & (F.col("order_date") < F.lit(cutoff).cast("timestamp_ntz")))
    _append_new(spark, old, old_orders, ORDER_KEY)
    archived = read(spark, old_orders).select(F.col(ORDER_KEY).alias("archived"))
    live = read(spark, items)
    _append_new(spark, live.join(archived, live[ITEM_ORDER_KEY] == archived["archived"], "left_semi"), old_items, ITEM_KEY)
    _remove(spark, items, ITEM_ORDER_KEY, archived)
    _remove(spark, orders, ORDER_KEY, archived)


def order_archive_move(spark: SparkSession, tables_dir: str, cutoff: str = "2022-01-01 00:00:00") -> DataFrame:
    """Where each order and item row is after the archive job ran twice, and how often."""
    root = WarehouseTable(path=scratch_path(spark, "order_archive_move"))
    live, archive = root.child("live"), root.child("archive")
    append(read_table(spark, tables_dir, "shop_orders"), live.child("orders"))
    append(read_table(spark, tables_dir, "order_items"), live.child("order_items"))
    for _ in range(2):
        archive_old_orders(spark, live.child("orders"), live.child("order_items"), archive, cutoff)
    counts = None
    for place, tables in (("live", live), ("archive", archive)):
        for name, table, key in (("shop_orders", "orders", ORDER_KEY), ("order_items", "order_items", ITEM_KEY)):
            rows = read(spark, tables.child(table)).groupBy(F.col(key).alias("row_id")).agg(F.count(F.lit(1)).alias("row_count"))
            rows = rows.select(F.lit(name).alias("table_name"), "row_id", F.lit(place).alias("place"), "row_count")
            counts = rows if counts is None else counts.unionByName(rows)
    return counts
