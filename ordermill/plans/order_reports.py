"""Reports over orders joined to their items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import as_money, to_usd
from ordermill.functions.status import recode_status
from ordermill.functions.time import calendar_day, epoch_seconds
from ordermill.operators.aggregates import count_where, daily_orders_and_revenue, daily_row_count
from ordermill.operators.filters import filter_any_null
from ordermill.operators.joins import distinct_lines, full_join_orders_items, join_orders_items
from ordermill.operators.ranking import sort_rows
from ordermill.session import stored
from ordermill.tables import read_table


def _orders_items(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_items")


def daily_orders_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw order_date: distinct orders and the exact sum of unit prices, by date (null first)."""
    orders, items = _orders_items(spark, tables_dir)
    joined = join_orders_items(orders, items)
    return sort_rows(daily_orders_and_revenue(joined), "order_date")


def daily_joined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined order-item rows per raw order_date value."""
    orders, items = _orders_items(spark, tables_dir)
    return daily_row_count(join_orders_items(orders, items).select("order_date"))


def day_report(lines: DataFrame) -> DataFrame:
    """Joined rows, distinct orders and revenue of each calendar day from order lines; null dates are one day."""
    return lines.groupBy(calendar_day("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_distinct("order_id").alias("daily_orders_count"),
        F.sum(as_money("order_item_product_price", 18)).cast("double").alias("daily_orders_revenue"),
    )


def order_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report from order lines that are joined once and stored by column."""
    return day_report(stored(join_orders_items(*_orders_items(spark, tables_dir)), "order_lines"))


def order_load_side_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input, join and Waiting-status counts of the warehouse load, as one row.

    The item and order counts are scalar subqueries (global aggregates that
    Parquet answers from metadata); the joined counts come from one aggregate
    over the join.
    """
    orders, items = _orders_items(spark, tables_dir)
    joined = join_orders_items(orders.select("order_id", "order_status"), items.select("order_item_order_id"))
    status = recode_status("order_status")
    joined_counts = count_where(
        joined.select(status.alias("s")),
        waiting_equal_rows=F.col("s") == F.lit("Waiting"),
        waiting_match_rows=F.col("s").rlike("Waiting"),
    ).withColumnRenamed("rows", "joined_rows")
    item_rows = items.agg(F.count(F.lit(1))).scalar()
    order_rows = orders.agg(F.count(F.lit(1))).scalar()
    return joined_counts.select(
        item_rows.alias("items_rows"),
        order_rows.alias("orders_rows"),
        "joined_rows",
        "waiting_equal_rows",
        "waiting_match_rows",
    )


def status_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its recoded status (PROCESSING becomes Waiting)."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return orders.select(
        "order_id", "order_status", recode_status("order_status").alias("order_status_updated")
    )


def items_in_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item row with its subtotal in USD next to the INR value."""
    items = read_table(spark, tables_dir, "order_items")
    return items.select(
        "order_item_id",
        "order_item_subtotal",
        to_usd("order_item_subtotal").alias("order_item_subtotal_USD"),
    )


def order_date_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its date as whole epoch seconds, wall clock read as UTC."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return orders.select("order_id", "order_date", epoch_seconds("order_date").alias("order_date_epoch"))


def joined_rows_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined, recoded order lines that have a null in any of their eleven columns."""
    orders, items = _orders_items(spark, tables_dir)
    joined = join_orders_items(orders, items).withColumn(
        "order_status_updated", recode_status("order_status")
    )
    return filter_any_null(joined)


def full_extract_preview(spark: SparkSession, tables_dir: str, rows: int = 22) -> DataFrame:
    """The first rows of the full order-item join by order_id then order_item_id, nulls last."""
    orders, items = _orders_items(spark, tables_dir)
    full = full_join_orders_items(orders, items)
    return full.orderBy(F.asc_nulls_last("order_id"), F.asc_nulls_last("order_item_id")).limit(rows)


def order_items_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order item line; repeated deliveries of a line are exact copies."""
    return distinct_lines(read_table(spark, tables_dir, "order_items"))


def text_times_to_epoch(texts: DataFrame, key: str, text_col: str, zones: list[str]) -> DataFrame:
    """One row per input row and zone: the epoch seconds at which a clock in the zone shows the text.

    ``text_col`` holds ``yyyy-MM-dd HH:mm:ss`` wall-clock text; text that does
    not parse, and null text, give null.
    """
    from ordermill.functions.time import zoned_text_to_epoch

    with_zone = texts.select(key, text_col, F.explode(F.array(*[F.lit(z) for z in zones])).alias("zone"))
    return with_zone.select(key, "zone", zoned_text_to_epoch(text_col, F.col("zone")).alias("epoch_seconds"))
