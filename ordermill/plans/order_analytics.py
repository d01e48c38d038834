"""Analytical reports over orders and their item lines.

*Lines* are the distinct item rows (repeated deliveries are exact copies of
a line) joined to their order; items with a null or unknown order id drop out.
Money is summed as ``DECIMAL(12, 2)`` amounts, which gives exact
``DECIMAL(22, 2)`` totals whatever the order of partial sums.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.money import INR_PER_USD, as_money
from ordermill.functions.status import ORDER_STATUSES, default_status, normalise_status
from ordermill.functions.time import calendar_day, month_label
from ordermill.functions.udfs import scalar_udf
from ordermill.operators.aggregates import null_audit
from ordermill.operators.joins import ITEM_ORDER_KEY, distinct_lines, lines_with_orders
from ordermill.operators.ordered import previous_in_group
from ordermill.operators.ranking import top_k, top_k_per_group
from ordermill.tables import read_table

def _zero_money():
    return F.lit(0).cast("decimal(22,2)")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_with_orders(_orders(spark, tables_dir), read_table(spark, tables_dir, "order_items"))


def revenue(col: str = "order_item_subtotal"):
    """Exact sum of two-place amounts; null when every amount is null."""
    return F.sum(as_money(col))


def customer_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per customer and calendar day (null customers and days form their own groups)."""
    orders = _orders(spark, tables_dir)
    return orders.groupBy(
        "order_customer_id", calendar_day("order_date").alias("order_day")
    ).agg(F.count(F.lit(1)).alias("orders"))


def monthly_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue and distinct orders per month, per year (month null) and overall."""
    lines = _lines(spark, tables_dir).where(F.col("order_date").isNotNull())
    return (
        lines.select(
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            "order_id",
            "order_item_subtotal",
        )
        .rollup("year", "month")
        .agg(revenue().alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )


def status_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly line revenue with one column per order status and one for anything else."""
    lines = _lines(spark, tables_dir)
    status = normalise_status("order_status")
    bucket = F.when(status.isin(*ORDER_STATUSES), F.lower(status)).otherwise(F.lit("other"))
    buckets = [s.lower() for s in ORDER_STATUSES] + ["other"]
    pivoted = (
        lines.select(month_label("order_date").alias("month"), bucket.alias("bucket"), "order_item_subtotal")
        .groupBy("month")
        .pivot("bucket", buckets)
        .agg(revenue())
    )
    return pivoted.select("month", *[F.col(b).cast("decimal(22,2)").alias(b) for b in buckets])


def items_per_order_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders have 0, 1, 2, ... distinct item lines."""
    orders = _orders(spark, tables_dir)
    items = read_table(spark, tables_dir, "order_items")
    per_order = (
        items.where(F.col("order_item_order_id").isNotNull())
        .groupBy(F.col("order_item_order_id").alias("order_id"))
        .agg(F.count_distinct("order_item_id").alias("lines"))
    )
    counted = orders.select("order_id").join(per_order, "order_id", "left")
    return (
        counted.select(F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
        .groupBy("lines")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, first and last order date, lines and line revenue (0.00 if none)."""
    orders = _orders(spark, tables_dir).where(F.col("order_customer_id").isNotNull())
    per_orders = orders.groupBy("order_customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    lines = lines_with_orders(orders, read_table(spark, tables_dir, "order_items"))
    per_lines = lines.groupBy("order_customer_id").agg(
        F.count(F.lit(1)).alias("lines"), revenue().alias("revenue")
    )
    return per_orders.join(per_lines, "order_customer_id", "left").select(
        "order_customer_id",
        "orders",
        "first_order",
        "last_order",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("revenue", _zero_money()).cast("decimal(22,2)").alias("revenue"),
    )


def daily_line_revenue(lines: DataFrame) -> DataFrame:
    """Per calendar day with lines (null days left out): line revenue, 0.00 if all amounts are null."""
    return (
        lines.select(calendar_day("order_date").alias("order_day"), "order_item_subtotal")
        .where(F.col("order_day").isNotNull())
        .groupBy("order_day")
        .agg(F.coalesce(revenue(), _zero_money()).cast("decimal(22,2)").alias("revenue"))
    )


# Windows over the daily series have no partition key: the series has one row
# per calendar day, a size fixed by the calendar (tens of thousands of rows
# for a century) and not by the data volume.


def daily_revenue_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily line revenue and its running total over all days up to each one."""
    daily = daily_line_revenue(_lines(spark, tables_dir))
    w = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w).cast("decimal(28,2)"))


def daily_revenue_moving_average(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Daily line revenue and its trailing ``days``-day calendar average (missing days count 0)."""
    daily = daily_line_revenue(_lines(spark, tables_dir))
    w = Window.orderBy(F.unix_date("order_day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "order_day",
        "revenue",
        (F.sum("revenue").over(w).cast("double") / F.lit(float(days))).alias(f"avg_{days}d"),
    )


def top_customers_per_month(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` customers with the most line revenue in each month (ties by customer id)."""
    lines = _lines(spark, tables_dir).where(
        F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull()
    )
    monthly = lines.groupBy(month_label("order_date").alias("month"), "order_customer_id").agg(
        F.coalesce(revenue(), _zero_money()).cast("decimal(22,2)").alias("revenue")
    )
    ranked = top_k_per_group(monthly, ["month"], k, [F.desc("revenue"), F.asc("order_customer_id")])
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "order_customer_id", "revenue")


def product_daily_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and lines per product and calendar day."""
    lines = _lines(spark, tables_dir)
    return lines.groupBy(
        "order_item_product_id", calendar_day("order_date").alias("order_day")
    ).agg(
        F.sum(F.col("order_item_quantity").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the most line revenue and their share of all line revenue."""
    lines = _lines(spark, tables_dir)
    per_product = lines.groupBy("order_item_product_id").agg(
        F.coalesce(revenue(), _zero_money()).cast("decimal(22,2)").alias("revenue")
    )
    # The grand total is a scalar subquery: Spark computes it once and inlines the value.
    total = per_product.agg(F.sum("revenue").cast("double").alias("total")).scalar()
    best = top_k(per_product, k, [F.desc("revenue"), F.asc("order_item_product_id")])
    w = Window.orderBy(F.desc("revenue"), F.asc("order_item_product_id"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "order_item_product_id",
        "revenue",
        F.when(total != 0, F.col("revenue").cast("double") / total).alias("share"),
    )


def order_status_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per calendar day and normalised status (trimmed, upper-cased, empty as null)."""
    orders = _orders(spark, tables_dir)
    return orders.groupBy(
        calendar_day("order_date").alias("order_day"), normalise_status("order_status").alias("status")
    ).agg(F.count(F.lit(1)).alias("orders"))


def customer_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each dated order of a known customer, the customer's previous order and the days since it."""
    orders = _orders(spark, tables_dir).where(
        F.col("order_customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    with_prev = previous_in_group(
        orders.select("order_id", "order_customer_id", "order_date"),
        group="order_customer_id",
        order=["order_date", "order_id"],
        carry=["order_id", "order_date"],
    )
    return with_prev.select(
        "order_id",
        "order_customer_id",
        "order_date",
        F.col("prev_order_id").alias("previous_order_id"),
        F.date_diff(F.to_date("order_date"), F.to_date("prev_order_date")).cast("int").alias("gap_days"),
    )


def usd_revenue_by_day(lines: DataFrame, rate: float = INR_PER_USD) -> DataFrame:
    """Per calendar day of distinct order lines: distinct orders, INR line revenue and the same in USD."""
    daily = lines.groupBy(calendar_day("order_date").alias("order_day")).agg(
        F.count_distinct("order_id").alias("orders"),
        revenue().cast("decimal(22,2)").alias("revenue_inr"),
    )
    return daily.withColumn("revenue_usd", F.col("revenue_inr").cast("double") / F.lit(float(rate)))


def daily_usd_revenue(spark: SparkSession, tables_dir: str, rate: float = INR_PER_USD) -> DataFrame:
    """Per calendar day: distinct orders, INR line revenue and the same in USD."""
    return usd_revenue_by_day(_lines(spark, tables_dir), rate)


def order_status_defaults(spark: SparkSession, tables_dir: str, default: str = "UNKNOWN") -> DataFrame:
    """Orders with a missing (null or blank) status given ``default``, and a flag where it was."""
    orders = _orders(spark, tables_dir)
    status, defaulted = default_status("order_status", default)
    return orders.select(
        "order_id",
        "order_date",
        "order_customer_id",
        status.alias("order_status"),
        defaulted.alias("status_defaulted"),
    )


def fraud_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day: dated orders, suspected-fraud orders and their share."""
    orders = _orders(spark, tables_dir).where(F.col("order_date").isNotNull())
    per_hour = orders.groupBy(F.hour("order_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce(normalise_status("order_status") == F.lit("SUSPECTED_FRAUD"), F.lit(False))).alias(
            "fraud_orders"
        ),
    )
    return per_hour.withColumn("fraud_share", F.col("fraud_orders").cast("double") / F.col("orders"))


def order_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and blank strings per column of the order and item tables."""
    return null_audit(_orders(spark, tables_dir), "shop_orders").unionByName(
        null_audit(read_table(spark, tables_dir, "order_items"), "order_items")
    )


def subtotal_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct item lines whose subtotal differs from quantity x price (to the paisa) by over 0.005."""
    items = distinct_lines(read_table(spark, tables_dir, "order_items")).where(
        F.col("order_item_quantity").isNotNull()
        & F.col("order_item_subtotal").isNotNull()
        & F.col("order_item_product_price").isNotNull()
    )
    exact = F.col("order_item_quantity").cast("decimal(10,0)") * F.col("order_item_product_price").cast(
        "decimal(20,6)"
    )
    expected = F.round(exact, 2).cast("double")
    checked = items.select(
        "order_item_id",
        "order_item_quantity",
        "order_item_product_price",
        "order_item_subtotal",
        expected.alias("expected_subtotal"),
    ).withColumn("difference", F.col("order_item_subtotal") - F.col("expected_subtotal"))
    return checked.where(F.abs("difference") > F.lit(0.005))


def people_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids held by two or more distinct people rows, with row counts."""
    people = read_table(spark, tables_dir, "people").where(F.col("id").isNotNull())
    versions = people.groupBy(*people.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").cast("bigint").alias("row_count"))
        .where(F.col("versions") >= 2)
    )


#: Dates that stand for an unknown one.
PLACEHOLDER_DATES = ("1970-01-01", "2099-12-31")


def repeat_rate(orders: DataFrame, within_days: int = 30) -> DataFrame:
    """Per month of first order: customers, and how many of them order again within ``within_days`` of their first day."""
    known = orders.select("order_customer_id", calendar_day("order_date").alias("day")).dropna()
    known = known.where(~F.col("day").cast("string").isin(*PLACEHOLDER_DATES))
    daily = known.groupBy("order_customer_id", "day").agg(F.count(F.lit(1)).alias("orders"))
    by_day = Window.partitionBy("order_customer_id").orderBy("day")  # one row per day: bounded by the calendar
    firsts = daily.select("day", "orders", F.lead("day").over(by_day).alias("next"), F.row_number().over(by_day).alias("k")).where("k = 1")
    again = (F.col("orders") > 1) | F.coalesce(F.datediff("next", "day") <= within_days, F.lit(False))
    rates = firsts.groupBy(month_label("day").alias("first_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(again).alias("repeat_customers")
    )
    return rates.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def customer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_rate(_orders(spark, tables_dir))


def usd_value_band(total: pd.Series) -> pd.Series:
    """Small orders are worth less than 25 USD, large ones 100 USD or more."""
    usd = total / INR_PER_USD
    return pd.Series(np.select([usd < 25, usd < 100, usd >= 100], ["small", "medium", "large"], None), index=total.index)


def value_bands(orders: DataFrame, items: DataFrame, band: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """Orders and revenue per month and band, where ``band`` names the band of each order's total in INR.

    ``band`` gets many totals at a time, with NaN for orders without one, and
    returns as many strings or nulls.
    """
    totals = distinct_lines(items).groupBy(F.col(ITEM_ORDER_KEY).alias("order_id")).agg(revenue().alias("total"))
    valued = orders.select("order_id", month_label("order_date").alias("month")).join(totals, "order_id", "left")
    banded = valued.withColumn("band", scalar_udf(band, "string")(F.col("total").cast("double")))
    return banded.groupBy("month", "band").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").cast("decimal(22,2)").alias("revenue_inr")
    )


def order_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders and revenue by value band in USD."""
    return value_bands(_orders(spark, tables_dir), read_table(spark, tables_dir, "order_items"), usd_value_band)
