"""Approximate reports and samples: one pass, bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.status import normalise_status
from ordermill.functions.tags import tag_set
from ordermill.functions.time import calendar_day, month_label
from ordermill.operators.joins import join_orders_items, lines_with_orders
from ordermill.operators.ranking import top_k
from ordermill.operators.sketches import frequent_items, stratified_sample
from ordermill.tables import read_table


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct customers per calendar day (HyperLogLog++, ~2% standard error)."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return orders.groupBy(calendar_day("order_date").alias("order_day")).agg(
        F.approx_count_distinct("order_customer_id", rsd).alias("customers")
    )


def approx_daily_subtotal_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per order day: exact line count and approximate median and 90th percentile of subtotals."""
    lines = lines_with_orders(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_items"))
    kept = lines.where(F.col("order_item_subtotal").isNotNull() & F.col("order_date").isNotNull())
    q = F.percentile_approx("order_item_subtotal", [0.5, 0.9], accuracy)
    return kept.groupBy(calendar_day("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("q")
    ).select("order_day", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_monthly_distinct_products(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct products per month of order lines (HyperLogLog++)."""
    joined = join_orders_items(
        read_table(spark, tables_dir, "shop_orders").select("order_id", "order_date"),
        read_table(spark, tables_dir, "order_items").select("order_item_order_id", "order_item_product_id"),
    )
    return joined.groupBy(month_label("order_date").alias("month")).agg(
        F.approx_count_distinct("order_item_product_id", rsd).alias("products")
    )


def approx_top_tags(spark: SparkSession, tables_dir: str, k: int = 20, capacity: int = 1000) -> DataFrame:
    """The ``k`` most used normalised tags with estimated post counts (Misra-Gries, one pass)."""
    posts = read_table(spark, tables_dir, "question_posts")
    tags = posts.select(F.explode(tag_set("tags")).alias("tag"))
    counts = frequent_items(tags, "tag", capacity)
    return top_k(counts, k, [F.desc("count"), F.asc("item")]).select(
        F.col("item").alias("tag"), F.col("count").alias("posts")
    )


def stratified_order_sample(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """Every suspected-fraud order and a ``fraction`` of the orders of every other status."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return stratified_sample(
        orders,
        key="order_id",
        stratum=normalise_status("order_status"),
        fractions={"SUSPECTED_FRAUD": 1.0},
        default_fraction=fraction,
        seed=seed,
    )
