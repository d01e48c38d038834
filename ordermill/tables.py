"""Declared schemas of the retail tables and a reader for a folder of them.

A *tables folder* holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reading always applies the declared schema, so a source
that drifts (an extra column, a widened type) fails loudly instead of
silently changing the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_ORDERS = (
    "order_id BIGINT, order_date TIMESTAMP_NTZ, order_customer_id BIGINT, order_status STRING"
)
ORDER_ITEMS = (
    "order_item_id BIGINT, order_item_order_id BIGINT, order_item_product_id BIGINT, "
    "order_item_quantity INT, order_item_subtotal DOUBLE, order_item_product_price DOUBLE"
)
ORDER_CHANGES = (
    "change_id BIGINT, order_id BIGINT, op STRING, order_date TIMESTAMP_NTZ, "
    "order_customer_id BIGINT, order_status STRING, changed_at TIMESTAMP_NTZ"
)
SALE_REPORT = (
    "report_index STRING, sale_day STRING, month_label STRING, customer_name STRING, "
    "style_code STRING, sku_code STRING, size_label STRING, pieces STRING, "
    "unit_rate STRING, gross_amount STRING"
)
QUESTION_POSTS = "post_id BIGINT, creation_date TIMESTAMP_NTZ, tags STRING, title STRING"
PEOPLE = (
    "firstname STRING, middlename STRING, lastname STRING, id STRING, gender STRING, salary BIGINT"
)

SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_changes": ORDER_CHANGES,
    "sale_report": SALE_REPORT,
    "question_posts": QUESTION_POSTS,
    "people": PEOPLE,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def columns_of(name: str) -> list[str]:
    """Column names of a declared table, in order."""
    return [part.strip().split(" ")[0] for part in SCHEMAS[name].split(",")]


def declared_types(name: str) -> list[tuple[str, str]]:
    """(column, SQL type) pairs of a declared table, in order."""
    pairs = []
    for part in SCHEMAS[name].split(","):
        col, typ = part.strip().split(" ", 1)
        pairs.append((col, typ.strip()))
    return pairs
