"""Joins of orders to their items.

The item side is the large one and its foreign key is dirty: repeated rows,
null ids and ids such as -1 that match no order.  Such values can gather a
large share of the rows under one key, so the joins below are arranged so
that a hot or null key never has to be processed by a single task:

* the inner join drops null keys before the shuffle (Catalyst infers the
  ``IsNotNull`` filter and pushes it into the scan) and leaves the item side
  on the streamed side, where adaptive execution can split a skewed partition;
* the full outer join is rewritten as an item-side left join (skew splittable,
  null keys never matched) plus the orders that have no item, found with an
  anti join against the *distinct* item keys, which removes any skew first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_KEY = "order_id"
ITEM_ORDER_KEY = "order_item_order_id"
ITEM_KEY = "order_item_id"


def join_orders_items(
    orders: DataFrame,
    items: DataFrame,
    order_key: str = ORDER_KEY,
    item_key: str = ITEM_ORDER_KEY,
) -> DataFrame:
    """Inner equi-join; order columns first, then item columns, both keys kept.

    ``item_key`` defaults to the foreign key.  Passing ``order_item_id``
    pairs each order with the item of the same number instead, which is what
    some historical reports did.
    """
    joined = items.join(orders, items[item_key] == orders[order_key], "inner")
    return joined.select(*[orders[c] for c in orders.columns], *[items[c] for c in items.columns])


def full_join_orders_items(
    orders: DataFrame,
    items: DataFrame,
    order_key: str = ORDER_KEY,
    item_key: str = ITEM_ORDER_KEY,
) -> DataFrame:
    """Full outer equi-join: matched pairs, orders without items, items without orders.

    Same rows as ``orders.join(items, cond, "full")``, computed without a
    full-outer shuffle join (whose null and hot keys cannot be split).
    """
    order_cols = orders.columns
    item_cols = items.columns
    with_orders = items.join(orders, items[item_key] == orders[order_key], "left")
    matched_and_orphans = with_orders.select(
        *[orders[c] for c in order_cols], *[items[c] for c in item_cols]
    )
    item_keys = items.select(F.col(item_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    lonely_orders = orders.join(item_keys, orders[order_key] == item_keys["_k"], "left_anti")
    padded = lonely_orders.select(
        *[F.col(c) for c in order_cols],
        *[F.lit(None).cast(items.schema[c].dataType).alias(c) for c in item_cols],
    )
    return matched_and_orphans.unionByName(padded)


def distinct_lines(items: DataFrame, key: str = ITEM_KEY) -> DataFrame:
    """One row per item key.  Repeated item rows are exact copies, so any copy will do."""
    return items.dropDuplicates([key])


def lines_with_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct item lines joined to their orders (null or unknown order ids dropped)."""
    return join_orders_items(orders, distinct_lines(items))


def orders_with_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``orders`` with their distinct item lines as ``items``, an array of structs sorted by line key.

    Orders without lines have an empty array.  Lines whose order is null or
    unknown are dropped before lines are gathered, so they never form a group.
    Items are shuffled once, by their order.
    """
    fields = [c for c in items.columns if c != ITEM_ORDER_KEY]
    keys = orders.select(F.col(ORDER_KEY).alias(ITEM_ORDER_KEY))
    known = items.join(keys, ITEM_ORDER_KEY, "left_semi").dropDuplicates([ITEM_ORDER_KEY, ITEM_KEY])
    line = F.struct(ITEM_KEY, *[c for c in fields if c != ITEM_KEY])
    nested = known.groupBy(F.col(ITEM_ORDER_KEY).alias(ORDER_KEY)).agg(F.sort_array(F.collect_list(line)).alias("items"))
    joined = orders.join(nested, ORDER_KEY, "left")
    return joined.select(*orders.columns, F.coalesce("items", F.array().cast(nested.schema["items"].dataType)).alias("items"))
