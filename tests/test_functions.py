"""Column functions and joins on the invented worked example (four orders, five items)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermill.functions.money import to_usd
from ordermill.functions.status import default_status, normalise_status, recode_status
from ordermill.functions.tags import split_literal, tag_set
from ordermill.functions.time import epoch_micros, epoch_seconds, month_label, since_year, zoned_text_to_epoch
from ordermill.operators.filters import filter_any_null, filter_equals, filter_regex
from ordermill.operators.joins import full_join_orders_items, join_orders_items
from ordermill.tables import ORDER_ITEMS, SHOP_ORDERS

# Invented rows: order 4 has no items, item 5 has no order, item 4 has no subtotal.
ORDERS = [
    (1, dt.datetime(2020, 3, 1), 11, "COMPLETE"),
    (2, dt.datetime(2020, 3, 1), 12, "PROCESSING"),
    (3, dt.datetime(2020, 3, 2), 13, None),
    (4, dt.datetime(2020, 3, 2), 14, "Waiting list"),
]
ITEMS = [
    (1, 1, 100, 2, 160.0, 80.0),
    (2, 1, 101, 1, 40.0, 40.0),
    (3, 2, 100, 1, 80.0, 80.0),
    (4, 3, 102, 1, None, 20.0),
    (5, 9, 103, 1, 8.0, 8.0),
]


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, SHOP_ORDERS)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, ORDER_ITEMS)


def test_joins(orders, items):
    assert join_orders_items(orders, items).count() == 4
    full = full_join_orders_items(orders, items)
    assert full.count() == 6
    assert full.columns == orders.columns + items.columns
    assert full.where(F.col("order_id").isNull()).select("order_item_id").collect()[0][0] == 5
    assert full.where(F.col("order_item_id").isNull()).select("order_id").collect()[0][0] == 4


def test_full_join_equals_spark_full_outer(orders, items):
    ours = sorted(map(tuple, full_join_orders_items(orders, items).collect()), key=repr)
    theirs = orders.join(items, orders.order_id == items.order_item_order_id, "full")
    assert ours == sorted(map(tuple, theirs.collect()), key=repr)


def test_recode_and_filters(orders):
    recoded = orders.withColumn("s", recode_status("order_status")).orderBy("order_id")
    assert [r.s for r in recoded.collect()] == ["COMPLETE", "Waiting", None, "Waiting list"]
    assert [r.order_id for r in filter_equals(recoded, "s", "Waiting").collect()] == [2]
    assert sorted(r.order_id for r in filter_regex(recoded, "s", "Waiting").collect()) == [2, 4]
    assert [r.order_id for r in filter_any_null(orders).collect()] == [3]


def test_usd(items):
    got = [r[0] for r in items.orderBy("order_item_id").select(to_usd("order_item_subtotal")).collect()]
    assert got == [2.0, 0.5, 1.0, None, 0.1]
    with pytest.raises(ValueError):
        to_usd("order_item_subtotal", 0)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql(
            "SELECT * FROM VALUES (TIMESTAMP_NTZ'2020-03-01 00:00:00'), (TIMESTAMP_NTZ'2022-03-13 02:30:00'), "
            "(TIMESTAMP_NTZ'1969-12-31 23:59:59.5'), (NULL) AS t(ts)"
        )
        got = [tuple(r) for r in df.select(epoch_seconds("ts"), epoch_micros("ts"), month_label("ts")).collect()]
        assert got == [
            (1583020800, 1583020800000000, "2020-03"),
            (1647138600, 1647138600000000, "2022-03"),
            (-1, -500000, "1969-12"),
            (None, None, None),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_zoned_text(spark):
    df = spark.createDataFrame(
        [("2020-03-01 00:00:00",), ("2021-02-30 10:00:00",), ("junk",), (None,)], "t string"
    )
    got = [tuple(r) for r in df.select(zoned_text_to_epoch("t", "GMT"), zoned_text_to_epoch("t", "Asia/Kolkata")).collect()]
    assert got == [(1583020800, 1583020800 - 19800), (None, None), (None, None), (None, None)]


def test_status_helpers(spark):
    df = spark.createDataFrame([(" processing ",), ("",), ("\t",), (None,), ("Closed",)], "s string")
    norm = [r[0] for r in df.select(normalise_status("s")).collect()]
    assert norm == ["PROCESSING", None, None, None, "CLOSED"]
    value, flag = default_status("s")
    got = [tuple(r) for r in df.select(value, flag).collect()]
    assert got == [(" processing ", False), ("UNKNOWN", True), ("UNKNOWN", True), ("UNKNOWN", True), ("Closed", False)]


def test_tags(spark):
    df = spark.createDataFrame([("a||b|",), ("",), (None,), (" SQL |sql|x",)], "tags string")
    split = [r[0] for r in df.select(split_literal("tags")).collect()]
    assert split == [["a", "", "b", ""], [""], None, [" SQL ", "sql", "x"]]
    sets = [sorted(r[0]) for r in df.select(tag_set("tags")).collect()]
    assert sets == [["a", "b"], [], [], ["sql", "x"]]


def test_since_year_is_pushed_to_scan(spark, small_tables):
    df = spark.read.parquet(f"{small_tables}/question_posts.parquet").where(since_year("creation_date", 2014))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(creation_date" in plan


def test_user_function_agrees_with_native(spark, small_tables):
    import pandas as pd

    from ordermill.functions.udfs import register_scalar_udf, register_usd_function, scalar_udf
    from ordermill.tables import read_table

    items = read_table(spark, small_tables, "order_items")
    halve = scalar_udf(lambda s: s / 2.0, "double")
    got = items.select((halve("order_item_subtotal") == F.col("order_item_subtotal") / 2).alias("same"))
    assert got.where(~F.col("same")).count() == 0
    register_scalar_udf(spark, "halve_amount", lambda s: s / 2.0, "double")
    name = register_usd_function(spark, "to_usd_test", 80.0)
    items.createOrReplaceTempView("items_for_udf")
    rows = spark.sql(
        f"SELECT order_item_subtotal AS a, halve_amount(order_item_subtotal) AS h, {name}(order_item_subtotal) AS u "
        "FROM items_for_udf"
    ).toPandas()
    expected_h = rows["a"] / 2.0
    expected_u = rows["a"] / 80.0
    assert ((rows["h"] - expected_h).abs().fillna(0) < 1e-12).all()
    assert ((rows["u"] - expected_u).abs().fillna(0) < 1e-12).all()
    assert rows["u"].isna().equals(rows["a"].isna())
    assert isinstance(rows, pd.DataFrame)
    with pytest.raises(ValueError):
        register_usd_function(spark, "bad name", 80.0)
