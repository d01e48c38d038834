"""Copies between a database and the warehouse: whole databases, new rows only, one month, and checks of the copy."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from py4j.protocol import Py4JJavaError

from frames import spark_rows, tables_dir
from ordermill.operators.joins import orders_with_lines
from ordermill.sinks.warehouse import WarehouseTable, append, audited_append, exists, overwrite_partitions, read, replace_partition
from ordermill.sources.jdbc import JdbcConnection
from ordermill.tables import ORDER_ITEMS, SHOP_ORDERS


@pytest.fixture
def database():
    return JdbcConnection(url=f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", driver="org.apache.derby.jdbc.EmbeddedDriver")


@pytest.fixture
def warehouse():
    return WarehouseTable(path=tempfile.mkdtemp(prefix="ordermill-warehouse-"))


@pytest.fixture
def catalog_table(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    yield WarehouseTable(name=name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def plan_of(df) -> str:
    return df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_partition_overwrites_leave_other_partitions(spark, warehouse, catalog_table, kind):
    target = warehouse.child("t") if kind == "folder" else catalog_table

    def rows(*r):
        return spark.createDataFrame(r, "v int, k string")

    overwrite_partitions(rows((1, "a"), (2, "b")), target, ["k"])
    overwrite_partitions(rows((3, "b"), (4, "c")), target, ["k"])
    assert sorted(spark_rows(read(spark, target).select("k", "v"))) == [("a", 1), ("b", 3), ("c", 4)]
    replace_partition(rows((5, "")).select("v"), target, "k", "it's")
    replace_partition(rows((5, "")).select("v").limit(0), target, "k", "b")
    spark.catalog.refreshTable(target.name) if target.name else None
    assert sorted(spark_rows(read(spark, target).select("k", "v"))) == [("a", 1), ("c", 4), ("it's", 5)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_a_missing_database_table_does_not_exist_and_is_created_by_an_audited_load(spark, database):
    options = {"url": database.url, "driver": database.driver, "dbtable": "audited"}
    table = WarehouseTable(path="audited", format="jdbc", options=options)
    assert not exists(spark, table)
    rows = spark.range(3)
    assert tuple(audited_append(spark, rows, table).first()) == (0, 3, 3)
    assert exists(spark, table) and tuple(audited_append(spark, rows, table).first()) == (3, 3, 6)
    with pytest.raises(Py4JJavaError):  # a database that cannot be reached is not a missing table
        exists(spark, WarehouseTable(path="t", format="jdbc", options=options | {"url": "jdbc:derby:memory:not_there"}))


def test_orders_with_lines_nest_a_very_large_order(spark):
    orders = spark.createDataFrame([(1, None, None, None), (2, None, 5, "x"), (3, None, 6, "")], SHOP_ORDERS)
    large = spark.range(60_000).selectExpr("id", "cast(1 as bigint)", "id % 7", "cast(null as int)", "cast(null as double)", "id / 2")
    few = spark.createDataFrame([(-1, 2, 9, 1, 2.0, 3.0), (-2, 2, None, None, None, None), (-2, 2, None, None, None, None), (-3, -1, 1, 1, 1.0, 1.0), (-4, None, 1, 1, 1.0, 1.0)], ORDER_ITEMS)
    items = spark.createDataFrame([], ORDER_ITEMS).union(large.repartition(5)).union(large).union(few)
    nested = {r.order_id: r["items"] for r in orders_with_lines(orders, items).collect()}
    assert [r.order_item_id for r in nested[1]] == list(range(60_000))
    assert [tuple(r) for r in nested[2]] == [(-2, None, None, None, None), (-1, 9, 1, 2.0, 3.0)]
    assert nested[3] == []
