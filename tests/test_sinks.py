"""Round trips and load semantics of the CSV, warehouse and JDBC sinks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest

from frames import tables_dir
from ordermill.sinks.warehouse import (
    WarehouseTable,
    append,
    append_changes,
    append_widening,
    audited_append,
    compact_changes,
    merge_by_key,
    read,
    read_latest,
    row_count,
)
from ordermill.sources.jdbc import JdbcConnection

SCHEMA = "id BIGINT, name STRING, ts TIMESTAMP_NTZ, amount DOUBLE"
# Invented rows: an empty string, a null, quotes, a line break, edge spaces and microseconds.
ROWS = [
    (1, "", dt.datetime(2020, 1, 1, 0, 0, 0, 123456), 1.5),
    (2, None, None, None),
    (3, ' say "hi"\nthere ', dt.datetime(1969, 12, 31, 23, 59, 59, 1), -0.1),
    (4, "plain", dt.datetime(2024, 2, 29, 12, 0), 1e-7),
]


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ordermill-sink-"), name)


def test_append_and_merge(spark):
    target = WarehouseTable(path=fresh("t"))
    assert row_count(spark, target) == 0
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n")], "k BIGINT, v STRING")
    append(df, target)
    append(df, target)
    assert row_count(spark, target) == 8
    merged = WarehouseTable(path=fresh("m"))
    for _ in range(2):
        merge_by_key(spark, df, merged, "k")
    assert sorted(map(tuple, read(spark, merged).collect()), key=repr) == sorted([(1, "a"), (2, "b"), (None, "n")], key=repr)
    update = spark.createDataFrame([(2, "B"), (3, "c")], "k BIGINT, v STRING")
    merge_by_key(spark, update, merged, "k", deletes=spark.createDataFrame([(1,)], "k BIGINT"))
    assert sorted(map(tuple, read(spark, merged).collect()), key=repr) == sorted([(2, "B"), (3, "c"), (None, "n")], key=repr)


def test_audited_append(spark):
    target = WarehouseTable(path=fresh("a"))
    df = spark.range(5)
    assert tuple(audited_append(spark, df, target).collect()[0]) == (0, 5, 5)
    assert tuple(audited_append(spark, df, target).collect()[0]) == (5, 5, 10)


def test_widening_append_on_catalog_and_folder(spark):
    base = spark.createDataFrame([(1, 1.0)], "id BIGINT, x DOUBLE")
    wide = spark.createDataFrame([(2, 2.0, "z")], "id BIGINT, x DOUBLE, extra STRING")
    folder = WarehouseTable(path=fresh("w"))
    append(base, folder)
    append_widening(spark, wide, folder)
    rows = sorted(map(tuple, read(spark, folder, merge_schema=True).select("id", "x", "extra").collect()))
    assert rows == [(1, 1.0, None), (2, 2.0, "z")]
    name = f"widen_{uuid.uuid4().hex[:8]}"
    table = WarehouseTable(name=name)
    append(base, table)
    append_widening(spark, wide, table)
    rows = sorted(map(tuple, spark.table(name).select("id", "x", "extra").collect()))
    assert rows == [(1, 1.0, None), (2, 2.0, "z")]
    spark.sql(f"DROP TABLE {name}")


def derby() -> JdbcConnection:
    return JdbcConnection(
        url=f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", driver="org.apache.derby.jdbc.EmbeddedDriver"
    )


def test_change_table_keeps_the_latest_row_per_key(spark):
    target = WarehouseTable(path=fresh("changes"))
    base = spark.createDataFrame([(i, f"v{i}") for i in range(200)] + [(None, "n")], "k BIGINT, v STRING")
    append_changes(base, target, "k", 0)
    before = set(read(spark, target).inputFiles())
    update = spark.createDataFrame([(5, "five"), (500, "new")], "k BIGINT, v STRING")
    gone = spark.createDataFrame([(5,), (7,)], "k BIGINT")
    for _ in range(2):  # a repeated batch changes nothing
        append_changes(update, target, "k", 1, deletes=gone)
    want = {i: f"v{i}" for i in range(200) if i != 7}
    want.update({5: "five", 500: "new", None: "n"})
    latest = read_latest(spark, target, "k")
    assert latest.columns == ["k", "v"] and latest.count() == len(want)
    assert {r.k: r.v for r in latest.collect()} == want
    assert before < set(read(spark, target).inputFiles())
    assert read(spark, target).count() == 201 + 2 * 4

    compact = WarehouseTable(path=fresh("compact"))
    compact_changes(spark, target, "k", compact)
    assert read(spark, compact).count() == len(want)
    append_changes(update.limit(0), compact, "k", 2, deletes=base.select("k"))
    assert [tuple(r) for r in read_latest(spark, compact, "k").collect()] == [(500, "new")]
    with pytest.raises(ValueError):
        compact_changes(spark, target, "k", compact)
