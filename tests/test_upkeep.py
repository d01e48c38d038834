"""Jobs that keep tables in shape touch only what they must and can be stopped and repeated."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import random
import tempfile
from decimal import Decimal

from frames import assert_same_rows, spark_rows
from ordermill.plans.order_analytics import usd_revenue_by_day
from ordermill.plans.sales_reports import TYPED_COLUMNS, export_statements
from ordermill.plans.upkeep import archive_old_orders, refresh_daily_revenue
from ordermill.operators.joins import lines_with_orders
from ordermill.sinks.warehouse import WarehouseTable, append, read, read_latest
from ordermill.streaming.alerts import start_unpaid_order_alerts
from ordermill.tables import ORDER_CHANGES, ORDER_ITEMS, SHOP_ORDERS

# Invented orders and lines: null and placeholder dates, repeated, unmatched and null order ids.
ORDERS = [
    (1, dt.datetime(2021, 5, 1), 10, "COMPLETE"),
    (2, dt.datetime(2021, 5, 1, 7), 10, None),
    (3, dt.datetime(2022, 1, 1), 11, "CLOSED"),
    (4, None, 12, "PENDING"),
    (5, dt.datetime(1970, 1, 1), None, "PENDING"),
    (6, dt.datetime(2021, 12, 31, 23, 59, 59), 13, "PENDING"),
]
ITEMS = [
    (1, 1, 7, 1, 10.0, 10.0), (1, 1, 7, 1, 10.0, 10.0), (2, 2, 7, 1, None, 5.0), (3, 3, 8, 2, 8.0, 4.0),
    (4, 4, 8, 1, 3.5, 3.5), (5, 5, 8, 1, 1.0, 1.0), (6, None, 8, 1, 2.0, 2.0), (7, -1, 8, 1, 2.0, 2.0),
]
LATER = [(8, 2, 7, 1, 4.0, 4.0), (9, 4, 7, 1, None, 4.0), (10, -1, 7, 1, 4.0, 4.0)]


def new_root() -> WarehouseTable:
    return WarehouseTable(path=tempfile.mkdtemp(prefix="ordermill-upkeep-"))


def test_refresh_rewrites_only_days_with_new_lines(spark):
    orders, report = spark.createDataFrame(ORDERS, SHOP_ORDERS), new_root().child("report")
    first, later = spark.createDataFrame(ITEMS, ORDER_ITEMS), spark.createDataFrame(LATER, ORDER_ITEMS)
    refresh_daily_revenue(orders, first, first, report, 1)
    everything = first.unionByName(later)
    for _ in range(2):  # a repeated run changes nothing
        refresh_daily_revenue(orders, everything, later, report, 2)
    got = read_latest(spark, report, "order_day")
    assert_same_rows(spark_rows(got.drop("last_run")), spark_rows(usd_revenue_by_day(lines_with_orders(orders, everything))))
    runs = {r.order_day: r.last_run for r in got.collect()}
    assert runs == {dt.date(2021, 5, 1): 2, None: 2, dt.date(2022, 1, 1): 1, dt.date(1970, 1, 1): 1}


def counts(df) -> list[tuple]:
    return sorted(spark_rows(df), key=repr)


def test_archive_moves_old_orders_once(spark):
    root = new_root()
    orders, items, archive = root.child("orders"), root.child("items"), root.child("archive")
    append(spark.createDataFrame(ORDERS, SHOP_ORDERS), orders)
    append(spark.createDataFrame(ITEMS, ORDER_ITEMS), items)
    # An earlier run stopped after it had copied the orders to the archive.
    append(spark.createDataFrame(ORDERS, SHOP_ORDERS).where("order_id in (1, 2, 6)"), archive.child("orders"))
    for late in ([], LATER, []):
        if late:
            append(spark.createDataFrame(late, ORDER_ITEMS), items)
        archive_old_orders(spark, orders, items, archive, "2022-01-01 00:00:00")
    assert {r.order_id for r in read(spark, orders).collect()} == {3, 4, 5}
    assert counts(read(spark, archive.child("orders"))) == sorted([ORDERS[0], ORDERS[1], ORDERS[5]], key=repr)
    moved = [r for r in ITEMS + LATER if r[1] in (1, 2, 6)]
    assert counts(read(spark, archive.child("order_items"))) == sorted(moved, key=repr)
    assert counts(read(spark, items)) == sorted([r for r in ITEMS + LATER if r[1] not in (1, 2, 6)], key=repr)


def test_statements_are_one_ordered_file_each(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="ordermill-upkeep-"), "statements")
    rng = random.Random(4)
    # Invented customers: names that differ in marks only, a very long one, one that is mostly line breaks, none at all.
    names = ["A B", "A-B", "Ü", "X" * 400, "LINE\nBREAK", "", None]
    rows = [
        (i, dt.date(2023, 1, 1 + rng.randrange(5)), rng.choice(names), rng.choice(["S", "", None]), None, None, 1, Decimal("1.00"),
         Decimal(rng.randrange(10_000)) / 100)
        for i in range(3000)
    ]
    types = "bigint date string string string string int decimal(12,2) decimal(14,2)".split()
    sales = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(TYPED_COLUMNS, types))).repartition(6)
    export_statements(sales, folder)
    export_statements(sales.where("customer <> 'Ü'"), folder)
    files = glob.glob(f"{folder}/*/*.csv")
    found = {}
    for path in files:
        with open(path, newline="") as f:
            lines = list(csv.DictReader(f))
        assert len({r["customer"] for r in lines}) == 1
        found[lines[0]["customer"]] = [(int(r["line_no"]), int(r["sale_index"]), Decimal(r["running_gross"])) for r in lines]
    assert len(files) == len(found)
    want = {}
    for r in sorted((r for r in rows if r[2] and r[2] != "Ü"), key=lambda r: (r[1], r[0])):
        mine = want.setdefault(r[2], [])
        mine.append((len(mine) + 1, r[0], r[8] + (mine[-1][2] if mine else 0)))
    assert found == want


def unpaid(changes):
    """The alerts that a reader of all ``changes`` in order finds."""
    now, by_order, found = max(c[6] for c in changes), {}, set()
    for c in sorted(set(changes), key=lambda c: (c[6], c[0])):
        by_order.setdefault(c[1], []).append(c)
    for mine in by_order.values():
        for c, after in zip(mine, [*mine[1:], None]):
            due = c[6] + dt.timedelta(days=30)
            if c[2] != "DELETE" and (c[5] or "").strip().upper() == "PENDING_PAYMENT" and due <= now and (after is None or after[6] > due):
                found.add((c[0], c[1], c[6], due))
    return found


def test_unpaid_alerts_follow_late_changes(spark):
    rng, root, base = random.Random(9), new_root(), dt.datetime(2023, 1, 1)
    source, checkpoint = f"{root.path}/in", f"{root.path}/checkpoint"
    # An invented feed: few orders, changes in no order of time, repeated deliveries.
    changes = [
        (i, rng.randrange(25), rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), None, None,
         rng.choice([" pending_payment ", "PENDING_PAYMENT", "CLOSED", None]), base + dt.timedelta(days=rng.randrange(200)))
        for i in range(150)
    ]
    received, withdrawn, earlier = [], 0, set()
    for start in range(0, 150, 50):
        batch = changes[start : start + 50] + changes[:5]
        spark.createDataFrame(batch, ORDER_CHANGES).write.mode("append").parquet(source)
        start_unpaid_order_alerts(spark, source, root.child("tables"), checkpoint).awaitTermination()
        received += batch
        got = {tuple(r) for r in read_latest(spark, root.child("tables").child("alerts"), "change_id").collect()}
        assert got == unpaid(received)
        withdrawn += len(earlier - got)
        earlier = got
    assert got and withdrawn
