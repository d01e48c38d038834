"""Periods and daily counts of orders equal a change-by-change replay."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import tables_dir
from ordermill.operators.history import order_periods
from ordermill.plans.change_feed import status_backlog
from ordermill.tables import ORDER_CHANGES, SHOP_ORDERS, read_table


def T(day, hour=0):
    return dt.datetime(2023, 1, day, hour)


# Invented feed: equal neighbours, two changes at one instant, a deleted order that returns, updates of absent orders.
ORDERS = [(1, T(1), 10, "PENDING"), (2, None, None, None), (3, T(1), 30, " closed ")]
CHANGES = [
    (1, 1, "UPDATE", None, None, "PENDING", T(2)),
    (2, 1, "UPDATE", None, None, "COMPLETE", T(4, 9)),
    (3, 1, "UPDATE", None, None, "CLOSED", T(4, 9)),
    (4, 1, "UPDATE", None, None, "COMPLETE", T(3)),
    (5, 2, "DELETE", None, None, None, T(3)),
    (6, 2, "UPDATE", None, None, "LOST", T(4)),
    (7, 2, "INSERT", T(5), 21, "", T(6)),
    (8, 4, "UPDATE", None, None, "EARLY", T(2)),
    (9, 4, "INSERT", T(3), 40, "NEW", T(3, 1)),
    (10, 4, "DELETE", None, None, None, T(3, 2)),
    (10, 4, "DELETE", None, None, None, T(3, 2)),
    (11, 5, "INSERT", T(3), 50, "NEW", T(7)),
    (12, 5, "DELETE", None, None, None, T(7)),
    (13, 1, "INSERT", T(1), 10, "CLOSED", T(8)),
]


def replayed(orders, changes):
    """For each instant, the orders after it; None stands for the start."""
    state = {r[0]: tuple(r) for r in orders}
    states = {None: dict(state)}
    for change_id, order, op, date, customer, status, at in sorted({tuple(c) for c in changes}, key=lambda c: (c[6], c[0])):
        if op == "INSERT":
            state[order] = (order, date, customer, status)
        elif op == "UPDATE" and order in state:
            state[order] = (*state[order][:3], status)
        elif op == "DELETE":
            state.pop(order, None)
        states[at] = dict(state)
    return states


def periods_by_replay(states):
    found, held = [], {}
    for at, state in states.items():
        for order in held.keys() | state.keys():
            old, new = held.get(order), state.get(order)
            if old and (not new or old[0] != new):
                found.append((*old[0], old[1], at))
                del held[order]
            if new and (not old or old[0] != new):
                held[order] = (new, at)
    return found + [(*row, since, None) for row, since in held.values()]


def rows_of(spark, source):
    if source == "invented":
        return ORDERS, CHANGES
    orders, changes = (read_table(spark, tables_dir(source), t) for t in ("shop_orders", "order_changes"))
    changed = {r.order_id for r in changes.select("order_id").distinct().limit(150).collect()}
    return [[tuple(r) for r in df.where(df.order_id.isin(changed)).collect()] for df in (orders, changes)]


def test_without_changes_everything_held_from_the_start(spark):
    orders, changes = spark.createDataFrame(ORDERS, SHOP_ORDERS), spark.createDataFrame([], ORDER_CHANGES)
    assert sorted(map(tuple, order_periods(orders, changes).collect())) == [(*r, None, None) for r in ORDERS]
    assert status_backlog(orders, changes).collect() == []


def test_backlog_shuffles_the_changes_and_their_days_once_each(spark):
    orders, changes = spark.createDataFrame(ORDERS, SHOP_ORDERS), spark.createDataFrame(CHANGES, ORDER_CHANGES)
    plan = order_periods(orders, changes, values=["order_status"], by_day=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_backlog_with_repeated_rows_and_changes_that_name_no_order(spark):
    # Invented feed: such changes stand for an order of their own on each day that has one.
    nameless = [
        (20, None, "INSERT", T(1), 60, "NEW", T(2)),
        (21, None, "UPDATE", None, None, "PAID", T(2, 5)),
        (22, None, "UPDATE", None, None, "LOST", T(3)),
        (23, None, "INSERT", T(1), 61, None, T(4)),
        (24, None, "DELETE", None, None, None, T(5)),
    ]
    orders = spark.createDataFrame(2 * [(1, T(1), 10, "PENDING")], SHOP_ORDERS)
    changes = spark.createDataFrame(2 * nameless, ORDER_CHANGES)
    found = {(r.day.day, r.status): r.orders for r in status_backlog(orders, changes).collect()}
    assert found == {(d, "PENDING"): 1 for d in (2, 3, 4, 5)} | {(d, "PAID"): 1 for d in (2, 3, 4, 5)} | {(d, None): 1 for d in (4, 5)}
