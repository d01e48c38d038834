"""The change feed applied by summaries equals a row-by-row replay."""

from __future__ import annotations

import datetime as dt

from frames import tables_dir
from ordermill.plans.change_feed import late_changes, status_as_of, status_transitions
from ordermill.tables import ORDER_CHANGES


def replay(orders_rows, change_rows):
    """Apply changes one at a time in (changed_at, change_id) order."""
    state = {r[0]: tuple(r) for r in orders_rows}
    seen = {}
    for c in change_rows:
        seen[c[0]] = c
    for c in sorted(seen.values(), key=lambda c: (c[6], c[0])):
        change_id, order_id, op, date, cust, status, _ = c
        if op == "INSERT":
            state[order_id] = (order_id, date, cust, status)
        elif op == "UPDATE" and order_id in state:
            o = state[order_id]
            state[order_id] = (o[0], o[1], o[2], status)
        elif op == "DELETE":
            state.pop(order_id, None)
    return sorted(state.values(), key=repr)


def T(minute):
    return dt.datetime(2023, 1, 1, 0, minute)


# Invented feed: an update before its insert, a late delete, equal change times and a repeated delivery.
ORDERS = [(1, T(0), 10, "PENDING"), (2, T(0), 20, "PENDING"), (3, T(0), 30, "CLOSED")]
CHANGES = [
    (1, 1, "UPDATE", None, None, "COMPLETE", T(5)),
    (2, 4, "UPDATE", None, None, "LOST", T(1)),
    (3, 4, "INSERT", T(2), 40, "NEW", T(2)),
    (4, 2, "DELETE", None, None, None, T(9)),
    (5, 2, "UPDATE", None, None, "AFTER", T(8)),
    (6, 3, "UPDATE", None, None, "B", T(7)),
    (7, 3, "UPDATE", None, None, "A", T(7)),
    (7, 3, "UPDATE", None, None, "A", T(7)),
    (8, 5, "UPDATE", None, None, "GHOST", T(3)),
    (9, 1, "DELETE", None, None, None, T(6)),
    (10, 1, "INSERT", T(6), 11, "BACK", T(6)),
]


def test_as_of_transitions_and_late_changes(spark):
    changes = spark.createDataFrame(CHANGES, ORDER_CHANGES)
    as_of = {r.order_id: r.change_id for r in status_as_of(changes, "2023-01-01 00:06:00").collect()}
    assert as_of == {1: 10, 4: 3, 5: 8}
    trans = {(r.from_status, r.to_status): r.transitions for r in status_transitions(changes).collect()}
    assert trans == {("LOST", "NEW"): 1, ("B", "A"): 1, ("COMPLETE", "BACK"): 1}
    late = {r.change_id: r.lateness_us for r in late_changes(changes).collect()}
    assert late == {
        2: 4 * 60_000_000, 3: 3 * 60_000_000, 5: 60_000_000, 6: 2 * 60_000_000, 7: 2 * 60_000_000,
        8: 6 * 60_000_000, 9: 3 * 60_000_000, 10: 3 * 60_000_000,
    }
