"""The periods in which orders held their values, and counts of orders by day.

A change feed says what happened; the history says what was true when.  All
changes of an order at one instant count as one step, known by its last reset and
its last update (see :mod:`ordermill.operators.changes`), so repeated deliveries
and late arrivals do not matter.  Carrying both forward from step to step gives
the order's state after each, without a sequential replay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.status import normalise_status
from ordermill.operators.changes import ORDER_COLUMNS, summarise_changes
from ordermill.operators.ordered import carried_forward, next_in_group, previous_in_group
from ordermill.session import stored

VALUES = ORDER_COLUMNS[1:]


def _state(reset: Column, update: Column, values: Sequence[str]) -> Column:
    """The order's values after its last reset and update; null while there is no such order."""
    updated = update.isNotNull() & F.coalesce(update["k"] > reset["k"], F.lit(True))
    status = F.when(updated, update["order_status"]).otherwise(reset["order_status"])
    state = F.struct(*[(status if c == "order_status" else reset[c]).alias(c) for c in values])
    return F.when(reset["op"] == F.lit("INSERT"), state)


def order_periods(orders: DataFrame, changes: DataFrame, values: Sequence[str] = VALUES, by_day: bool = False) -> DataFrame:
    """One row per longest period in which an order exists with the same values: the order, ``valid_from``, ``valid_to``.

    ``orders`` hold before any change.  ``valid_from`` is null for what held
    from the start, ``valid_to`` for what still holds; a period ends at the
    instant in ``valid_to``.  What changes several times at one instant has only
    the last of these states.

    ``values`` are the columns to follow, the status among them.  With
    ``by_day`` an instant is a calendar day: only what holds at the end of a day
    counts, and the periods begin and end with dates.
    """
    at = F.to_date("changed_at") if by_day else F.col("changed_at")
    steps = summarise_changes(changes.withColumn("at", at), by=("order_id", "at"), values=values)
    types = steps.schema
    start = F.struct(
        F.lit(None).cast(types["last_reset"].dataType["k"].dataType).alias("k"),
        F.lit("INSERT").alias("op"),
        *[F.col(c) for c in values],
    )
    before = orders.select(
        "order_id",
        F.lit(None).cast(types["at"].dataType).alias("at"),
        start.alias("last_reset"),
        F.lit(None).cast(types["last_update"].dataType).alias("last_update"),
    )
    rows, bucket = before.unionByName(steps), F.coalesce(F.to_date("at"), F.expr("DATE'0001-01-01'"))
    if by_day:
        # One row a day at most, so an order is one bucket. Days of changes that name no order do not follow each other.
        rows, bucket = rows.withColumn("bucket", F.when(F.col("order_id").isNull(), F.col("at"))), F.col("bucket")
    how = {"group": "order_id", "order": ["at"], "bucket": bucket, "separate": by_day}
    carried = carried_forward(rows, values=["last_reset", "last_update"], **how)
    states = carried.withColumn("state", _state(F.col("last_reset"), F.col("last_update"), values)).drop("last_reset", "last_update")
    if not by_day:
        states = stored(states, "order_states")  # what follows reads them more than once
    states = previous_in_group(states, carry=["state"], **how)
    turns = states.where(~F.col("state").eqNullSafe(F.col("prev_state"))).drop("prev_state")
    periods = next_in_group(turns, carry=["at"], **how).where(F.col("state").isNotNull())
    return periods.select("order_id", "state.*", F.col("at").alias("valid_from"), F.col("next_at").alias("valid_to"))


def daily_backlog(periods: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``day, status, orders``: how many orders stood in each normalised status at the end of each day.

    Every period adds one order on its first day and takes it away on its
    last; these are summed by day and status before anything else, and a running
    sum over the days of a status gives the counts.  Days without a change repeat
    the count before them.  Statuses without orders have no row.
    """
    began = F.greatest(F.coalesce(F.to_date("valid_from"), F.lit(first)), F.lit(first))
    moves = F.array(
        F.struct(began.alias("day"), F.lit(1).alias("step")), F.struct(F.to_date("valid_to").alias("day"), F.lit(-1).alias("step"))
    )
    moved = periods.select(normalise_status("order_status").alias("status"), F.explode(moves).alias("m")).where("m.day is not null")
    daily = moved.groupBy("status", F.col("m.day").alias("day")).agg(F.sum("m.step").alias("step"))
    by_day = Window.partitionBy("status").orderBy("day")  # one row per day: bounded by the calendar
    counts = daily.select(
        "status",
        "day",
        F.sum("step").over(by_day).alias("orders"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last)).alias("until"),
    )
    return counts.where("orders > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "status", "orders")
