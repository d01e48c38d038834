"""Reports and jobs over the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.status import normalise_status
from ordermill.functions.time import epoch_micros, month_label
from ordermill.operators.changes import apply_changes
from ordermill.operators.history import daily_backlog, order_periods
from ordermill.operators.ordered import previous_in_group, prior_running_max
from ordermill.operators.ranking import median_per_group
from ordermill.session import scratch_path, stored
from ordermill.sinks.warehouse import WarehouseTable, overwrite, read
from ordermill.tables import read_table


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_changes")


def merge_changes_into(spark: SparkSession, target: WarehouseTable, changes: DataFrame) -> DataFrame:
    """Apply a change feed to the orders table ``target`` in place (inserts, updates, deletes)."""
    current = read(spark, target)
    overwrite(apply_changes(current, changes), target, reads_target=True)
    return read(spark, target)


def order_changes_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table after merging the whole change feed into a copy of shop_orders."""
    target = WarehouseTable(path=scratch_path(spark, "order_changes_upsert"))
    overwrite(read_table(spark, tables_dir, "shop_orders"), target)
    return merge_changes_into(spark, target, _changes(spark, tables_dir))


def status_as_of(changes: DataFrame, instant: str) -> DataFrame:
    """Per order, its last change at or before ``instant`` (``yyyy-MM-dd HH:mm:ss``)."""
    upto = changes.where(F.col("changed_at") <= F.expr(f"TIMESTAMP_NTZ'{instant}'"))
    last = F.max_by(
        F.struct("change_id", "op", "order_status", "changed_at"), F.struct("changed_at", "change_id")
    )
    return upto.groupBy("order_id").agg(last.alias("c")).select(
        "order_id", "c.change_id", "c.op", "c.order_status", "c.changed_at"
    )


def order_status_as_of(spark: SparkSession, tables_dir: str, instant: str = "2023-01-01 00:00:00") -> DataFrame:
    """Each order's latest change at or before 2023-01-01 00:00:00."""
    return status_as_of(_changes(spark, tables_dir), instant)


def status_transitions(changes: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) between consecutive INSERT/UPDATE changes of an order."""
    distinct = changes.dropDuplicates(["change_id"]).where(F.col("op").isin("INSERT", "UPDATE"))
    steps = previous_in_group(
        distinct.select("order_id", "changed_at", "change_id", normalise_status("order_status").alias("status")),
        group="order_id",
        order=["changed_at", "change_id"],
        carry=["status", "change_id"],
        bucket=F.to_date("changed_at"),
    )
    return (
        steps.where(F.col("prev_change_id").isNotNull())
        .groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_transitions(_changes(spark, tables_dir))


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes that arrived after a change made later than them, and by how much (microseconds)."""
    distinct = changes.dropDuplicates(["change_id"]).select("change_id", "order_id", "changed_at")
    with_prior = prior_running_max(distinct, "change_id", "changed_at", out="latest_before")
    return with_prior.where(F.col("latest_before") > F.col("changed_at")).select(
        "change_id",
        "order_id",
        "changed_at",
        (epoch_micros("latest_before") - epoch_micros("changed_at")).alias("lateness_us"),
    )


def late_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_changes(_changes(spark, tables_dir))


def write_order_history(orders: DataFrame, changes: DataFrame, target: WarehouseTable) -> DataFrame:
    """Write the periods of every order to the history table ``target`` and return it."""
    overwrite(order_periods(orders, changes), target)
    return read(orders.sparkSession, target)


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every order with the period it held, from the change feed over shop_orders."""
    target = WarehouseTable(path=scratch_path(spark, "order_status_history"))
    return write_order_history(read_table(spark, tables_dir, "shop_orders"), _changes(spark, tables_dir), target)


def status_backlog(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders by normalised status at the end of each day from the first to the last change."""
    first, last = changes.agg(F.min(F.to_date("changed_at")), F.max(F.to_date("changed_at"))).first()
    if first is None:
        return orders.sparkSession.createDataFrame([], "day date, status string, orders bigint")
    periods = order_periods(orders, changes, values=["order_status"], by_day=True)
    return stored(daily_backlog(periods, first, last), "status_backlog")


def order_status_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_backlog(read_table(spark, tables_dir, "shop_orders"), _changes(spark, tables_dir))


def changes_by_day(changes: DataFrame) -> DataFrame:
    """Per day and operation: changes, those that arrived late, and their share."""
    late = prior_running_max(changes.dropDuplicates(["change_id"]).select("change_id", "op", "changed_at"), "change_id", "changed_at", out="latest")
    counts = late.groupBy(F.to_date("changed_at").alias("change_day"), "op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(F.col("latest") > F.col("changed_at")).alias("late_changes")
    )
    return counts.withColumn("late_share", F.col("late_changes") / F.col("changes"))


def order_changes_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes_by_day(_changes(spark, tables_dir))


HOUR_US = 3_600_000_000


def completion_times(changes: DataFrame) -> DataFrame:
    """Per month of entry: new orders, how many were completed, and the median hours that took.

    An order is entered by its first INSERT and completed by the first UPDATE to
    COMPLETE after it, unless the order is removed or inserted again before that.
    Orders entered as COMPLETE are left out.
    """
    steps = changes.select("order_id", "op", normalise_status("order_status").alias("status"), F.struct("changed_at", "change_id").alias("k"))
    entered = steps.where("op = 'INSERT'").groupBy("order_id").agg(F.min(F.struct("k", "status")).alias("entry"))
    later = steps.join(entered, "order_id").where("k > entry.k").groupBy("order_id").agg(
        F.min(F.when(F.col("op").isin("INSERT", "DELETE"), F.col("k"))).alias("reset"),
        F.min(F.when((F.col("op") == "UPDATE") & (F.col("status") == "COMPLETE"), F.col("k"))).alias("complete"),
    )
    completed = F.when(F.col("reset").isNull() | (F.col("complete") < F.col("reset")), F.col("complete.changed_at"))
    taken = (epoch_micros(completed) - epoch_micros("entry.k.changed_at")).alias("taken")
    orders = entered.where("not entry.status <=> 'COMPLETE'").join(later, "order_id", "left").select(month_label("entry.k.changed_at").alias("entry_month"), taken)
    counts = orders.groupBy("entry_month").agg(F.count(F.lit(1)).alias("entered_orders"), F.count("taken").alias("completed_orders"))
    medians = median_per_group(orders.where("taken is not null"), "entry_month", "taken", HOUR_US)
    return counts.join(medians, "entry_month", "left").select("entry_month", "entered_orders", "completed_orders", (F.col("median") / HOUR_US).alias("median_hours"))


def order_completion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion_times(_changes(spark, tables_dir))
