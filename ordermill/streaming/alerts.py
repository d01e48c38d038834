"""Alerts on what does not happen: orders that wait for payment and see no change for weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.status import normalise_status
from ordermill.operators.ordered import next_in_group
from ordermill.session import cut_lineage
from ordermill.sinks.warehouse import VERSION, WarehouseTable, append_changes, read
from ordermill.streaming.jobs import file_stream, start
from ordermill.tables import SCHEMAS

WAITING = "PENDING_PAYMENT"


def _latest_due(spark: SparkSession, waits: WarehouseTable, after, until) -> DataFrame:
    """Current rows of waits that fall due in a span of time.  A wait never changes its due time, so the scan is cut to it."""
    due = read(spark, waits).where((F.col("due_at") > after) & (F.col("due_at") <= until))
    newest = F.max_by(F.struct("order_id", "waiting_since", "due_at", "next_at"), VERSION).alias("w")
    return due.groupBy("change_id").agg(newest).select("change_id", "w.*")


def start_unpaid_order_alerts(
    spark: SparkSession,
    source: str,
    root: WarehouseTable,
    checkpoint: str,
    days: int = 30,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the change table ``alerts`` in ``root``: waits for payment with no change of the order for ``days`` days.

    The clock is the latest change received so far.  A change can arrive late: it
    then ends the wait before it, and an alert that it disproves is withdrawn.
    Read the alerts with :func:`~ordermill.sinks.warehouse.read_latest` by
    ``change_id``, the change that started the wait.

    Two more change tables in ``root`` serve the job: ``changes`` holds the times
    of all changes, ``waits`` each wait with the change after it.  A batch works
    out again only the waits of orders it brings changes for, and looks at those
    of other orders only when the clock passes the end of their time.
    """
    feed = file_stream(spark, source, SCHEMAS["order_changes"], files_per_batch=files_per_batch)
    begins = (F.col("op") != "DELETE") & (normalise_status("order_status") == WAITING)
    times = feed.select("change_id", "order_id", "changed_at", F.coalesce(begins, F.lit(False)).alias("begins"))
    times = times.where("order_id is not null and changed_at is not null")
    changes, waits, alerts = root.child("changes"), root.child("waits"), root.child("alerts")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        append_changes(batch, changes, "change_id", batch_id)
        known = read(spark, changes).where(F.col(VERSION) <= batch_id)
        clock = known.agg(F.max(F.when(F.col(VERSION) < batch_id, F.col("changed_at"))), F.max("changed_at")).first()
        if clock[1] is None:  # no change has arrived yet
            return
        before, now = (F.lit(t).cast("timestamp_ntz") for t in (clock[0] or "0001-01-01", clock[1]))

        touched = batch.select("order_id").distinct()
        steps = known.join(touched, "order_id", "left_semi").dropDuplicates(["order_id", "change_id"])
        steps = next_in_group(steps, "order_id", ["changed_at", "change_id"], ["changed_at"], F.to_date("changed_at"))
        fresh = steps.where("begins").select(
            "change_id",
            "order_id",
            F.col("changed_at").alias("waiting_since"),
            (F.col("changed_at") + F.make_dt_interval(days=F.lit(days))).alias("due_at"),
            F.col("next_changed_at").alias("next_at"),
        )
        fresh = cut_lineage(fresh)
        append_changes(fresh, waits, "change_id", batch_id)

        judged = fresh.unionByName(_latest_due(spark, waits, before, now))
        unpaid = (F.col("due_at") <= now) & F.coalesce(F.col("next_at") > F.col("due_at"), F.lit(True))
        append_changes(judged.where(unpaid).drop("next_at"), alerts, "change_id", batch_id, deletes=judged.where(~unpaid))

    writer = times.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return start(writer, available_now, interval)
