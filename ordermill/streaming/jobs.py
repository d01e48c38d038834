"""Streaming ingest and report jobs.

Each ``start_*`` function returns the running :class:`StreamingQuery`.  Pass
``available_now=True`` to process what is in the folder and stop (a
scheduled, restartable batch); otherwise the query keeps polling every
``interval``.  A batch takes all files that have arrived, or at most
``files_per_batch``.

Jobs that update rows write change tables: each batch appends its own rows
under its number, and :func:`ordermill.sinks.warehouse.read_latest` gives the
current rows.  Batch numbers belong to the checkpoint, so a job that starts
over with a new checkpoint needs a new target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.csv_format import read_options
from ordermill.functions.money import as_money
from ordermill.functions.tags import tag_set
from ordermill.functions.time import calendar_day, instant_of, wall_clock_of
from ordermill.operators.changes import apply_summary, summarise_changes
from ordermill.plans.sales_reports import TYPED_COLUMNS, parse_sale_rows
from ordermill.session import cut_lineage
from ordermill.sinks.warehouse import WarehouseTable, append_changes, exists, read
from ordermill.tables import SCHEMAS


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """A folder read as a stream of files with a declared schema, oldest files first."""
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def start(writer, available_now: bool, interval: str) -> StreamingQuery:
    """Start a stream that stops when it has caught up, or polls every ``interval``."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_item_load(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the rows of every new order-item file to the Parquet folder ``target``.

    The file sink records each batch's files in its own log together with
    the checkpoint, so a restart never writes a batch twice.
    """
    rows = file_stream(spark, source, SCHEMAS["order_items"], files_per_batch=files_per_batch)
    writer = rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return start(writer.outputMode("append"), available_now, interval)


def start_change_dedupe(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Forward each change_id the first time it is seen, to the Parquet folder ``target``.

    No watermark: a repeated delivery is recognised however late it comes.
    The seen ids are the query's state (one key per change; use the RocksDB
    state store for large feeds).
    """
    changes = file_stream(spark, source, SCHEMAS["order_changes"], files_per_batch=files_per_batch).dropDuplicates(["change_id"])
    writer = changes.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return start(writer.outputMode("append"), available_now, interval)


def _append_batch(target: WarehouseTable, key: str | list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, target, key, batch_id)

    return write


def start_daily_order_counts(
    spark: SparkSession,
    source: str,
    target: WarehouseTable,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep orders per calendar day (null dates one group) in ``target``, updated after each batch."""
    orders = file_stream(spark, source, SCHEMAS["shop_orders"], files_per_batch=files_per_batch)
    counts = orders.groupBy(calendar_day("order_date").alias("order_day")).agg(F.count(F.lit(1)).alias("orders"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_batch(target, "order_day"))
    )
    return start(writer, available_now, interval)


def month_start(ts) -> F.Column:
    """First instant of the calendar month of a wall-clock timestamp (as ``TIMESTAMP_NTZ``)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def start_monthly_tag_counts(
    spark: SparkSession,
    source: str,
    target: WarehouseTable,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep posts per (calendar month, normalised tag) in ``target``, updated after each batch.

    Months are plain grouping keys, so a post is counted however late it
    arrives; the state holds one row per month and tag.
    """
    posts = file_stream(spark, source, SCHEMAS["question_posts"], files_per_batch=files_per_batch)
    tags = posts.select(month_start(F.col("creation_date")).alias("month_start"), F.explode(tag_set("tags")).alias("tag"))
    counts = tags.groupBy("month_start", "tag").agg(F.count(F.lit(1)).alias("posts"))

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_batch(target, ["month_start", "tag"]))
    )
    return start(writer, available_now, interval)


def start_hourly_revenue(
    spark: SparkSession,
    source: str,
    orders: DataFrame,
    target: str,
    checkpoint: str,
    lateness: str = "2 hours",
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Hourly line revenue of streamed order items, finalised once the watermark passes the hour.

    Items are joined to the (static) orders table for their order time (the
    wall clock read as UTC).  The watermark trails the latest order time
    seen by ``lateness``; an hour is
    written once, when the watermark passes its end, and lines for an hour
    already written are dropped.

    An order dated later than the batch that reads its lines has a wrong or
    placeholder date.  It would move the watermark past all real orders, so its
    lines are left out; :func:`lines_dated_ahead` reports them.
    """
    items = file_stream(spark, source, SCHEMAS["order_items"], files_per_batch=files_per_batch)
    placed = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", instant_of("order_date").alias("placed_at")
    )
    lines = items.join(placed, items["order_item_order_id"] == placed["order_id"])
    lines = lines.where(F.col("placed_at") <= F.current_timestamp())
    hourly = (
        lines.withWatermark("placed_at", lateness)
        .groupBy(F.window("placed_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(as_money("order_item_subtotal")).alias("revenue"),
        )
        .select(
            wall_clock_of("w.start").alias("hour_start"),
            wall_clock_of("w.end").alias("hour_end"),
            "lines",
            F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue"),
        )
    )
    writer = hourly.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return start(writer.outputMode("append"), available_now, interval)


def lines_dated_ahead(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order items whose order is dated in the future, with its ``order_date``; the hourly revenue leaves them out."""
    ahead = orders.where(instant_of("order_date") > F.current_timestamp()).select("order_id", "order_date")
    return items.join(ahead, items["order_item_order_id"] == ahead["order_id"]).drop("order_id")


def start_sale_report_ingest(
    spark: SparkSession,
    source: str,
    target: WarehouseTable,
    quarantine: WarehouseTable,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Parse each new sales-report CSV file and merge it into the typed table by sale_index.

    Unparseable rows are merged into ``quarantine`` by report_index, so a
    row repeated in two files lands once in either table.
    """
    raw = file_stream(
        spark, source, SCHEMAS["sale_report"], fmt="csv", files_per_batch=files_per_batch,
        **read_options(multi_line=True, mode="PERMISSIVE"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_sale_rows(batch.dropDuplicates(["report_index"])).persist()
        try:
            typed = parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
            append_changes(typed, target, "sale_index", batch_id)
            bad = parsed.where(F.col("reason").isNotNull()).select(*batch.columns, "reason")
            append_changes(bad, quarantine, "report_index", batch_id)
        finally:
            parsed.unpersist()

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return start(writer, available_now, interval)


def start_order_changes_upsert(
    spark: SparkSession,
    source: str,
    base: WarehouseTable,
    target: WarehouseTable,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep ``target`` equal to the ``base`` orders with every change seen so far applied.

    The stream keeps, per order, the summary of all its changes (last
    INSERT/DELETE and last UPDATE; see :mod:`ordermill.operators.changes`)
    as streaming state.  Each batch emits the summaries of the orders it
    touched; those orders are recomputed from their starting rows and added
    to ``target`` (as deleted ones if they are gone).  Because the summary covers the
    whole history of an order, a change that arrives late still lands in
    its place, and replaying a batch after a restart writes the same rows.
    """
    changes = file_stream(spark, source, SCHEMAS["order_changes"], files_per_batch=files_per_batch)
    summaries = summarise_changes(changes)
    if not exists(spark, target):
        append_changes(read(spark, base), target, "order_id", version=-1)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)  # read several times below
        touched = batch.select("order_id")
        starting = read(spark, base).join(touched, "order_id", "left_semi")
        # An order that a batch both deletes and updates counts as updated, so all touched ones may be listed.
        append_changes(apply_summary(starting, batch), target, "order_id", batch_id, deletes=touched)

    writer = summaries.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return start(writer, available_now, interval)


__all__ = [
    "file_stream",
    "start_item_load",
    "start_change_dedupe",
    "start_daily_order_counts",
    "start_monthly_tag_counts",
    "start_hourly_revenue",
    "lines_dated_ahead",
    "start_sale_report_ingest",
    "start_order_changes_upsert",
]
