"""Order-dependent operators that stay parallel when one group is huge.

A window partitioned only by a group key sends every row of a group to one
task; if one customer holds a third of all orders, so does that task.  The
operators here split the ordering into *buckets* - a coarsening of the sort
key that never goes backwards (a calendar day, a block of ids) - and run the
window per (group, bucket).  What crosses a bucket boundary is carried by a
small per-bucket summary: one row per (group, bucket), computed with a
partial aggregation, whose own window is bounded by the number of buckets of
a group (days on the calendar, id blocks), not by the number of rows.

Where nothing has to cross a boundary, ``separate`` leaves the summaries out.
That suits groups whose rows are bounded (one per calendar day, say): a whole
group is then one bucket.  If the bucket is a column of the table, operators in a
row with the same group, bucket and order share one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_group(
    df: DataFrame,
    group: str,
    order: list[str],
    carry: list[str],
    bucket: Column | None = None,
    separate: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of the group.

    Rows are ordered by ``order`` within ``group`` (give a total order).
    ``bucket`` must be non-decreasing along that order; the default is the
    calendar day of the first ordering column.  The first row of a group
    gets nulls.  With ``separate`` each bucket is a group of its own.
    """
    bucket = F.to_date(F.col(order[0])) if bucket is None else bucket
    if separate:
        w = Window.partitionBy(group, bucket).orderBy(*order)
        return df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])
    b = "__bucket"
    x = df.withColumn(b, bucket)
    local_w = Window.partitionBy(group, b).orderBy(*order)
    local = x.select(
        "*",
        F.row_number().over(local_w).alias("__rn"),
        *[F.lag(c).over(local_w).alias(f"prev_{c}") for c in carry],
    )
    last = x.groupBy(group, b).agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("__last"))
    bucket_w = Window.partitionBy(group).orderBy(b)
    before = last.select(group, b, F.lag("__last").over(bucket_w).alias("__before"))
    joined = local.join(before, [group, b], "left")
    fixed = {
        f"prev_{c}": F.when(F.col("__rn") == 1, F.col(f"__before.{c}")).otherwise(F.col(f"prev_{c}"))
        for c in carry
    }
    return joined.withColumns(fixed).drop(b, "__rn", "__before")


def next_in_group(
    df: DataFrame, group: str, order: list[str], carry: list[str], bucket: Column, separate: bool = False
) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: its value on the following row of the group, null on the last.

    ``bucket`` and ``separate`` are as for :func:`previous_in_group`; ``bucket`` is only null if they are separate.
    """
    if separate:
        w = Window.partitionBy(group, bucket).orderBy(*order)
        return df.select("*", *[F.lead(c).over(w).alias(f"next_{c}") for c in carry])
    b = "__bucket"
    x = df.withColumn(b, bucket)
    local_w = Window.partitionBy(group, b).orderBy(*order)
    local = x.select(
        "*",
        F.lead(F.lit(True)).over(local_w).alias("__more"),
        *[F.lead(c).over(local_w).alias(f"next_{c}") for c in carry],
    )
    first = x.groupBy(group, b).agg(F.min_by(F.struct(*carry), F.struct(*order)).alias("__first"))
    after = first.select(group, b, F.lead("__first").over(Window.partitionBy(group).orderBy(b)).alias("__after"))
    joined = local.join(after, [group, b], "left")
    fixed = {f"next_{c}": F.when(F.col("__more"), F.col(f"next_{c}")).otherwise(F.col(f"__after.{c}")) for c in carry}
    return joined.withColumns(fixed).drop(b, "__more", "__after")


def carried_forward(
    df: DataFrame, group: str, order: list[str], values: list[str], bucket: Column, separate: bool = False
) -> DataFrame:
    """Fill each null in ``values`` with the last value before it in the group, if there is one.

    ``bucket`` and ``separate`` are as for :func:`next_in_group`.
    """
    if separate:
        w = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({v: F.last(v, ignorenulls=True).over(w) for v in values})
    b = "__bucket"
    x = df.withColumn(b, bucket)
    so_far = Window.partitionBy(group, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = x.withColumns({v: F.last(v, ignorenulls=True).over(so_far) for v in values})
    last = x.groupBy(group, b).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(f"__{v}") for v in values]
    )
    earlier = Window.partitionBy(group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(group, b, *[F.last(f"__{v}", ignorenulls=True).over(earlier).alias(f"__{v}") for v in values])
    joined = local.join(before, [group, b], "left")
    return joined.withColumns({v: F.coalesce(v, f"__{v}") for v in values}).drop(b, *[f"__{v}" for v in values])


def prior_running_max(
    df: DataFrame,
    order_id: str,
    value: str,
    block_size: int = 1 << 20,
    out: str = "prior_max",
) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows with a smaller ``order_id``.

    ``order_id`` is an integer that is unique per row (drop copies first).
    Rows are cut into blocks of ``block_size`` consecutive ids; each block
    runs its own window, and the maxima of all earlier blocks come from a
    table with one row per block.  Null where no earlier row exists.
    """
    blk = "__block"
    x = df.withColumn(blk, F.floor(F.col(order_id) / F.lit(block_size)))
    in_block = Window.partitionBy(blk).orderBy(order_id).rowsBetween(Window.unboundedPreceding, -1)
    local = x.withColumn("__local", F.max(value).over(in_block))
    per_block = x.groupBy(blk).agg(F.max(value).alias("__block_max"))
    # One row per block of ids: the window below is bounded by the id range / block_size.
    earlier = Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(blk, F.max("__block_max").over(earlier).alias("__earlier"))
    return (
        local.join(carried, blk, "left")
        .withColumn(out, F.greatest("__local", "__earlier"))
        .drop(blk, "__local", "__earlier")
    )
