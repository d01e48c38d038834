"""Approximate summaries and sampling.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
  use Greenwald-Khanna style sketches (``percentile_approx``); both are
  partial aggregates whose sketches merge across tasks;
* frequent items use Misra-Gries summaries: every task folds its rows,
  batch by batch, into at most ``2 * capacity`` counters, and the small
  per-task summaries are merged by a grouped sum.  Each estimate is at most
  the true count and at least the true count minus ``rows / (capacity + 1)``
  (summaries of this kind stay within that bound when merged);
* sampling keeps rows by a hash of their key and a seed, so a sample does
  not depend on how the data is partitioned and a rerun gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    for batch in batches:
        if batch.empty:
            continue
        counts = batch["item"].value_counts(dropna=True).astype("int64")
        counters = counters.add(counts, fill_value=0).astype("int64")
        if len(counters) > 2 * capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    if len(counters):
        yield pd.DataFrame({"item": counters.index.astype(object), "count": counters.values.astype("int64")})


def frequent_items(df: DataFrame, column: str, capacity: int = 1000) -> DataFrame:
    """Estimated counts of the most frequent values of ``column`` (nulls ignored).

    Returns ``item`` and ``count`` for at most ``capacity`` values per task
    summary; sort by ``count`` and take the top entries.  Values whose true
    count exceeds ``rows / (capacity + 1)`` are always present.
    """
    item_type = df.schema[column].dataType.simpleString()
    items = df.select(F.col(column).alias("item")).where(F.col("item").isNotNull())
    summaries = items.mapInPandas(
        lambda it: _misra_gries(it, capacity), schema=f"item {item_type}, count bigint"
    )
    return summaries.groupBy("item").agg(F.sum("count").alias("count"))


def unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) that is a fixed function of ``key`` and ``seed``."""
    h = F.xxhash64(key, F.lit(int(seed)))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def stratified_sample(
    df: DataFrame, key: str, stratum: Column, fractions: dict, default_fraction: float, seed: int
) -> DataFrame:
    """Keep each row with the probability given for its stratum (``default_fraction`` otherwise).

    The draw is a hash of the row's ``key`` and ``seed``: independent between
    keys, repeatable, and the same however the input is split.
    """
    prob = F.lit(float(default_fraction))
    for value, fraction in fractions.items():
        prob = F.when(stratum == F.lit(value), F.lit(float(fraction))).otherwise(prob)
    return df.where(unit_hash(F.col(key), seed) < prob)
