"""Shuffle a table into shards of equal row counts with two passes over the data.

The first pass scatters the rows over buckets by a seeded hash; the number of
buckets follows the size of the data, so that a bucket fits in a task's memory.
The second pass shuffles each bucket by itself (Fisher-Yates) and writes it.
Scattering and shuffling together put the rows in random order, which the same
seed gives again.

The position of a row in that order decides its shard and its slot there, so
shards differ by one row at most and slots have no gaps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_shuffled_shards(
    table: DataFrame, path: str, key: str, size: str, shards: int = 8, seed: int = 0, bucket_bytes: int = 32_000_000
) -> DataFrame:
    """Write ``table`` to the new folder ``path`` in random order and return it with ``shard`` and ``slot``.

    ``key`` names a column of integers that tells rows apart; rows that repeat
    a key share a bucket and stand in any order among themselves, and a null
    key is a value like any other.  ``size`` is an SQL expression for the bytes
    of a row.  Each shard is a folder of Parquet files, sorted by slot within a
    file.  Columns of ``table`` named ``shard`` or ``slot`` are replaced.  An
    empty table gives an empty folder and no rows.
    """
    table = table.drop("shard", "slot")
    spark = table.sparkSession
    total = table.agg(F.sum(F.expr(size))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).cast("int")

    # One number for each bucket; their count is the size of the data over ``bucket_bytes``.
    counts = np.zeros(buckets, dtype=np.int64)
    for number, count in table.groupBy(bucket).count().collect():
        counts[number] = count
    shared = spark.sparkContext.broadcast((counts, np.cumsum(counts) - counts))

    def positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Fisher-Yates places for the rows of one bucket, handed out as its rows pass by."""
        counts, first = shared.value
        order, at, current = np.zeros(0, dtype=np.int64), 0, -1
        for batch in batches:
            numbers = batch.to_numpy(zero_copy_only=False)
            out = np.empty(len(numbers), dtype=np.int64)
            for b in np.unique(numbers):
                if b != current:
                    order, at, current = np.random.default_rng([seed, int(b)]).permutation(counts[b]), 0, b
                mine = np.flatnonzero(numbers == b)
                out[mine] = first[b] + order[at : at + len(mine)]
                at += len(mine)
            yield pa.array(out)

    scattered = table.withColumn("_bucket", bucket).repartitionById(buckets, F.col("_bucket")).sortWithinPartitions("_bucket", key)
    placed = scattered.withColumn("_position", F.arrow_udf(positions, "bigint")("_bucket"))
    placed = placed.withColumns({"shard": F.pmod("_position", F.lit(shards)).cast("int"), "slot": F.floor(F.col("_position") / shards).cast("long")})
    schema = placed.drop("_bucket", "_position").schema
    placed.drop("_bucket", "_position").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)
