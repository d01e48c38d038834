"""Access to the document tables and the column functions shared by the operators of this package."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.text_arrays import slices


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker that waits for its next task would keep it from others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def text_function(returns: str, compute: Callable[[pa.Array], pa.Array]) -> Callable[[Column], Column]:
    """A column function that applies ``compute`` to slices of whole texts, each of bounded size."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, part in slices(texts):
                yield compute(part)
        release_memory()

    return F.arrow_udf(run, returns)


def struct_array(**columns: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def lists(values: pa.Array, counts) -> pa.ListArray:
    """List array whose i-th list takes the next ``counts[i]`` values."""
    offsets = [0, *counts.cumsum().tolist()]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
