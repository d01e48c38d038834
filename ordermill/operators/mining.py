"""Frequent itemsets with Spark ML's parallel FP-Growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, items_col: str, min_support: float) -> DataFrame:
    """``items`` (sorted), ``size`` and ``baskets`` for every itemset in at least
    ``ceil(min_support * number of baskets)`` baskets.  Baskets hold distinct items."""
    model = FPGrowth(itemsCol=items_col, minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
    )
