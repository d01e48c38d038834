"""Functions callable from SQL text, and wrapping of a user's own Python functions.

The currency conversion is registered as a SQL function (``CREATE TEMPORARY
FUNCTION ... RETURN``): Catalyst inlines its body, so it runs inside
whole-stage code generation like any built-in.  Only a user's arbitrary
Python logic goes through :func:`scalar_udf`, which is an Arrow-batched
pandas UDF (one call per batch of rows, not per row).
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import INR_PER_USD

USD_FUNCTION = "inr_to_usd"


def register_usd_function(spark: SparkSession, name: str = USD_FUNCTION, rate: float = INR_PER_USD) -> str:
    """Register ``name(amount DOUBLE) -> DOUBLE`` = amount / rate for use in SQL; returns the name."""
    if not rate or rate <= 0:
        raise ValueError(f"exchange rate must be positive, got {rate!r}")
    if not name.isidentifier():
        raise ValueError(f"not a function name: {name!r}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(amount DOUBLE) RETURNS DOUBLE "
        f"RETURN amount / {float(rate)!r}"
    )
    return name


def scalar_udf(fn: Callable[[pd.Series], pd.Series], return_type: str):
    """Wrap a vectorised Python function (Series in, Series out) as a pandas UDF."""
    return F.pandas_udf(fn, return_type)


def register_scalar_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str):
    """Register a vectorised Python function under ``name`` for SQL text."""
    return spark.udf.register(name, scalar_udf(fn, return_type))
