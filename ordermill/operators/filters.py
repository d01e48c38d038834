"""Row filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.time import since_year


def any_null(columns: list[str]) -> Column:
    """True where at least one of ``columns`` is null (NaN, '' and -1 are values)."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def filter_any_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with a null in any of ``columns`` (all columns by default)."""
    return df.where(any_null(columns or df.columns))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose value equals a literal; nulls are dropped."""
    return df.where(F.col(column) == F.lit(value))


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows containing a match of ``pattern`` anywhere (unanchored); nulls are dropped."""
    return df.where(F.col(column).rlike(pattern))


def filter_since_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Keep rows dated in ``year`` or later; the predicate reaches the scan."""
    return df.where(since_year(column, year))
