"""Order status expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions._util import as_col, trim_space

# The status recoding of the order report: an order still being processed is
# reported to customers as waiting.
PROCESSING_TO_WAITING = {"PROCESSING": "Waiting"}

# The order statuses the order database uses, in upper case.
ORDER_STATUSES = (
    "COMPLETE",
    "PENDING_PAYMENT",
    "PROCESSING",
    "PENDING",
    "CLOSED",
    "ON_HOLD",
    "SUSPECTED_FRAUD",
    "CANCELED",
    "PAYMENT_REVIEW",
)


def recode_status(status: Column | str, mapping: Mapping[str, str] = PROCESSING_TO_WAITING) -> Column:
    """Replace statuses equal to a mapping key (exact, case-sensitive) by its value.

    Any other value, null included, passes through unchanged.
    """
    src = as_col(status)
    if not mapping:
        return src
    items = list(mapping.items())
    expr = F.when(src == F.lit(items[0][0]), F.lit(items[0][1]))
    for key, value in items[1:]:
        expr = expr.when(src == F.lit(key), F.lit(value))
    return expr.otherwise(src)


def normalise_status(status: Column | str) -> Column:
    """Trim white space and upper-case; an empty result becomes null."""
    cleaned = F.upper(trim_space(status))
    return F.when(cleaned == F.lit(""), F.lit(None).cast("string")).otherwise(cleaned)


def is_blank(value: Column | str) -> Column:
    """True for a non-null string that is empty or only white space."""
    return trim_space(value) == F.lit("")


def default_status(status: Column | str, default: str = "UNKNOWN") -> tuple[Column, Column]:
    """(status with ``default`` for null or blank values, flag of where it was applied)."""
    src = as_col(status)
    missing = src.isNull() | is_blank(src)
    return F.when(missing, F.lit(default)).otherwise(src), missing
