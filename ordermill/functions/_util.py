from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed by trim_space: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(as_col(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")
