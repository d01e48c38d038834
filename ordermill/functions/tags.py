"""Tag list expressions.  Tags arrive as one string joined by a delimiter."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions._util import WHITE_SPACE_CLASS, as_col

TAG_DELIMITER = "|"


def split_literal(text: Column | str, delimiter: str = TAG_DELIMITER) -> Column:
    """Split on a literal delimiter, keeping empty and repeated tokens.

    A null string gives null; an empty string gives one empty token.  Spark's
    ``split`` takes a regular expression, so the delimiter is escaped.
    """
    return F.split(as_col(text), re.escape(delimiter), -1)


def tag_set(text: Column | str, delimiter: str = TAG_DELIMITER) -> Column:
    """The normalised tag set of a post.

    Tokens are trimmed of white space and lower-cased, empty ones dropped and
    each distinct tag kept once.  Null or empty input gives an empty array.
    """
    tokens = split_literal(F.coalesce(as_col(text), F.lit("")), delimiter)
    cleaned = F.transform(
        tokens,
        lambda t: F.lower(F.regexp_replace(t, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")),
    )
    return F.array_distinct(F.filter(cleaned, lambda t: t != F.lit("")))
