"""Parsers for the text fields of the wholesale sales report.

Every parser trims white space first and returns null for text that does not
have the expected shape, so that the caller can route the row to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions._util import as_col, trim_space

# Amount text: digits, optionally grouped by commas in thousands, with an
# optional two-place fraction.
_AMOUNT = r"(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?"
_US_DAY = r"^(\d{2})-(\d{2})-(\d{2})$"
_ISO_DAY = r"^(\d{4})-(\d{2})-(\d{2})$"


def parse_index(text: Column | str) -> Column:
    """Row number text (digits only) to BIGINT."""
    t = trim_space(text)
    return F.when(t.rlike(r"^\d+$"), t.try_cast("bigint"))


def parse_sale_day(text: Column | str) -> Column:
    """``MM-DD-YY`` (years 2000 + YY) or ``YYYY-MM-DD`` to DATE; impossible dates give null."""
    t = trim_space(text)
    us = F.format_string(
        "20%s-%s-%s",
        F.regexp_extract(t, _US_DAY, 3),
        F.regexp_extract(t, _US_DAY, 1),
        F.regexp_extract(t, _US_DAY, 2),
    )
    iso_text = F.when(t.rlike(_US_DAY), us).when(t.rlike(_ISO_DAY), t)
    return F.try_to_date(iso_text, "yyyy-MM-dd")


def parse_pieces(text: Column | str) -> Column:
    """Whole pieces: digits, optionally followed by ``.0``."""
    t = trim_space(text)
    return F.when(t.rlike(r"^\d+(\.0)?$"), F.regexp_replace(t, r"\.0$", "").try_cast("int"))


def parse_amount(text: Column | str, precision: int, currency_prefix: bool = False) -> Column:
    """Amount text to ``DECIMAL(precision, 2)``; with ``currency_prefix`` a leading ``₹`` is allowed."""
    t = trim_space(text)
    pattern = f"^(₹\\s*)?{_AMOUNT}$" if currency_prefix else f"^{_AMOUNT}$"
    digits = F.regexp_replace(F.regexp_replace(t, r"^₹\s*", ""), ",", "")
    return F.when(t.rlike(pattern), digits.try_cast(f"decimal({precision},2)"))


def clean_customer(name: Column | str) -> Column:
    return F.upper(trim_space(name))


def clean_size(label: Column | str) -> Column:
    return F.upper(as_col(label))
