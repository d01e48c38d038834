"""Money expressions.

Amounts arrive as doubles in INR.  Sums are taken over two-place decimals so
that the result is exact and does not depend on the order in which partitions
are combined; only the final value is turned back into a double where a report
asks for one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions._util import as_col

# Rupees per US dollar used by the order reports.
INR_PER_USD = 80.0


def to_usd(amount: Column | str, rate: float = INR_PER_USD) -> Column:
    """Convert an INR amount to USD: ``amount / rate`` as an unrounded double; null stays null."""
    if not rate or rate <= 0:
        raise ValueError(f"exchange rate must be positive, got {rate!r}")
    return as_col(amount).cast("double") / F.lit(float(rate))


def as_money(amount: Column | str, precision: int = 12) -> Column:
    """An amount as ``DECIMAL(precision, 2)``, rounded half up to the paisa.

    Summing ``DECIMAL(12, 2)`` gives ``DECIMAL(22, 2)``, which cannot overflow
    for any realistic number of lines.
    """
    return as_col(amount).cast(f"decimal({precision},2)")
