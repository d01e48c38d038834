"""Column expressions used by the jobs.  All are native Spark expressions
(whole-stage code generation, no Python in the plan) except the explicit
user-function helpers in :mod:`ordermill.functions.udfs`."""

from ordermill.functions.money import as_money, to_usd
from ordermill.functions.status import default_status, normalise_status, recode_status
from ordermill.functions.tags import split_literal, tag_set
from ordermill.functions.time import (
    calendar_day,
    epoch_seconds,
    month_label,
    since_year,
    zoned_text_to_epoch,
)

__all__ = [
    "as_money",
    "to_usd",
    "default_status",
    "normalise_status",
    "recode_status",
    "split_literal",
    "tag_set",
    "calendar_day",
    "epoch_seconds",
    "month_label",
    "since_year",
    "zoned_text_to_epoch",
]
