"""Time expressions.  Stored timestamps carry no zone and are read as wall clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions._util import as_col

def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock timestamp read as UTC.

    Rounded down (so 1969-12-31 23:59:59.5 gives -1) and null for null.  It
    is computed from the calendar fields of the ``TIMESTAMP_NTZ`` value (days
    since the epoch plus the time of day), so it does not depend on the
    session time zone, not even for wall-clock times that fall into a
    daylight-saving gap of that zone.
    """
    value = as_col(ts).cast("timestamp_ntz")
    days = F.unix_date(F.to_date(value)).cast("bigint")
    return (
        days * F.lit(86_400)
        + F.hour(value).cast("bigint") * F.lit(3_600)
        + F.minute(value).cast("bigint") * F.lit(60)
        + F.second(value).cast("bigint")
    )


_TEXT_TS = r"^\s*(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\s*$"


def parse_wall_clock(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``TIMESTAMP_NTZ``; unparseable text gives null."""
    src = as_col(text)
    parts = [F.regexp_extract(src, _TEXT_TS, i) for i in range(1, 7)]
    ok = src.rlike(_TEXT_TS)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            parts[0].cast("int"),
            parts[1].cast("int"),
            parts[2].cast("int"),
            parts[3].cast("int"),
            parts[4].cast("int"),
            parts[5].cast("int"),
        ),
    )


def zoned_text_to_epoch(text: Column | str, zone: Column | str) -> Column:
    """Epoch seconds of the instant at which a clock in ``zone`` shows ``text``.

    ``zone`` is a region id or offset (``GMT``, ``Asia/Kolkata``, ``+05:30``),
    given as a literal string or a column.  The wall clock is first taken as
    UTC (session-independent), then shifted by the zone's offset at that
    local time with ``to_utc_timestamp``, which works on the raw value and
    not on the session's zone.
    """
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    wall_as_utc = epoch_seconds(parse_wall_clock(text))
    instant = F.to_utc_timestamp(F.timestamp_seconds(wall_as_utc), zone_col)
    return F.unix_seconds(instant)


def calendar_day(ts: Column | str) -> Column:
    """The calendar date of a wall-clock timestamp."""
    return F.to_date(as_col(ts))


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp or date; null for null.

    Built from the date's text rather than ``date_format``, which renders a
    ``TIMESTAMP_NTZ`` through the session time zone.
    """
    return F.substring(F.to_date(as_col(ts)).cast("string"), 1, 7)


def year_start(year: int) -> Column:
    """The first instant of ``year`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ'{int(year):04d}-01-01 00:00:00'")


def since_year(ts: Column | str, year: int) -> Column:
    """Predicate: the timestamp falls in ``year`` or later.

    Written as a comparison with the first instant of the year (not
    ``year(ts) >= year``) so that Parquet and JDBC scans can push it down.
    """
    return as_col(ts) >= year_start(year)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp read as UTC.

    Like :func:`epoch_seconds`, built from calendar fields so that the session
    time zone plays no part.
    """
    value = as_col(ts).cast("timestamp_ntz")
    days = F.unix_date(F.to_date(value)).cast("bigint")
    seconds_of_day = (
        F.hour(value).cast("bigint") * F.lit(3_600) + F.minute(value).cast("bigint") * F.lit(60)
    )
    fraction = (F.date_part(F.lit("SECOND"), value) * F.lit(1_000_000)).cast("bigint")
    return (days * F.lit(86_400) + seconds_of_day) * F.lit(1_000_000) + fraction


def instant_of(ts: Column | str) -> Column:
    """The wall-clock ``TIMESTAMP_NTZ`` read as UTC, as a ``TIMESTAMP`` instant.

    Streaming watermarks and time windows need ``TIMESTAMP`` values; this
    conversion does not consult the session time zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def wall_clock_of(instant: Column | str) -> Column:
    """The inverse of :func:`instant_of`: a ``TIMESTAMP`` rendered as UTC wall clock (``TIMESTAMP_NTZ``)."""
    micros = F.unix_micros(as_col(instant))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    in_day = micros - days.cast("bigint") * F.lit(86_400_000_000)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days)
    seconds = (in_day % F.lit(60_000_000)).cast("decimal(18,0)") / F.lit(1_000_000)
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (in_day / F.lit(3_600_000_000)).cast("int"),
        ((in_day / F.lit(60_000_000)).cast("bigint") % F.lit(60)).cast("int"),
        seconds.cast("decimal(8,6)"),
    )
