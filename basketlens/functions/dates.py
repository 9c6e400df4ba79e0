"""Purchase-time parsing and whole-day arithmetic as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted purchase date shapes after trimming: yyyy-MM-dd or yyyy-MM-dd HH:mm:ss.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-5][0-9])?\z"
WHITE_SPACE = " \t\n\r\x0b\x0c"

MICROS_PER_DAY = 86_400_000_000


def purchase_time(text: Column | str) -> Column:
    """Parse purchase date text to ``timestamp_ntz``; anything else gives null.

    White space around the text is removed, then it must be ``yyyy-MM-dd`` (midnight) or
    ``yyyy-MM-dd HH:mm:ss``.  Impossible calendar values (Feb 30, hour 24) give
    null too.  The result does not depend on the session time zone.
    """
    t = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    has_time = F.length(t) > 10
    parsed = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2),
        F.when(has_time, part(12, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(15, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(18, 2)).otherwise(F.lit(0)),
    )
    return F.when(t.rlike(ISO_DATE_SHAPE), parsed)


def purchase_time_strict(text: Column | str) -> Column:
    """As :func:`purchase_time`, but a non-null text that does not parse fails the job."""
    raw = F.col(text) if isinstance(text, str) else text
    parsed = purchase_time(raw)
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable purchase date: '"), raw, F.lit("'")))
                  .cast("timestamp_ntz")).otherwise(parsed)


def year_month(ts: Column | str) -> Column:
    """Month key ``yyyy-MM`` of a timestamp."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour days from ``start`` to ``end``, floored (negative if end < start).

    23:00 to 01:00 the next day is 0 days: elapsed time counts, not date boundaries.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("long")


def shift_days(ts: Column, days: int) -> Column:
    """Move a timestamp by a whole number of days."""
    if not days:
        return ts
    return ts + F.make_dt_interval(F.lit(days))
