"""Wall-clock time expressions for ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970 on the wall clock, with no zone applied.

    Built from the calendar day and the time-of-day fields, which Spark reads
    from ``timestamp_ntz`` without a zone; differences of timestamps would
    convert through the session zone and shift by an hour across daylight
    saving changes.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (days * 86_400_000_000 + F.hour(ts).cast("long") * 3_600_000_000
            + F.minute(ts).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long"))


def hour_start(ts: Column) -> Column:
    """The wall-clock hour a time lies in, as ``timestamp_ntz``."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero)


def day_of_week(ts: Column) -> Column:
    """0 for Monday to 6 for Sunday (``dayofweek`` would give Monday = 2)."""
    return F.weekday(ts)


def calendar_columns(ts: Column) -> list[Column]:
    return [F.hour(ts).alias("hour"), day_of_week(ts).alias("day_of_week"),
            F.month(ts).alias("month")]


def day_name(ts: Column) -> Column:
    """English day name of the wall-clock date (no zone involved)."""
    return F.date_format(F.to_date(ts), "EEEE")


def month_name(ts: Column) -> Column:
    """English month name of the wall-clock date (no zone involved)."""
    return F.date_format(F.to_date(ts), "MMMM")
