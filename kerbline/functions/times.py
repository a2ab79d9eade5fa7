"""Duration and UTC date helpers that use epoch microseconds to ignore the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.numbers import ColumnOrName, floor_div

# Time units, in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: int) -> Column:
    """Return ``end - start`` in fractional units; negative if ``end`` is earlier."""
    return elapsed_micros(start, end) / unit


def add_micros(timestamp: ColumnOrName, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def periods_since_epoch(timestamp: ColumnOrName, unit: int) -> Column:
    """Return the number of whole units between 1970-01-01 00:00 UTC and the timestamp."""
    return floor_div(F.unix_micros(timestamp), unit)


def hour_start(timestamp: ColumnOrName) -> Column:
    return F.timestamp_micros(periods_since_epoch(timestamp, HOUR) * HOUR)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(periods_since_epoch(timestamp, HOUR), F.lit(24)).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def week_start(date: ColumnOrName) -> Column:
    return F.trunc(date, "week")


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return week_start(utc_date(timestamp))


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``2025-04-01T13:00:00+00:00``, adding six fractional digits if nonzero."""
    micros_of_day = F.pmod(F.unix_micros(timestamp), F.lit(DAY))
    time_part = F.format_string(
        "T%02d:%02d:%02d.%06d+00:00",
        F.floor(micros_of_day / HOUR),
        F.floor(micros_of_day % HOUR / MINUTE),
        F.floor(micros_of_day % MINUTE / SECOND),
        micros_of_day % SECOND,
    )
    return F.concat(
        utc_date(timestamp).cast("string"), F.replace(time_part, F.lit(".000000"))
    )
