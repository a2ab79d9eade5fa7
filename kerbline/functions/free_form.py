"""A permissive CSV dialect for files written for a database bulk loader."""

import string
from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.csv_dialect import QUOTED_TEXT, CsvDialect
from kerbline.functions.numbers import is_finite
from kerbline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    add_micros,
)

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_MONTH = (
    "(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
_WEEKDAY = "(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_YEAR = r"(\d{4}|\d\d?)(?![\d:])"
_SEPARATOR = r"[-/., ]+"
_CLOCK = r"\d\d?:[\d:.]++(?: ?[ap]m\b)?"

# Fixed UTC offset in hours for each time zone abbreviation, with no DST adjustment.
_ZONE_HOURS = {
    "hst": -10,
    "pst": -8,
    "mst": -7,
    "pdt": -7,
    "cst": -6,
    "mdt": -6,
    "cdt": -5,
    "est": -5,
    "edt": -4,
    "nst": -3.5,
    "gmt": 0,
    "utc": 0,
    "wet": 0,
    "z": 0,
    "zulu": 0,
    "bst": 1,
    "cet": 1,
    "cest": 2,
    "eet": 2,
    "ist": 2,
    "sast": 2,
    "eest": 3,
    "msk": 3,
    "hkt": 8,
    "jst": 9,
    "kst": 9,
    "acst": 9.5,
    "aest": 10,
    "aedt": 11,
    "nzst": 12,
    "nzdt": 13,
}

# Applied in order, these rules normalize timestamps to "year|month|day time zone". Day-of-year
# dates leave the month empty, and Julian days also leave the year empty. No date rule matches a
# pipe-delimited date, so a date is never rewritten twice.
_REWRITES = (
    (r"\|", "?"),
    (r"\A\s+|\s+\z", ""),
    (r"\s+", " "),
    (r"\Aepoch\z", "1970-01-01"),
    (r" allballs\b", " 00:00 z"),
    (rf"\A{_WEEKDAY}(?:, ?| )", ""),
    (
        rf"\A{_MONTH} (\d\d?),? ({_CLOCK}) (\d{{4}})",
        "$4|$1|$2 $3",
    ),  # Apr 1 13:05:00 2025
    (
        rf"\A{_MONTH} (\d\d?),? ({_CLOCK} ?\S+) (\d{{4}})\z",
        "$4|$1|$2 $3",
    ),  # Apr 1 13:05 UTC 2025
    (rf"\A{_MONTH}{_SEPARATOR}(\d\d?){_SEPARATOR}{_YEAR}", "$3|$1|$2"),  # April 1, 2025
    (rf"\A(\d\d?){_SEPARATOR}{_MONTH}{_SEPARATOR}{_YEAR}", "$3|$2|$1"),  # 01-Apr-25
    (rf"\A(\d{{4}}){_SEPARATOR}{_MONTH}{_SEPARATOR}(\d\d?)", "$1|$2|$3"),  # 2025-Apr-01
    (rf"\A(\d\d?)[-/.](\d\d?)[-/.]{_YEAR}", "$3|$1|$2"),  # 4/1/2025
    (r"\A(\d{4})[-/.](\d\d?)[-/.](\d\d?)", "$1|$2|$3"),  # 2025/4/1
    (r"\A(\d{4})[-/.](\d{3})(?!\d)", "$1||$2"),  # 2025.091
    (r"\Aj ?(\d{7})", "||$1"),  # J2460767
    (r"\A(\d{4}|\d\d)(\d\d)(\d\d)(?!\d)", "$1|$2|$3"),  # 20250401
    (r"(?<=[ T])(\d\d)(\d\d)(\d\d)(?!\d)", "$1:$2:$3"),  # 130500
)
_TIMESTAMP_PARTS = (
    r"\A(\d*)\|(\d*|[a-z]{3})(?:(?<=[a-z])[a-z]+)?\|(\d{1,7})(?!\d)"
    r"(?:[ T,]+(\d\d?):(\d\d?)(?::(\d\d?(?:\.\d*)?))? ?([ap]m(?![a-z]))?)?"
    r" *(?:(utc|gmt)?([+-])(\d\d??)(?::?(\d\d)(?::(\d\d))?)?|([a-z][\w/+-]*))?\z"
)
_PART_COUNT = 13
_NOT_FINITE = r"(?i)\A(nan|[+-]?inf(inity)?)\z"
_OUT_OF_RANGE_OFFSET = r"[+-]1[6-9](:\d\d)? *\z"

# The Julian day number of 1970-01-01, and the range of years 1 to 9999 in days since that epoch.
_EPOCH_JULIAN_DAY = 2_440_588
_EPOCH_DAY_RANGE = -719_162, 2_932_896


class FreeFormDialect(CsvDialect):
    """A permissive dialect that parses strict-dialect formats identically and also accepts:

    - quotes around any part of a field (``ab"c,d"e``), and CRLF or CR line endings;
    - ``NaN``, ``Infinity`` and ``inf``, and any whitespace around a number or timestamp;
    - dates with month names, weekdays, slashes, dots, two-digit years or no separators (parsed
      month-first when ambiguous), as well as ``2025.091``, ``J2460767`` and ``epoch``;
    - times that are omitted, lack seconds, use AM/PM, are ``24:00``, a leap second or
      ``allballs``, have more than six fractional digits, or precede the year;
    - offsets like ``-8``, ``+0530`` and ``+07:30:00``, POSIX-style ``GMT+3`` (three hours behind
      UTC), common abbreviations, and case-insensitive time zone names. A local time in a DST gap
      uses the offset before the transition, and an ambiguous one uses the offset after it.

    It rejects NUL bytes and invalid UTF-8 (even in the header), numbers outside the range of a
    double, offsets of 16 hours or more, years outside 1 to 9999, and special timestamp values
    with no fixed instant, such as ``now`` and ``infinity``.
    """

    name = "free_form"
    field_pattern = r'(?:"[^"]*+"|[^",]++)*+'
    ends_lines_at_cr = True

    def is_misencoded(self, record_text: Column, is_header: Column) -> Column:
        return ~F.is_valid_utf8(record_text) | record_text.contains("\0")

    def fields(self, record_text: Column) -> Column:
        without_line_end = F.regexp_replace(record_text, r"\r\z", "")
        return super().fields(F.regexp_replace(without_line_end, r"\r\n?", "\n"))

    def text(self, field: Column) -> Column:
        unquoted = F.regexp_replace(field, f'"({QUOTED_TEXT})"', "$1")
        return F.when(field != "", F.replace(unquoted, F.lit('""'), F.lit('"')))

    def number(self, text: Column) -> Column:
        trimmed = F.btrim(text, F.lit(" \t\r\n"))
        value = super().number(trimmed)
        is_in_range = is_finite(value) & (
            (value != 0) | ~trimmed.rlike(r"\A[^eE]*[1-9]")
        )
        return F.when(trimmed.rlike(_NOT_FINITE), trimmed.try_cast("double")).when(
            is_in_range, value
        )

    def timestamp(self, text: Column) -> Column:
        rewritten = reduce(
            lambda acc, rule: F.regexp_replace(acc, f"(?i){rule[0]}", rule[1]),
            _REWRITES,
            text,
        )
        parts = _evaluate_once(rewritten, _split_parts)
        strict_ts = F.when(~text.rlike(_OUT_OF_RANGE_OFFSET), super().timestamp(text))
        return F.coalesce(strict_ts, _evaluate_once(parts, _timestamp_from_parts))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), func)[0]


def _split_parts(rewritten: Column) -> Column:
    pattern = f"(?i){_TIMESTAMP_PARTS}"
    group_refs = ",".join(f"${index + 1}" for index in range(_PART_COUNT))
    delimited = F.regexp_replace(rewritten, pattern, group_refs)
    return F.when(rewritten.rlike(pattern), F.split(delimited, ","))


def _timestamp_from_parts(parts: Column) -> Column:
    fields = [parts[index] for index in range(_PART_COUNT)]
    date_parts = fields[:3]
    time_parts = fields[3:7]
    offset_parts = fields[7:-1]
    zone = fields[-1]
    local_ts = F.timestamp_micros(
        _days_since_epoch(*date_parts) * DAY + _time_of_day(*time_parts)
    )
    abbr_offsets = ",".join(
        f"{abbr}:{int(hours * HOUR)}" for abbr, hours in _ZONE_HOURS.items()
    )
    zone_offset = F.try_element_at(
        F.str_to_map(F.lit(abbr_offsets)), _ascii_lower(zone)
    ).cast("long")
    utc_offset = F.when(zone == "", _utc_offset_micros(*offset_parts)).otherwise(
        zone_offset
    )
    zoned_ts = F.struct(local_ts.alias("local"), _zone_id(zone).alias("zone"))
    return F.coalesce(
        add_micros(local_ts, -utc_offset), _evaluate_once(zoned_ts, _to_utc)
    )


def _utc_offset_micros(posix_name: Column, sign: Column, *components: Column) -> Column:
    """Return the UTC offset in microseconds. A POSIX-style UTC or GMT prefix inverts the sign."""
    hours, minutes, seconds = (
        _number_or_zero(component, "long") for component in components
    )
    is_valid = (hours < 16) & (minutes < 60) & (seconds < 60)
    magnitude = F.when(is_valid, hours * HOUR + minutes * MINUTE + seconds * SECOND)
    return magnitude * F.when((sign == "+") == (posix_name == ""), 1).otherwise(-1)


def _days_since_epoch(year: Column, month: Column, day: Column) -> Column:
    year_no, day_no = _number_or_zero(year, "int"), day.cast("long")
    year_no = F.when(F.length(year) == 4, year_no).otherwise(
        (year_no + 30) % 100 + 1970
    )
    month_from_name = F.find_in_set(_ascii_lower(month), F.lit(",".join(_MONTHS)))
    month_no = F.when(month_from_name > 0, month_from_name.cast("string")).otherwise(
        month
    )

    def to_epoch_days(month_and_day: Column) -> Column:
        date = F.format_string("%04d-%s", year_no, month_and_day).try_cast("date")
        return F.unix_date(date).cast("long")

    days_from_ordinal = to_epoch_days(F.lit("1-1")) + day_no - 1
    epoch_days = (
        F.when(year == "", day_no - _EPOCH_JULIAN_DAY)
        .when(month != "", to_epoch_days(F.concat_ws("-", month_no, day)))
        .when(
            (day_no > 0) & (days_from_ordinal <= to_epoch_days(F.lit("12-31"))),
            days_from_ordinal,
        )
    )
    return _evaluate_once(
        epoch_days, lambda days: F.when(days.between(*_EPOCH_DAY_RANGE), days)
    )


def _time_of_day(hour: Column, minute: Column, second: Column, am_pm: Column) -> Column:
    hour = _number_or_zero(hour, "long")
    minute = _number_or_zero(minute, "long")
    hour = F.when(am_pm == "", hour).when(
        hour <= 12, hour % 12 + F.when(_ascii_lower(am_pm) == "pm", 12).otherwise(0)
    )
    sec_micros = F.rint(_number_or_zero(second, "double") * SECOND).cast("long")
    total_micros = hour * HOUR + minute * MINUTE + sec_micros
    return F.when(
        (minute < 60) & (sec_micros < 61 * SECOND) & (total_micros <= DAY), total_micros
    )


def _zone_id(name: Column) -> Column:
    position = F.find_in_set(_ascii_lower(name), F.lit(_zone_ids().lower()))
    return F.get(F.split(F.lit(_zone_ids()), ","), position - 1)


@cache
def _zone_ids() -> str:
    """Return the IANA time zone IDs available to Spark as a comma-separated string."""
    java = SparkSession.active()._jvm.java
    return java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())


def _to_utc(reading: Column) -> Column:
    """Convert a struct of ``local`` timestamp and ``zone`` to UTC.

    Ambiguous local times resolve to the later instant, whereas Spark defaults to the earlier one.
    """
    local_ts, zone = reading["local"], reading["zone"]
    default_ts = F.to_utc_timestamp(local_ts, zone)
    next_day = add_micros(default_ts, DAY)
    later_ts = add_micros(
        local_ts, elapsed_micros(F.from_utc_timestamp(next_day, zone), next_day)
    )
    return F.when(F.from_utc_timestamp(later_ts, zone) == local_ts, later_ts).otherwise(
        default_ts
    )


def _number_or_zero(digits: Column, data_type: str) -> Column:
    return F.concat(F.lit("0"), digits).cast(data_type)


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters without loading the Unicode case tables that ``lower`` requires."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


FREE_FORM = FreeFormDialect()
