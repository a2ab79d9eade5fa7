"""Test parsing with each CSV dialect. The malformed records are synthetic test data."""

import math
from datetime import UTC, datetime

import pytest

from kerbline.functions.csv_dialect import STRICT
from kerbline.functions.free_form import FREE_FORM
from kerbline.plans.parsing import parse_records
from kerbline.schemas import BUCKET_RECORD_SCHEMA, RIDES
from kerbline.sources.tables import create_local_df

both_dialects = pytest.mark.parametrize(
    "dialect", [STRICT, FREE_FORM], ids=["strict", "free form"]
)


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


AFTERNOON = utc(2025, 4, 1, 13, 5)

STRICT_TIMES = {
    "2025-04-01 13:05:00": AFTERNOON,
    "2025-04-01T13:05:00Z": AFTERNOON,
    "  2025-04-01 13:05:00 UTC ": AFTERNOON,
    "2025-04-01 10:05:00-03": AFTERNOON,
    "2025-04-01T18:35:00+05:30": AFTERNOON,
    "2024-02-29 00:00:00.25 ": utc(2024, 2, 29, 0, 0, 0, 250_000),
}
LOOSE_TIMES = {
    "2025-04-01": utc(2025, 4, 1),
    "2025-4-1 13:05": AFTERNOON,
    "April 1, 2025 1:05 PM": AFTERNOON,
    "april 1 2025, 12:05 am": utc(2025, 4, 1, 0, 5),
    "Tue Apr  1 06:05:00 2025 PDT": AFTERNOON,
    "Tuesday, 1 April 2025 15:05:00 +0200": AFTERNOON,
    "01-Apr-25 13:05": AFTERNOON,
    "Apr-12-25 13:05": utc(2025, 4, 12, 13, 5),
    "2025-Apr-01 13:05 z": AFTERNOON,
    "4/1/2025 5:05-8": AFTERNOON,
    "04/12/99": utc(1999, 4, 12),
    "2025/04/01 18:35+530": AFTERNOON,
    "2025.04.01 15:05 Europe/Paris": AFTERNOON,
    "20250401T130500Z": AFTERNOON,
    "250401 130500.5": utc(2025, 4, 1, 13, 5, 0, 500_000),
    "2025-03-31 24:00:00": utc(2025, 4, 1),
    "2025-04-01 13:04:60": AFTERNOON,
    "2025-04-01 13:04:59.9999999": AFTERNOON,
    "\tepoch": utc(1970, 1, 1),
    "2025-04-01 22:05 JST": AFTERNOON,
    "2025-04-01 16:05 msk": AFTERNOON,
    "2025-04-01 23:05 AEST": AFTERNOON,
    "2025-04-01 09:35 NST": AFTERNOON,
    "2025-04-01 14:05 CET": AFTERNOON,
    "Tue Apr 1 13:05:00 UTC 2025": AFTERNOON,
    "Tue Apr 1 10:35:00pm ACST 2025": AFTERNOON,
    "Apr 1 6:05 AM 2025 PST8PDT": AFTERNOON,
    "2025-04-01 15:05 europe/paris": AFTERNOON,
    "2025-04-01 9:05 AMERICA/NEW_YORK": AFTERNOON,
    "2025-03-30 02:30 Europe/Paris": utc(2025, 3, 30, 1, 30),
    "2025-10-26 02:30 Europe/Paris": utc(2025, 10, 26, 1, 30),
    "2025-10-26 01:30 Europe/Paris": utc(2025, 10, 25, 23, 30),
    "2025-04-01 20:35:15+07:30:15": AFTERNOON,
    "2025-04-01 10:05 GMT+3": AFTERNOON,
    "2025-04-01 18:50 utc-05:45": AFTERNOON,
    "2025.091 13:05": AFTERNOON,
    "2024.366": utc(2024, 12, 31),
    "J2460767 1:05:00pm": AFTERNOON,
    "2025-04-01 allballs": utc(2025, 4, 1),
    "4/1/5": utc(2005, 4, 1),
    "2025-03-31 23:59:60": utc(2025, 4, 1),
}
BAD_TIMES = ["", " ", "08:00:00", "2025", "now", "infinity", "0000-01-01 00:00:00"]
BAD_TIMES += [
    "2025-04-31 08:00:00",
    "2025-02-29 08:00:00",
    "2025-04-01 24:00:01",
    "13/13/2025",
]
BAD_TIMES += [
    "2025-04-01 13:05 PM",
    "2025-04-01 08:00 Mars/Base",
    "2025-04-01 08:00:00 XYZ",
]
BAD_TIMES += [
    "2025-Marble-01",
    "2025-4x-01",
    "2025-04-01 08:61:00",
    "2025-04-01 08:00:61",
]
BAD_TIMES += [
    "2025.366",
    "2025.000",
    "J9999999",
    "28/04/2025",
    "2025-04-01 08:00 +16",
    "allballs",
]

STRICT_NUMBERS = {"-3": -3.0, ".5": 0.5, "+2.5e+01": 25.0, " 1E-2 ": 0.01, "7.": 7.0}
LOOSE_NUMBERS = {
    "\t4\n": 4.0,
    "4\n": 4.0,
    "Infinity": math.inf,
    "-inf": -math.inf,
    "nan": math.nan,
}
BAD_NUMBERS = ["", " ", "1.5d", "3,40", "1e", ".", "--1", "1 000", "１２"]


def parse(spark, lines, dialect):
    records = [
        ("rides.csv", record_no, line) for record_no, line in enumerate(lines, 2)
    ]
    parsed_df = parse_records(
        create_local_df(spark, records, BUCKET_RECORD_SCHEMA), RIDES, dialect
    )
    return parsed_df.orderBy("record_no").toArrow().to_pylist()


def parse_times(spark, raw_values, dialect):
    rows = parse(spark, [f'r,v,"{text}",,,,,,' for text in raw_values], dialect)
    return {
        text: row["problem"] or row["time_ride_start"]
        for text, row in zip(raw_values, rows)
    }


def parse_numbers(spark, raw_values, dialect):
    rows = parse(spark, [f'r,v,,,,,,,"{text}"' for text in raw_values], dialect)
    return {
        text: row["problem"] or row["gross_amount"]
        for text, row in zip(raw_values, rows)
    }


@both_dialects
def test_parses_strict_formats(spark, dialect):
    assert parse_times(spark, STRICT_TIMES, dialect) == STRICT_TIMES
    assert parse_numbers(spark, STRICT_NUMBERS, dialect) == STRICT_NUMBERS


@both_dialects
def test_rejects_invalid_timestamps_and_numbers(spark, dialect):
    assert parse_times(spark, BAD_TIMES, dialect) == dict.fromkeys(
        BAD_TIMES, "bad_timestamp"
    )
    assert parse_numbers(spark, BAD_NUMBERS, dialect) == dict.fromkeys(
        BAD_NUMBERS, "bad_number"
    )


def test_only_free_form_parses_loose_formats(spark):
    assert parse_times(spark, LOOSE_TIMES, FREE_FORM) == LOOSE_TIMES
    numbers = parse_numbers(spark, LOOSE_NUMBERS, FREE_FORM)
    assert numbers == pytest.approx(LOOSE_NUMBERS, nan_ok=True)
    assert set(parse_times(spark, LOOSE_TIMES, STRICT).values()) == {"bad_timestamp"}
    assert set(parse_numbers(spark, LOOSE_NUMBERS, STRICT).values()) == {"bad_number"}


@both_dialects
def test_preserves_string_values(spark, dialect):
    long_text = 'ab",\n' * 40_000
    expected_by_field = {
        "": None,
        '""': "",
        '""""': '"',
        " a\\ ": " a\\ ",
        '"a,""b""\r\nc"': 'a,"b"\r\nc' if dialect is STRICT else 'a,"b"\nc',
        "Ａ\U0001f6f4": "Ａ\U0001f6f4",
        '"' + long_text.replace('"', '""') + '"': long_text,
    }
    rows = parse(spark, [f"r,{field},,,,,,," for field in expected_by_field], dialect)
    assert [(row["problem"], row["vehicle_id"]) for row in rows] == [
        (None, text) for text in expected_by_field.values()
    ]


def test_reports_first_validation_error(spark):
    expected_errors = {
        ',v"x,bad': "quoting",
        'r,"v"x,,,,,,,': "quoting",
        'r,v,,,,,,,"4.5': "quoting",
        "": "field_count",
        ",v,bad,,,,,,,": "field_count",
        ",v,bad,,,,,,bad": "null_key",
        "r,v,,bad,bad,,,,": "bad_timestamp",
        "r,v,,,,,bad,,": "bad_number",
        '"",,,,,,,,': None,
    }
    assert [row["problem"] for row in parse(spark, expected_errors, STRICT)] == list(
        expected_errors.values()
    )


def test_free_form_accepts_partially_quoted_fields_and_crlf(spark):
    valid, unclosed = parse(
        spark, ['r,a"b,""c"d,,,,,,,"4".5\r', 'r,a"b,,,,,,,'], FREE_FORM
    )
    assert (valid["problem"], valid["vehicle_id"], valid["gross_amount"]) == (
        None,
        'ab,"cd',
        4.5,
    )
    assert unclosed["problem"] == "quoting"


def test_free_form_normalizes_quoted_line_endings_to_lf(spark):
    (row,) = parse(spark, ['r,"a\r\nb\rc\nd",,,,,,,'], FREE_FORM)
    assert row["vehicle_id"] == "a\nb\nc\nd"


def test_free_form_rejects_out_of_range_values_and_nul_bytes(spark):
    assert parse_numbers(spark, ["1e999", "-1e-999", "0e-999"], FREE_FORM) == {
        "1e999": "bad_number",
        "-1e-999": "bad_number",
        "0e-999": 0,
    }
    rows = parse(
        spark, ["r,a\0b,,,,,,,", "r,v,2025-04-01 08:00:00+16,,,,,,"], FREE_FORM
    )
    assert [row["problem"] for row in rows] == ["encoding", "bad_timestamp"]
