import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from kerbline.functions import geo, times
from kerbline.functions.numbers import float_text, floor_div, is_finite


def evaluate(spark, column):
    return spark.range(1).select(column).toArrow()[0][0].as_py()


def double_literals(*values):
    return [F.lit(value).cast("double") for value in values]


@pytest.mark.parametrize(
    ("coordinates", "km"),
    [
        ((52.37, 4.89, 52.37, 4.89), 0.0),
        ((52.37, 4.89, 52.36, 4.90), 1.302584),
        ((0, 0, 0, 1), 111.170930),
        ((0, 179.5, 0, -179.5), 111.170930),
        ((0, 0, 0, 180), 20010.767342),
        ((52.37, 4.89, None, 4.90), None),
        ((52.37, math.nan, 52.36, 4.90), math.nan),
        ((math.inf, 4.89, 52.36, 4.90), math.nan),
    ],
)
def test_great_circle_distance(spark, coordinates, km):
    actual_km = evaluate(spark, geo.great_circle_km(*double_literals(*coordinates)))
    assert actual_km == pytest.approx(km, abs=1e-6, nan_ok=True)


def test_distance_between_equivalent_coordinates_is_near_zero(spark):
    assert evaluate(spark, geo.great_circle_km(*double_literals(91, 0, 89, 180))) < 1e-3


@pytest.mark.parametrize(
    ("point", "on_map", "located"),
    [
        ((52.0, 0.0), True, True),
        ((-90, 180), True, True),
        ((0.0, -0.0), True, False),
        ((90.1, 4), False, False),
        ((None, 4), False, False),
        ((52, math.nan), False, False),
    ],
)
def test_validates_coordinates_and_gps_fix(spark, point, on_map, located):
    assert evaluate(spark, geo.on_map(*double_literals(*point))) is on_map
    assert evaluate(spark, geo.has_gps_fix(*double_literals(*point))) is located


def test_grid_index_floors_and_returns_null_for_invalid_coordinates(spark):
    cells = F.array(
        *map(geo.grid_index, double_literals(4.899, -0.001, 1e300, math.nan))
    )
    assert evaluate(spark, cells) == [489, -1, None, None]


def test_floor_div_is_exact_beyond_double_precision(spark):
    values = [-1, -10, 9, 2**62 - 1]
    quotients = F.array(*(floor_div(F.lit(value).cast("long"), 10) for value in values))
    assert evaluate(spark, quotients) == [value // 10 for value in values]


def test_float_text_matches_python_repr(spark):
    values = [
        0.0,
        -0.0,
        3.0,
        1 / 3,
        1e-4,
        -5e-4,
        1 / 3000,
        1e-5,
        1.25e-300,
        1e7,
        12345678.5,
    ]
    values += [9999999999999998.0, 1e16, -1.5e300, math.nan, math.inf, -math.inf]
    formatted = F.transform(F.array(*double_literals(*values, None)), float_text)
    assert evaluate(spark, formatted) == [*map(repr, values), None]


def test_is_finite(spark):
    checks = F.array(*map(is_finite, double_literals(1e308, -math.inf, math.nan, None)))
    assert evaluate(spark, checks) == [True, False, False, None]


@pytest.mark.parametrize(
    "instant",
    [
        datetime(2025, 4, 1, 13, tzinfo=UTC),
        datetime(2025, 3, 9, 2, 30, 0, 120_000, tzinfo=UTC),
        datetime(2025, 11, 2, 4, 45, 59, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1, 1, 1, tzinfo=UTC),
    ],
    ids=str,
)
def test_time_functions_use_utc_regardless_of_session_timezone(spark, instant):
    timestamp = F.lit(instant.isoformat()).cast("timestamp")
    week_start = date.fromordinal(instant.toordinal() - instant.weekday())
    assert evaluate(spark, times.format_iso_timestamp(timestamp)) == instant.isoformat()
    assert evaluate(spark, times.utc_date(timestamp)) == instant.date()
    assert evaluate(spark, times.utc_hour(timestamp)) == instant.hour
    assert evaluate(spark, times.utc_week(timestamp)) == week_start
    assert evaluate(spark, times.hour_start(timestamp)) == instant.replace(
        minute=0, second=0, microsecond=0
    )


def test_format_iso_timestamp_propagates_null(spark):
    assert (
        evaluate(spark, times.format_iso_timestamp(F.lit(None).cast("timestamp")))
        is None
    )
