"""Helpers for comparing query results against reference SQL run in DuckDB."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from kerbline.queries.catalog import load_sql

# JSON columns, and columns or JSON fields that contain numeric strings.
JSON_COLUMNS = {"document", "record", "start_point", "end_point"}
NUMERIC_STRING_FIELDS = {"revenue", "ride_distance", "latitude", "longitude"}


def run_sql(statement, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(conn.sql(statement))


@contextmanager
def results_in_background(queries, spark, data_dir):
    """Yield result futures keyed by query name. Small queries mostly wait, so run concurrently."""

    def run_query(query):
        return query(spark, str(data_dir)).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_query, query) for name, query in queries.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def assert_matches(df, sql_name, data):
    """Assert that the DataFrame matches the named SQL statement's result on a ``DataFolder``."""
    assert_same_table(df.toArrow(), run_sql(load_sql(sql_name), data.root))


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _get_column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _get_sorted_rows(table):
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def _sort_key(row):
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, float | dict)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _normalize_value(value, name=None):
    if isinstance(value, dict):
        return {key: _normalize_value(member, key) for key, member in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, str) and name in JSON_COLUMNS:
        return _normalize_value(json.loads(value))
    return (
        float(value)
        if isinstance(value, str | int) and name in NUMERIC_STRING_FIELDS
        else value
    )


def _is_close(got, wanted):
    if type(got) is not type(wanted):
        return False
    if isinstance(got, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
