"""Helpers for building small test tables, data folders and buckets."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline.schemas import (
    BUCKET_RECORD_SCHEMA,
    FEEDS,
    FILE_CHUNK_SCHEMA,
    REPORT_REQUEST_SCHEMA,
)

INPUT_SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    **{f"staged_{feed.name}": feed.staged_schema for feed in FEEDS},
    "bucket_records": BUCKET_RECORD_SCHEMA,
    "free_form_files": FILE_CHUNK_SCHEMA,
    "report_requests": REPORT_REQUEST_SCHEMA,
}

BASE_TIME = datetime(2021, 4, 1, tzinfo=UTC)


def at_hour(hours):
    """Return the timestamp ``hours`` after 2021-04-01 00:00 UTC, or None if ``hours`` is None."""
    return None if hours is None else BASE_TIME + timedelta(hours=hours)


def ride(
    ride_id,
    vehicle_id,
    start_hour,
    end_hour,
    amount=1.0,
    points=(52.37, 4.89, 52.36, 4.90),
):
    return ride_id, vehicle_id, at_hour(start_hour), at_hour(end_hour), *points, amount


def deployment(task_id, vehicle_id, resolved_hour):
    return task_id, vehicle_id, at_hour(0), at_hour(resolved_hour)


def pickup(task_id, vehicle_id, qr_code, created_hour):
    return task_id, vehicle_id, qr_code, at_hour(created_hour), at_hour(999)


def write_parquet(path, rows, schema):
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_data_folder(folder, **tables):
    """Write all input tables, empty unless provided, and return the folder path as a string."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(Path(folder, f"{name}.parquet"), tables.get(name, []), schema)
    return str(folder)


def write_files(folder, files):
    """Write each file's text or bytes and return the folder path as a string."""
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
