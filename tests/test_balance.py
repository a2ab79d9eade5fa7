"""End-to-end tests for shuffle skew when queries run with large-table execution plans."""

import pytest
from pyspark.sql import functions as F
from kerbline.operators.slices import SLICE_ROWS_SETTING
from kerbline.queries import audits, codes, cycles, earnings, maps, streams
from tests.support.task_log import logged_tasks

ROWS = 60_000
DAY_SECONDS = 86_400
LARGE_TABLE_SETTINGS = {
    SLICE_ROWS_SETTING: "500",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def large_spark(spark):
    session = spark.newSession()
    for name, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """A third of all rows are one vehicle's, whose deployments and rides all lie in one stint."""
    row_id = F.col("id")
    key = row_id.cast("string")
    vehicle = F.when(row_id % 3 == 0, "busy").otherwise(key)
    ts_by_day = {
        day: F.timestamp_seconds(row_id + day * DAY_SECONDS) for day in (0, 2, 3, 9)
    }

    def build_task_columns(timestamp):
        return {
            "task_id": key,
            "time_task_created": timestamp,
            "time_task_resolved": timestamp,
        }

    points = dict.fromkeys(
        ["start_lat", "start_lng", "end_lat", "end_lng"], row_id % 2 / 10
    )
    tables = {
        "deployments": build_task_columns(ts_by_day[0]),
        "pickups": build_task_columns(ts_by_day[9]) | {"qr_code": vehicle},
        "rides": {
            "ride_id": key,
            "time_ride_start": ts_by_day[2],
            "time_ride_end": ts_by_day[3],
        }
        | points,
        "report_requests": {
            "request_id": row_id,
            "qr_code": vehicle,
            "time_requested": ts_by_day[9],
        },
    }
    lineage = {"file_name": F.lit("resent"), "record_no": row_id}
    tables |= {
        f"staged_{name}": tables[name] | lineage for name in ("deployments", "pickups")
    }
    data_dir = tmp_path_factory.mktemp("skewed")
    for name, columns in tables.items():
        df = spark.range(0, ROWS, 1, 8).withColumns(columns | {"vehicle_id": vehicle})
        df.drop("id").write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        earnings.revenue_by_cycle_age,
        earnings.top_rides_per_cycle,
        cycles.deployment_cycles,
        audits.orphan_cycles,
        codes.stale_qr_codes,
        codes.unknown_qr_codes,
        maps.parked_supply_by_cell,
        streams.stream_top_rides,
    ],
)
def test_hot_key_does_not_cause_shuffle_skew(large_spark, skewed, tmp_path, query):
    with logged_tasks(large_spark, tmp_path / "log") as task_log:
        query(large_spark, skewed).write.format("noop").mode("append").save()
    assert task_log.largest_share(min_rows=ROWS / 2) < 0.15
