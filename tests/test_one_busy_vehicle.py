"""Hot-key tests: one vehicle with too many rides, deployments and QR codes for a quadratic join.

The vehicle is deployed every second, with one ride per deployment and decreasing ride amounts.
All pickups follow the last ride, each with a new QR code, so all of its cycles overlap.
"""

import pytest
from pyspark.sql import functions as F

from kerbline.queries import audits, codes, cycles, earnings
from tests.support.tables import collect_rows

ROW_COUNT = 100_000
DAY_SECONDS = 86_400


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    index = F.col("id")
    row_id = F.format_string("%06d", index)
    vehicle = F.lit("busy")
    deployed_at = F.timestamp_seconds(index)
    picked_up_at = F.timestamp_seconds(index + ROW_COUNT)

    def build_task_columns(timestamp):
        time_columns = {"time_task_created": timestamp, "time_task_resolved": timestamp}
        return {"task_id": row_id, "vehicle_id": vehicle, **time_columns}

    tables = {
        "deployments": build_task_columns(deployed_at),
        "pickups": {**build_task_columns(picked_up_at), "qr_code": row_id},
        "rides": {
            "ride_id": row_id,
            "vehicle_id": vehicle,
            "time_ride_start": deployed_at,
            "time_ride_end": F.timestamp_seconds(index + 0.5),
            "gross_amount": (ROW_COUNT - index).cast("double"),
        },
    }
    path = tmp_path_factory.mktemp("busy")
    for name, columns in tables.items():
        spark.range(ROW_COUNT).withColumns(columns).drop("id").write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def cast_to_long(column):
    return F.col(column).cast("long")


def test_cycle_revenue_includes_all_subsequent_rides(spark, folder):
    n_rides = ROW_COUNT - cast_to_long("deployment_task_id")
    is_correct = (F.col("rides") == n_rides) & (
        F.col("revenue") == n_rides * (n_rides + 1) / 2
    )
    assert (
        earnings.cycle_performance(spark, folder).filter(is_correct).count()
        == ROW_COUNT
    )


def test_each_ride_matches_all_previously_started_cycles(spark, folder):
    is_correct = (F.col("deployment_task_id") == F.col("ride_id")) & (
        F.col("holding_cycles") == cast_to_long("ride_id") + 1
    )
    assert (
        cycles.tag_rides_with_cycle(spark, folder).filter(is_correct).count()
        == ROW_COUNT
    )


def test_top_rides_per_cycle_returns_first_five_rides(spark, folder):
    top_rides_df = earnings.top_rides_per_cycle(spark, folder)
    offset = cast_to_long("ride_id") - cast_to_long("deployment_task_id")
    assert collect_rows(top_rides_df.groupBy("revenue_rank", offset).count()) == [
        (offset + 1, offset, ROW_COUNT - offset) for offset in range(5)
    ]


def test_counts_cycle_ride_pairs_by_cycle_age(spark, folder):
    def count_pairs_with_min_gap(gap_seconds):
        return sum(range(ROW_COUNT - gap_seconds + 1))

    assert collect_rows(
        earnings.revenue_by_cycle_age(spark, folder), "age_days", "rides"
    ) == [
        (0, count_pairs_with_min_gap(0) - count_pairs_with_min_gap(DAY_SECONDS)),
        (1, count_pairs_with_min_gap(DAY_SECONDS)),
    ]


def test_all_pickups_except_first_are_unmatched(spark, folder):
    assert audits.unmatched_pickups(spark, folder).count() == ROW_COUNT - 1


def test_all_qr_codes_except_latest_are_stale(spark, folder):
    assert codes.stale_qr_codes(spark, folder).count() == ROW_COUNT - 1
