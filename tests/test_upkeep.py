"""Tests for base table compaction and file retraction."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbline.jobs import upkeep
from kerbline.jobs.cycles import rebuild_cycles
from kerbline.jobs.warehouse import Warehouse
from kerbline.plans.merging import to_stored_schema
from kerbline.schemas import FEEDS, RIDES
from tests.support.compare import assert_same_table
from tests.support.task_log import logged_tasks

RIDE_COUNT = 20_000


@pytest.fixture
def staged_rides(spark):
    """Return compressible synthetic rides, half on one vehicle, in a session with small input partitions."""
    session, row_id = spark.newSession(), F.col("id")
    session.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    columns = {
        field.name: F.lit(None).cast(field.dataType) for field in RIDES.staged_schema
    } | {
        "ride_id": F.lpad(row_id.cast("string"), 60, "0"),
        "vehicle_id": F.when(row_id % 2 == 0, "busy").otherwise(
            (row_id % 100).cast("string")
        ),
        "file_name": F.when(row_id < 100, "faulty").otherwise("sound"),
        "record_no": row_id,
    }
    return session.range(RIDE_COUNT).withColumns(columns).drop("id")


def assert_same_tables(warehouse, expected):
    for feed in FEEDS:
        assert_same_table(
            *(wh.base(feed).read().toArrow() for wh in (warehouse, expected))
        )
    assert_same_table(
        *(wh.cycles.read().drop("id").toArrow() for wh in (warehouse, expected))
    )


def test_retraction_distributes_large_table_across_tasks(staged_rides, tmp_path):
    spark = staged_rides.sparkSession
    staged_by_feed = {RIDES: staged_rides}
    warehouse = Warehouse(spark, str(tmp_path))
    is_faulty = F.col("file_name") == "faulty"
    upkeep.load_with_lineage(warehouse, staged_by_feed)
    with logged_tasks(spark, tmp_path / "log") as tasks:
        upkeep.retract_files(
            warehouse, staged_by_feed, {RIDES: staged_rides.filter(is_faulty)}
        )

    assert 0 < max(tasks.rows_written) < 0.2 * RIDE_COUNT
    expected_df = to_stored_schema(staged_rides.filter(~is_faulty), RIDES)
    assert_same_table(warehouse.read_rides().toArrow(), expected_df.toArrow())
    upkeep.retract_files(warehouse, staged_by_feed, staged_by_feed)
    assert warehouse.read_rides().isEmpty()


def test_compaction_distributes_large_table_across_tasks_unless_file_size_is_set(
    staged_rides, tmp_path
):
    warehouse = Warehouse(staged_rides.sparkSession, str(tmp_path))
    table = warehouse.base(RIDES)
    rides_df = to_stored_schema(staged_rides, RIDES)
    table.append(rides_df.repartition(30))
    upkeep.compact_tables(warehouse, feeds=[RIDES])

    files = sorted(Path(table.data_path()).glob("*.parquet"))
    assert max(pq.read_metadata(file).num_rows for file in files) < 0.2 * RIDE_COUNT
    vehicle_ids = pq.read_table(files)["vehicle_id"].to_pylist()
    assert len(files) == 11 and vehicle_ids == sorted(vehicle_ids)
    upkeep.compact_tables(warehouse, file_bytes=1024**3, feeds=[RIDES])
    assert len(table.read().inputFiles()) == 1
    assert_same_table(table.read().toArrow(), rides_df.toArrow())
