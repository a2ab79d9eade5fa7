"""Sandbox warehouses and buckets in scratch space, so jobs never modify the input data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.jobs.cycles import rebuild_cycles
from kerbline.jobs.fleet import load_staged
from kerbline.jobs.reports import rebuild_reports
from kerbline.jobs.warehouse import Warehouse
from kerbline.plans.merging import to_stored_schema
from kerbline.runtime.scratch import scratch_path
from kerbline.runtime.session import parallel_map
from kerbline.schemas import FEEDS, TASK_FEEDS, Feed
from kerbline.sources.bucket import Bucket
from kerbline.sources.data_folder import DataFolder


def create_sandbox_warehouse(
    data: DataFolder, writable: Sequence[Feed] = ()
) -> Warehouse:
    """Create a warehouse that copies the ``writable`` base tables and reads the rest in place."""
    source_paths = {
        feed.name: data.path(feed.name) for feed in FEEDS if feed not in writable
    }
    warehouse = Warehouse(
        data.spark, scratch_path(data.spark, "warehouse"), source_paths
    )

    def copy_table(feed: Feed) -> int:
        return warehouse.base(feed).append(to_stored_schema(data.stored(feed), feed))

    parallel_map(data.spark, copy_table, writable)
    return warehouse


def warehouse_with_reports(
    data: DataFolder, writable: Sequence[Feed] = ()
) -> Warehouse:
    """Create a sandbox warehouse and build its reports."""
    warehouse = create_sandbox_warehouse(data, writable)
    rebuild_reports(warehouse)
    return warehouse


def warehouse_with_stale_cycles(data: DataFolder) -> Warehouse:
    """Create a sandbox warehouse whose cycle table is built before the staged tasks are loaded."""
    warehouse = create_sandbox_warehouse(data, TASK_FEEDS)
    rebuild_cycles(warehouse)
    load_staged(warehouse, {feed: data.staged(feed) for feed in TASK_FEEDS})
    return warehouse


def unpack_to_bucket(records: DataFrame, prefix: str = "") -> str:
    """Write the archived files matching ``prefix`` to a new bucket and return its path."""
    spark = records.sparkSession
    bucket_path = scratch_path(spark, "bucket")
    Bucket(spark, bucket_path).write(
        records.filter(F.col("file_name").startswith(prefix))
    )
    return bucket_path
