"""Queries that build and refresh deployment cycles and match rides to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.jobs import cycles as cycle_jobs
from kerbline.plans import holding, report
from kerbline.queries.trial import create_sandbox_warehouse, warehouse_with_stale_cycles
from kerbline.schemas import TASK_FEEDS
from kerbline.sources.data_folder import DataFolder


def deployment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cycle table: each deployment with its next pickups and its vehicle's codes."""
    warehouse = create_sandbox_warehouse(DataFolder(spark, data_dir))
    cycle_jobs.rebuild_cycles(warehouse)
    return warehouse.cycles.read().drop("id")


def latest_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent cycles per QR code, flagging the current one."""
    data = DataFolder(spark, data_dir)
    return report.get_latest_cycles(
        report.build_reportable_cycles(data.deployments, data.pickups)
    ).select(
        "qr_code",
        "recency",
        (F.col("recency") == 1).alias("is_latest"),
        "deployment_task_id",
        "pickup_task_id",
        "vehicle_id",
        "time_deployment",
        "time_pickup",
    )


def keep_latest_cycles_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the slim cycle table: the five latest deployments per vehicle, enough for reports."""
    warehouse = create_sandbox_warehouse(DataFolder(spark, data_dir))
    cycle_jobs.rebuild_slim_cycles(warehouse)
    return warehouse.slim_cycles.read()


def refresh_cycles_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and deletes that sync the cycle table with the staged tasks."""
    data = DataFolder(spark, data_dir)
    staged_by_feed = {feed: data.staged(feed) for feed in TASK_FEEDS}
    return cycle_jobs.refresh_cycles(warehouse_with_stale_cycles(data), staged_by_feed)


def refresh_recent_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle table after loading staged tasks and rebuilding only the last 21 days."""
    warehouse = warehouse_with_stale_cycles(DataFolder(spark, data_dir))
    return cycle_jobs.refresh_recent_cycles(warehouse).drop("id")


def rides_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row of the cycle table to the rides within its bounds."""
    data = DataFolder(spark, data_dir)
    rides = data.rides.select(*holding.RIDE_BOUNDS, "gross_amount")
    return holding.join_rides_to_cycles(rides, data.deployments, data.pickups)


def tag_rides_with_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tagged ride table and return each ride with its deployment."""
    warehouse = create_sandbox_warehouse(DataFolder(spark, data_dir))
    cycle_jobs.rebuild_tagged_rides(warehouse)
    return warehouse.tagged_rides.read().select(
        "ride_id",
        "vehicle_id",
        "deployment_task_id",
        "time_deployment",
        "time_pickup",
        "holding_cycles",
    )
