"""Queries on fleet status and crew operations."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import crews, fleet_state, sketches
from kerbline.jobs.fleet import rebuild_activity_sketches
from kerbline.queries.trial import create_sandbox_warehouse
from kerbline.sources.data_folder import DataFolder


def fleet_snapshot(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2025, 4, 21, tzinfo=UTC),
) -> DataFrame:
    """Return each vehicle's state and last known position as of ``instant``."""
    data = DataFolder(spark, data_dir)
    return fleet_state.build_fleet_snapshot(
        data.rides, data.deployments, data.pickups, instant
    )


def fleet_on_street_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deployed vehicles by hour."""
    data = DataFolder(spark, data_dir)
    return fleet_state.count_on_street_hourly(data.deployments, data.pickups)


def idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than 48 hours in which a deployed vehicle had no rides."""
    data = DataFolder(spark, data_dir)
    return fleet_state.find_idle_periods(data.rides, data.deployments, data.pickups)


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent rides per day."""
    return fleet_state.compute_peak_concurrent_rides(DataFolder(spark, data_dir).rides)


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing 1-, 7- and 28-day active vehicle counts from stored daily sketches."""
    warehouse = create_sandbox_warehouse(DataFolder(spark, data_dir))
    rebuild_activity_sketches(warehouse)
    return sketches.estimate_trailing_active_vehicles(
        warehouse.activity_sketches.read()
    )


def depot_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each vehicle pickup to redeployment."""
    data = DataFolder(spark, data_dir)
    return crews.compute_depot_turnaround(data.deployments, data.pickups)


def task_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution times for deployment and pickup tasks by week."""
    data = DataFolder(spark, data_dir)
    return crews.compute_resolution_times(data.deployments, data.pickups)


def task_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open tasks at the end of each day."""
    data = DataFolder(spark, data_dir)
    return crews.compute_task_backlog(data.deployments, data.pickups)
