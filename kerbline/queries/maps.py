"""Geospatial queries on ride demand and vehicle movement."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import cycle_yield, geography, parking
from kerbline.sources.data_folder import DataFolder


def demand_by_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride starts by grid cell and hour of the week."""
    return geography.compute_demand_by_cell_hour(DataFolder(spark, data_dir).rides)


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count, revenue, distance and typical duration for each pair of grid cells."""
    return geography.compute_origin_destination_flows(DataFolder(spark, data_dir).rides)


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid cell's daily net flow of vehicles from rides."""
    return geography.compute_cell_net_flow(DataFolder(spark, data_dir).rides)


def parked_supply_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vehicle parking time with ride starts in each grid cell."""
    data = DataFolder(spark, data_dir)
    return parking.compute_parked_supply_by_cell(
        data.rides, data.deployments, data.pickups
    )


def deployment_spot_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the grid cell in which vehicles were deployed."""
    data = DataFolder(spark, data_dir)
    return cycle_yield.compute_revenue_by_deployment_cell(
        data.rides, data.deployments, data.pickups
    )


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas with frequent ride starts, for use as crew zones."""
    return geography.find_service_areas(DataFolder(spark, data_dir).rides)


def vehicle_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a uniformly distributed fleet's drift over ten rides each, without rebalancing."""
    return geography.simulate_vehicle_drift(DataFolder(spark, data_dir).rides)
