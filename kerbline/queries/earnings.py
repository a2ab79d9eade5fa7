"""Revenue metrics at the fleet, vehicle and cycle level."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import cycle_age, cycle_yield, revenue, sketches
from kerbline.sources.data_folder import DataFolder


def cycle_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count, revenue, distance and time to first ride for each deployment."""
    data = DataFolder(spark, data_dir)
    return cycle_yield.cycle_performance(data.rides, data.deployments, data.pickups)


def top_rides_per_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rides by revenue for every cycle, in chronological order."""
    data = DataFolder(spark, data_dir)
    return cycle_yield.get_top_rides_per_cycle(
        data.rides, data.deployments, data.pickups
    )


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's share of deployed time spent on rides and revenue per deployed day."""
    data = DataFolder(spark, data_dir)
    return cycle_yield.compute_vehicle_utilization(
        data.rides, data.deployments, data.pickups
    )


def first_ride_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of deployed vehicles with no ride yet, by hours since deployment."""
    data = DataFolder(spark, data_dir)
    return cycle_yield.estimate_first_ride_survival(
        data.rides, data.deployments, data.pickups
    )


def revenue_by_cycle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by days since deployment, to help schedule pickups."""
    data = DataFolder(spark, data_dir)
    return cycle_age.compute_revenue_by_cycle_age(
        data.rides, data.deployments, data.pickups
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rides, vehicles, revenue and distance by day, week and month, with a grand total."""
    return revenue.compute_revenue_rollup(DataFolder(spark, data_dir).rides)


def rolling_vehicle_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's rolling seven-day revenue with the previous seven days."""
    return revenue.compute_rolling_vehicle_revenue(DataFolder(spark, data_dir).rides)


def top_vehicles_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten vehicles by revenue, with their current QR codes."""
    data = DataFolder(spark, data_dir)
    return revenue.get_top_vehicles_weekly(data.rides, data.pickups)


def vehicle_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle retention and revenue over time for each launch-week cohort."""
    data = DataFolder(spark, data_dir)
    return revenue.compute_vehicle_cohorts(data.rides, data.deployments)


def approx_ride_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly quantiles of ride amount, duration and distance."""
    return sketches.estimate_weekly_ride_quantiles(DataFolder(spark, data_dir).rides)
