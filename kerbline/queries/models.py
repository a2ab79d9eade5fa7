"""Tariff, forecast and scoring models. Those with a ``split`` train only on data before it."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.models import (
    demand,
    rebalancing,
    sites,
    tariff,
    unusual_rides,
    weak_cycles,
)
from kerbline.sources.data_folder import DataFolder


def fit_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's effective unlock fee and price per minute."""
    return tariff.fit_tariffs(DataFolder(spark, data_dir).rides)


def impute_missing_amounts(
    spark: SparkSession,
    data_dir: str,
    split: datetime = datetime(2025, 4, 14, tzinfo=UTC),
) -> DataFrame:
    """Predict amounts for unpriced rides and, for validation, all rides from ``split`` onward."""
    return tariff.impute_missing_amounts(DataFolder(spark, data_dir).rides, split)


def deployment_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to 50 deployment sites near ride start locations."""
    return sites.find_deployment_sites(DataFolder(spark, data_dir).rides)


def forecast_cell_demand(
    spark: SparkSession, data_dir: str, split: date = date(2025, 4, 21)
) -> DataFrame:
    """Return forecast and actual ride starts per grid cell for the seven days from ``split``."""
    return demand.forecast_cell_demand(DataFolder(spark, data_dir).rides, split)


def predict_weak_cycles(
    spark: SparkSession,
    data_dir: str,
    split: datetime = datetime(2025, 4, 7, tzinfo=UTC),
) -> DataFrame:
    """Predict the probability, as of deployment, that a cycle ends with fewer than five rides."""
    data = DataFolder(spark, data_dir)
    return weak_cycles.predict_weak_cycles(
        data.rides, data.deployments, data.pickups, split
    )


def score_unusual_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rides for anomalies in time, location, distance and price, to prioritize review."""
    return unusual_rides.score_unusual_rides(DataFolder(spark, data_dir).rides)


def plan_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each day's shortest moves from locations with a vehicle surplus to a deficit."""
    return rebalancing.plan_rebalancing_moves(DataFolder(spark, data_dir).rides)
