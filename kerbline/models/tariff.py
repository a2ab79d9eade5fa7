"""Fit effective tariffs from paid rides and impute missing ride amounts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import cell_columns, on_map
from kerbline.functions.times import MINUTE, elapsed

# A region is a one-degree grid cell, so there are at most 361 * 361 of them.
REGION_KEYS = ["region_lat", "region_lng"]

# Rides beyond these limits, and free or refunded ones, are not representative of the tariff.
MAX_MINUTES = 120
MAX_AMOUNT = 100

MIN_RIDES = 30


def ride_minutes() -> Column:
    return elapsed("time_ride_start", "time_ride_end", MINUTE)


def fit_tariffs(rides: DataFrame) -> DataFrame:
    """Fit each region's unlock fee and price per minute by least squares in a single aggregation.

    Regions with fewer than ``MIN_RIDES`` valid rides, or only one distinct duration, are excluded.
    """
    return (
        _filter_valid_rides(rides)
        .filter(on_map("start_lat", "start_lng"))
        .groupBy(*_region_columns())
        .agg(*_linear_fit_aggregates())
        .filter((F.col("rides") >= MIN_RIDES) & F.isnotnull("per_minute"))
    )


def with_expected_amount(rides: DataFrame, training: DataFrame) -> DataFrame:
    """Add a finite, non-negative ``estimated_amount``, fitted on ``training`` only.

    Each ride is priced by its region's tariff, falling back to a fleet-wide tariff. Rides without
    a positive duration get the fleet's mean amount.
    """
    fleet_fit = (
        _filter_valid_rides(training)
        .agg(*_linear_fit_aggregates(), F.avg("gross_amount").alias("mean"))
        .first()
    )
    minutes = F.when(ride_minutes() > 0, ride_minutes())
    estimate = F.coalesce(
        F.col("unlock_fee") + F.col("per_minute") * minutes,
        F.lit(fleet_fit.unlock_fee) + F.lit(fleet_fit.per_minute) * minutes,
        F.lit(fleet_fit.mean),
    )
    return (
        rides.select("*", *_region_columns())
        .join(F.broadcast(fit_tariffs(training)), REGION_KEYS, "left")
        .select(
            *rides.columns, F.greatest(estimate, F.lit(0.0)).alias("estimated_amount")
        )
    )


def impute_missing_amounts(rides: DataFrame, split_time: datetime) -> DataFrame:
    """Estimate missing ride amounts, training only on rides that start before ``split_time``.

    Rides starting at or after ``split_time`` are also estimated, as a holdout for measuring error.
    """
    start_time = F.col("time_ride_start")
    rides_to_estimate = rides.filter(
        F.isnull("gross_amount") | (start_time >= split_time)
    )
    estimates = with_expected_amount(
        rides_to_estimate, training=rides.filter(start_time < split_time)
    )
    return estimates.select("ride_id", "gross_amount", "estimated_amount")


def _region_columns() -> list[Column]:
    return cell_columns("start", "region", per_degree=1)


def _filter_valid_rides(rides: DataFrame) -> DataFrame:
    minutes = F.col("minutes")
    amount = F.col("gross_amount")
    return rides.withColumn("minutes", ride_minutes()).filter(
        (minutes > 0) & (minutes <= MAX_MINUTES) & (amount > 0) & (amount < MAX_AMOUNT)
    )


def _linear_fit_aggregates() -> list[Column]:
    """Return aggregates regressing amount on minutes; coefficients are null for constant minutes."""
    covariance = F.covar_pop("minutes", "gross_amount")
    durations_differ = F.min("minutes") < F.max("minutes")
    slope = F.when(durations_differ, F.try_divide(covariance, F.var_pop("minutes")))
    residual_variance = F.greatest(
        F.var_pop("gross_amount") - slope * covariance, F.lit(0.0)
    )
    return [
        F.count("*").alias("rides"),
        (F.avg("gross_amount") - slope * F.avg("minutes")).alias("unlock_fee"),
        slope.alias("per_minute"),
        F.sqrt(residual_variance).alias("rmse"),
    ]
