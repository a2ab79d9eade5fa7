"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import ride_km
from kerbline.functions.numbers import is_finite
from kerbline.functions.times import MINUTE, elapsed, utc_date, utc_week

# HyperLogLog sketches have 2^14 registers: 16 kB for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_TRAILING_DAYS = (1, 7, 28)
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_activity(rides: DataFrame) -> DataFrame:
    """Return the ride count and an HLL sketch of active ``vehicles`` for each date."""
    # Hash IDs first so that empty strings are counted; the sketch would otherwise ignore them.
    sketch = F.hll_sketch_agg(F.xxhash64("vehicle_id"), HLL_LG_CONFIG_K)
    return (
        rides.dropna(subset=["vehicle_id", "time_ride_start"])
        .groupBy(utc_date("time_ride_start").alias("ride_date"))
        .agg(F.count("*").alias("rides"), sketch.alias("vehicles"))
    )


def estimate_active_vehicles(
    activity: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct active vehicles in an inclusive date range from daily activity."""
    in_range = activity.filter(F.col("ride_date").between(start_date, end_date))
    return in_range.agg(_estimate_distinct_count(F.col("vehicles"))).first()[0]


def estimate_trailing_active_vehicles(activity: DataFrame) -> DataFrame:
    """Estimate distinct active vehicles over the trailing 1, 7 and 28 days from daily activity."""
    days_ago = F.col("days_ago")
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(max(_TRAILING_DAYS) - 1)))
    estimates = (
        _estimate_distinct_count(F.when(days_ago < days, F.col("vehicles"))).alias(
            f"vehicles_{days}d"
        )
        for days in _TRAILING_DAYS
    )
    return (
        activity.withColumn("days_ago", day_offsets)
        .groupBy(F.date_add("ride_date", days_ago).alias("ride_date"))
        .agg(F.sum(F.when(days_ago == 0, F.col("rides"))).alias("rides"), *estimates)
        .filter(F.isnotnull("rides"))
    )


def estimate_weekly_ride_quantiles(rides: DataFrame) -> DataFrame:
    """Estimate the weekly p50, p90 and p99 of ride amount, duration (minutes) and distance (km)."""
    metrics = rides.filter(F.isnotnull("time_ride_start")).select(
        utc_week("time_ride_start").alias("week_start"),
        F.col("gross_amount").alias("amount"),
        elapsed("time_ride_start", "time_ride_end", MINUTE).alias("minutes"),
        ride_km().alias("km"),
    )
    estimates = F.percentile_approx(
        "value", list(_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        metrics.unpivot("week_start", None, "metric", "value")
        .filter(is_finite("value"))
        .groupBy("week_start", "metric")
        .agg(
            F.count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=True))
