"""Data quality checks for ride anomalies that import validation does not catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import great_circle_km, has_gps_fix, ride_km
from kerbline.functions.numbers import is_finite
from kerbline.functions.times import HOUR, SECOND, elapsed
from kerbline.operators.joins import union_all
from kerbline.operators.running import (
    Frame,
    max_of,
    min_of,
    nearest,
    with_running_aggregates,
)
from kerbline.operators.slices import Slices


def find_implausible_rides(
    rides: DataFrame, max_hours: float = 3, max_kmh: float = 30
) -> DataFrame:
    """Check times, coordinates, speed and amount, returning one row per ride and ``problem``."""
    hours = elapsed("time_ride_start", "time_ride_end", HOUR)
    has_gps = has_gps_fix("start_lat", "start_lng") & has_gps_fix("end_lat", "end_lng")
    amount = F.col("gross_amount")
    checks = {
        "missing_time": hours.isNull(),
        "bad_duration": hours <= 0,
        "too_long": hours > max_hours,
        "bad_point": ~has_gps,
        "too_fast": has_gps & (hours > 0) & (F.try_divide(ride_km(), hours) > max_kmh),
        "bad_amount": amount.isNull() | (amount < 0) | ~is_finite(amount),
    }
    problems = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return rides.select(
        "ride_id", F.explode(problems).alias("problem"), "vehicle_id"
    ).filter(F.isnotnull("problem"))


def find_overlapping_rides(rides: DataFrame) -> DataFrame:
    """Return rides that start strictly before an earlier ride on the same vehicle ends."""
    start = F.col("time_ride_start")
    end = F.col("time_ride_end")
    valid_rides = rides.filter(F.isnotnull("vehicle_id") & (end > start))
    slices = Slices.measure(valid_rides, ["vehicle_id"], ["time_ride_start", "ride_id"])
    overlap = elapsed(start, F.least(end, "busy_until"), SECOND)
    return (
        with_running_aggregates(
            valid_rides, slices, busy_until=max_of(end, Frame.BEFORE)
        )
        .filter(start < F.col("busy_until"))
        .select("ride_id", "vehicle_id", "busy_until", overlap.alias("overlap_seconds"))
    )


def find_double_billed_rides(rides: DataFrame) -> DataFrame:
    """Return duplicate rides by vehicle, start and end, each paired with its lowest-ID match."""
    dedup_keys = ["vehicle_id", "time_ride_start", "time_ride_end"]
    valid_rides = rides.dropna(subset=dedup_keys)
    slices = Slices.measure(valid_rides, dedup_keys, ["ride_id"])
    candidate = F.struct(
        F.col("ride_id").alias("kept_ride_id"),
        F.col("gross_amount").alias("kept_amount"),
    )
    return (
        with_running_aggregates(
            valid_rides, slices, kept=min_of(candidate, Frame.BEFORE)
        )
        .filter(F.isnotnull("kept"))
        .select("ride_id", "vehicle_id", "gross_amount", "kept.*")
    )


def find_position_jumps(
    rides: DataFrame, pickups: DataFrame, min_km: float = 0.5
) -> DataFrame:
    """Return rides that start over ``min_km`` from where the vehicle's previous ride ended.

    Consecutive rides with a pickup between them are excluded.
    """
    ride_events = rides.withColumnRenamed("time_ride_start", "time")
    # Pickups have a null ride_id, so they sort before rides with the same timestamp.
    pickup_events = pickups.withColumnRenamed("time_task_created", "time")
    events = union_all([ride_events, pickup_events]).dropna(
        subset=["vehicle_id", "time"]
    )

    is_ride = F.isnotnull("ride_id")
    ride = F.struct("ride_id", "time", "end_lat", "end_lng")
    with_previous = with_running_aggregates(
        events,
        Slices.measure(events, ["vehicle_id"], ["time", "ride_id", "task_id"]),
        previous=nearest(F.when(is_ride, ride), Frame.BEFORE),
        last_pickup=max_of(F.when(~is_ride, F.col("time")), Frame.BEFORE),
    )
    no_pickup = F.isnull("last_pickup") | (
        F.col("last_pickup") < F.col("previous.time")
    )
    prev_end = ("previous.end_lat", "previous.end_lng")
    curr_start = ("start_lat", "start_lng")
    return (
        with_previous.filter(
            is_ride & no_pickup & has_gps_fix(*prev_end) & has_gps_fix(*curr_start)
        )
        .select(
            "ride_id",
            F.col("previous.ride_id").alias("previous_ride_id"),
            "vehicle_id",
            great_circle_km(*prev_end, *curr_start).alias("jump_km"),
        )
        .filter(F.col("jump_km") > min_km)
    )
