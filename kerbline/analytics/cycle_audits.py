"""Cycle consistency checks on rides and tasks, used to detect missing or duplicate tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.asof import asof_join
from kerbline.plans.cycles import (
    CYCLE_START_ORDER,
    build_dated_cycles,
    compute_timeline_slices,
)
from kerbline.plans.holding import CYCLE_GROUP_KEYS, asof_join_cycles


def find_rides_outside_cycles(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Find rides not contained in any cycle, each with the first applicable ``reason``."""
    slices = compute_timeline_slices(deployments, pickups, rides)
    candidate_matches = asof_join_cycles(
        rides, build_dated_cycles(deployments, pickups, slices.tasks), slices.events
    )
    reason = (
        F.when(F.isnull("vehicle_id"), "no_vehicle")
        .when(F.isnull("time_ride_start"), "no_start")
        .when(F.isnull("time_deployment"), "not_deployed")
        .when(F.col("time_ride_start") > F.col("time_pickup"), "after_pickup")
        .when(F.isnull("time_ride_end"), "no_end")
        .otherwise("end_outside")
    )
    # Of the cycles started by the ride's start, the latest ends last, so it determines the reason.
    audit_result = F.struct("time_deployment", "gross_amount", reason.alias("reason"))
    return (
        candidate_matches.groupBy("vehicle_id", "ride_id")
        .agg(
            F.bool_or("is_held").alias("is_held"), F.max(audit_result).alias("verdict")
        )
        .filter(~F.col("is_held"))
        .select("ride_id", "vehicle_id", "verdict.gross_amount", "verdict.reason")
    )


def find_unmatched_pickups(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Find pickups that do not close a cycle, each with the first applicable ``reason``."""
    pickups_with_latest_cycle = asof_join(
        pickups,
        build_dated_cycles(deployments, pickups),
        keys=["vehicle_id"],
        left_on=("time_task_created", "task_id"),
        right_on=CYCLE_START_ORDER,
        strict=True,
    )
    reason = (
        F.when(F.isnull("vehicle_id"), "no_vehicle")
        .when(F.isnull("time_task_created"), "no_time")
        .when(F.isnull("time_deployment"), "not_deployed")
        .when(F.col("time_pickup") < F.col("time_task_created"), "already_picked_up")
    )
    return pickups_with_latest_cycle.select(
        "task_id", "vehicle_id", "time_task_created", reason.alias("reason")
    ).filter(F.isnotnull("reason"))


def find_overlapping_cycles(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Find cycle groups in which a vehicle was redeployed without a pickup in between."""
    return (
        build_dated_cycles(deployments, pickups)
        .groupBy(*CYCLE_GROUP_KEYS)
        .agg(
            F.count("*").alias("deployments"),
            F.min("time_deployment").alias("first_deployed"),
            F.max("time_deployment").alias("last_deployed"),
        )
        .filter(F.col("deployments") > 1)
    )
