"""Revenue by cycle age, the number of days since a vehicle was deployed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import floor_div, total
from kerbline.functions.times import (
    DAY,
    elapsed_micros,
    periods_since_epoch,
    add_micros,
)
from kerbline.operators.asof import asof_join
from kerbline.operators.joins import union_all
from kerbline.operators.running import Frame, min_of, calendar_window
from kerbline.operators.slices import skew_join
from kerbline.plans.cycles import CYCLE_START_ORDER, compute_timeline_slices
from kerbline.plans.holding import (
    CYCLE_GROUP_KEYS,
    match_innermost_cycles,
    build_numbered_cycles,
)
from kerbline.runtime.scratch import materialize, materialize_if_needed


def compute_revenue_by_cycle_age(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Aggregate rides and revenue of closed cycles by ``age_days`` (whole days since deployment).

    ``cycles`` counts all closed cycles that reached that age. A ride counts towards every cycle
    that contains it. To avoid duplicating rows, it is weighted by its number of cycles at each age.
    """
    first_deployment_time = min_of("time_deployment", Frame.UP_TO)
    slices = compute_timeline_slices(deployments, pickups, rides)
    cycles = build_numbered_cycles(
        deployments, pickups, slices.tasks, stint_start=first_deployment_time
    )
    is_closed = F.isnotnull("time_pickup")
    closed_cycles = cycles.filter(is_closed)

    # For nearly every ride, all matching cycles have the same age, so it is aggregated directly.
    age_days = _whole_days("time_deployment", "time_ride_start")
    has_single_age = age_days == _whole_days("stint_start", "time_ride_start")
    ride_key = F.struct(*CYCLE_GROUP_KEYS, "ride_id", "time_ride_start")
    ride_totals = materialize(
        match_innermost_cycles(rides, cycles, slices.events)
        .filter(is_closed)
        .groupBy(
            age_days.alias("age_days"),
            F.col("position").alias("holders"),
            F.when(~has_single_age, ride_key).alias("mixed"),
        )
        .agg(F.count("*").alias("rides"), F.sum("gross_amount").alias("revenue"))
    )
    mixed_age_rides = ride_totals.filter(F.isnotnull("mixed")).select(
        "mixed.*", "holders", "rides", "revenue"
    )
    cycle_durations = closed_cycles.select(
        _whole_days("time_deployment", "time_pickup").alias("age_days"),
        F.lit(1).alias("ended"),
    )
    totals_by_age = (
        union_all(
            [
                ride_totals.filter(F.isnull("mixed")),
                _count_matching_cycles_by_age(mixed_age_rides, closed_cycles),
                cycle_durations,
            ]
        )
        .groupBy("age_days")
        .agg(
            total("ended").alias("ended"),
            total(F.col("holders") * F.col("rides")).alias("rides"),
            total(F.col("holders") * F.col("revenue")).alias("revenue"),
        )
    )
    cycles_reaching_age = F.sum("ended").over(calendar_window("age_days", Frame.FROM))
    return (
        totals_by_age.select(
            "age_days", cycles_reaching_age.alias("cycles"), "rides", "revenue"
        )
        .filter(F.col("rides") > 0)
        .withColumn("revenue_per_cycle", F.col("revenue") / F.col("cycles"))
    )


def _count_matching_cycles_by_age(rides: DataFrame, cycles: DataFrame) -> DataFrame:
    """Count each ride's matching cycles (the first ``holders`` in its cycle group) by age.

    Cycles deployed on the same date have one of two ages, depending on whether they started by the
    ride's time of day. Each ride therefore needs one lookup per deployment date, regardless of the
    number of deployments on that date.
    """
    daily_positions = cycles.groupBy(
        *CYCLE_GROUP_KEYS, periods_since_epoch("time_deployment", DAY).alias("day")
    ).agg(
        (F.min("position") - 1).alias("before_date"),
        F.max("position").alias("through_date"),
    )
    ride_date_pairs = materialize_if_needed(
        skew_join(rides, daily_positions, CYCLE_GROUP_KEYS, split_by=["ride_id"])
        .filter(F.col("before_date") < F.col("holders"))
        .withColumn(
            "days_ago", periods_since_epoch("time_ride_start", DAY) - F.col("day")
        )
        .withColumn(
            "same_time", add_micros("time_ride_start", -F.col("days_ago") * DAY)
        )
    )
    matched_pairs = asof_join(
        ride_date_pairs,
        cycles.select(*CYCLE_GROUP_KEYS, *CYCLE_START_ORDER, "position"),
        keys=CYCLE_GROUP_KEYS,
        left_on=("same_time", "ride_id"),
        right_on=CYCLE_START_ORDER,
    )
    last_position = F.least("through_date", "holders")
    split_position = F.least(F.greatest("position", "before_date"), last_position)

    def build_age_bucket(age_days: Column, cycle_count: Column) -> Column:
        return F.struct(age_days.alias("age_days"), cycle_count.alias("holders"))

    older_bucket = build_age_bucket(
        F.col("days_ago"), split_position - F.col("before_date")
    )
    newer_bucket = build_age_bucket(
        F.col("days_ago") - 1, last_position - split_position
    )
    age_buckets = matched_pairs.select(
        F.inline(F.array(older_bucket, newer_bucket)), "rides", "revenue"
    )
    return age_buckets.filter(F.col("holders") > 0)


def _whole_days(start_col: str, end_col: str) -> Column:
    return floor_div(elapsed_micros(start_col, end_col), DAY)
