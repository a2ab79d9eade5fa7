"""Fleet state over time: vehicles on the street, idle, in use or in the depot."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import (
    HOUR,
    SECOND,
    elapsed,
    hour_start,
    periods_since_epoch,
    utc_date,
)
from kerbline.operators.joins import union_all
from kerbline.operators.ranking import first_per_group
from kerbline.operators.running import (
    Frame,
    nearest,
    calendar_window,
    with_running_aggregates,
)
from kerbline.operators.slices import Slices
from kerbline.plans.cycles import compute_task_slices
from kerbline.plans.holding import build_numbered_cycles, join_cycle_range
from kerbline.schemas import DEPLOYMENTS, PICKUPS, Feed

# On timestamp ties, pickups sort first: a pickup cannot close a cycle that starts at the same time.
_EVENT_ORDER = ["event_time", "is_deployment", "task_id"]


def latest_ride_start(rides: DataFrame) -> Column:
    """Return the latest ride start as a proxy for the current time; null if there are no rides."""
    return rides.agg(F.max("time_ride_start")).scalar()


def build_street_events(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Union tasks into events whose ``event_time`` starts or ends a vehicle's on-street period."""

    def to_events(tasks: DataFrame, feed: Feed) -> DataFrame:
        return tasks.select(
            "vehicle_id",
            F.col(feed.event_time).alias("event_time"),
            F.lit(feed == DEPLOYMENTS).alias("is_deployment"),
            "task_id",
            "time_task_resolved",
        )

    events = to_events(deployments, DEPLOYMENTS).union(to_events(pickups, PICKUPS))
    return events.dropna(subset=["vehicle_id", "event_time"])


def build_fleet_snapshot(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each vehicle's state and last known ride end location at time ``as_of``."""
    past_events = build_street_events(deployments, pickups).filter(
        F.col("event_time") <= as_of
    )
    latest_events = first_per_group(
        past_events, ["vehicle_id"], list(map(F.desc, _EVENT_ORDER))
    )
    has_end_location = F.isnotnull("end_lat") & F.isnotnull("end_lng")
    latest_rides = first_per_group(
        rides.filter(has_end_location & (F.col("time_ride_end") <= as_of)),
        ["vehicle_id"],
        [F.desc("time_ride_end"), F.desc("ride_id")],
    )
    state = (
        F.when(F.col("is_deployment"), "on_street")
        .when(F.col("time_task_resolved") <= as_of, "in_depot")
        .otherwise("awaiting_collection")
    )
    return latest_events.join(latest_rides, "vehicle_id", "left").select(
        "vehicle_id",
        state.alias("vehicle_state"),
        "task_id",
        "event_time",
        F.col("end_lat").alias("last_lat"),
        F.col("end_lng").alias("last_lng"),
    )


def count_on_street_hourly(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Count deployments, pickups and end-of-hour on-street vehicles for each hour with a task."""
    events = build_street_events(deployments, pickups)
    on_street_flag = F.col("is_deployment").cast("int")
    slices = Slices.measure(events, ["vehicle_id"], _EVENT_ORDER)
    hourly_counts = (
        with_running_aggregates(
            events, slices, was_out=nearest(on_street_flag, Frame.BEFORE)
        )
        .groupBy(hour_start("event_time").alias("hour_start"))
        .agg(
            F.sum(on_street_flag).alias("deployments"),
            F.sum(1 - on_street_flag).alias("pickups"),
            F.sum(on_street_flag - F.coalesce("was_out", F.lit(0))).alias("change"),
        )
    )
    on_street_count = F.sum("change").over(calendar_window("hour_start"))
    return hourly_counts.withColumn("on_street", on_street_count).drop("change")


def find_idle_periods(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame, min_hours: float = 48
) -> DataFrame:
    """Find gaps longer than ``min_hours`` between a cycle's start, its ride starts and its end.

    An open cycle is treated as ending at the latest start of any ride, and a gap that extends to
    that time is flagged as ``ongoing``. Gaps are computed once per vehicle and filtered by length
    before being joined to their cycles.
    """
    cycles = build_numbered_cycles(
        deployments, pickups, compute_task_slices(deployments, pickups)
    )

    def to_events(
        df: DataFrame, time_col: str, id_col: str, *extra_cols: Column
    ) -> DataFrame:
        order_cols = F.col(time_col).alias("idle_from"), F.col(id_col).alias("mark_id")
        return df.dropna(subset=["vehicle_id", time_col]).select(
            "vehicle_id", *order_cols, *extra_cols
        )

    cycle_struct = F.struct("time_pickup", "position").alias("starting")
    timeline = union_all(
        [
            to_events(rides, "time_ride_start", "ride_id"),
            to_events(cycles, "time_deployment", "deployment_task_id", cycle_struct),
        ]
    ).withColumn("starts_cycle", F.isnotnull("starting"))
    enriched_timeline = with_running_aggregates(
        timeline,
        Slices.measure(
            timeline, ["vehicle_id"], ["idle_from", "starts_cycle", "mark_id"]
        ),
        cycle=nearest("starting", Frame.UP_TO),
        next_ride=nearest(
            F.when(~F.col("starts_cycle"), F.col("idle_from")), Frame.AFTER
        ),
    )
    gaps = (
        enriched_timeline.filter(F.isnotnull("cycle"))
        .select("vehicle_id", "idle_from", "starts_cycle", "next_ride", "cycle.*")
        .withColumn("cycle_end", F.coalesce("time_pickup", latest_ride_start(rides)))
        .withColumn("idle_to", F.least("next_ride", "cycle_end"))
        .withColumn("idle_hours", elapsed("idle_from", "idle_to", HOUR))
        .filter(F.col("idle_hours") > min_hours)
    )
    # A gap after a deployment belongs to that cycle only; a gap after a ride, to all active cycles.
    first_position = F.when(F.col("starts_cycle"), F.col("position")).otherwise(1)
    is_ongoing = F.isnull("time_pickup") & (F.col("idle_to") == F.col("cycle_end"))
    return join_cycle_range(gaps, first_position, F.col("position"), cycles).select(
        "deployment_task_id",
        "idle_from",
        "vehicle_id",
        "idle_to",
        "idle_hours",
        is_ongoing.alias("ongoing"),
    )


def compute_peak_concurrent_rides(rides: DataFrame) -> DataFrame:
    """Compute each day's peak ride concurrency, measured at ride starts, and when it first occurs.

    A sweep line over ride starts and ends runs in stages: timestamps within a second, seconds
    within a day, then days. This bounds each window partition's size regardless of ride volume.
    """

    def build_event(time_col: str, delta: int) -> Column:
        return F.struct(F.col(time_col).alias("time"), F.lit(delta).alias("change"))

    per_timestamp = (
        rides.filter(F.col("time_ride_end") > F.col("time_ride_start"))
        .select(
            F.inline(
                F.array(
                    build_event("time_ride_start", 1), build_event("time_ride_end", -1)
                )
            )
        )
        .groupBy("time")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("rides"),
        )
        .withColumn("peak_rides", F.when(F.col("rides") > 0, F.col("change")))
        .withColumn("peak_time", F.col("time"))
    )
    per_second = _merge_spans(per_timestamp, periods_since_epoch("time", SECOND))
    per_day = _merge_spans(per_second, utc_date("time"))
    return (
        _add_carryover_to_peaks(per_day, [])
        .filter(F.col("rides") > 0)
        .select(F.col("span").alias("ride_date"), "rides", "peak_rides", "peak_time")
    )


def _merge_spans(spans: DataFrame, parent_span: Column) -> DataFrame:
    """Roll up time spans by ``parent_span``. Each peak is relative to the start of its span."""
    highest_then_earliest = F.struct("peak_rides", -F.unix_micros("peak_time"))
    return (
        _add_carryover_to_peaks(spans.withColumn("span", parent_span), ["span"])
        .groupBy("span")
        .agg(
            F.min("time").alias("time"),
            F.sum("change").alias("change"),
            F.sum("rides").alias("rides"),
            F.max("peak_rides").alias("peak_rides"),
            F.max_by("peak_time", highest_then_earliest).alias("peak_time"),
        )
    )


def _add_carryover_to_peaks(
    spans: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add the net change in active rides over the partition's earlier spans to each span's peak."""
    carryover = F.sum("change").over(
        calendar_window("time", group=partition_cols)
    ) - F.col("change")
    return spans.withColumn("peak_rides", F.col("peak_rides") + carryover)
