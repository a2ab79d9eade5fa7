"""Cycle revenue per deployment, vehicle and location, and time to first ride.

A ride counts towards every cycle that contains it, but these metrics are computed without
generating every ride-cycle pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.analytics.fleet_state import latest_ride_start
from kerbline.functions.geo import cell_columns, on_map, ride_km
from kerbline.functions.numbers import floor_div, total
from kerbline.functions.times import HOUR, elapsed, elapsed_micros
from kerbline.operators.joins import null_safe_join, union_all
from kerbline.operators.ranking import top_per_group
from kerbline.operators.running import (
    Frame,
    running_count,
    min_of,
    calendar_window,
    sum_of,
)
from kerbline.plans.cycles import build_dated_cycles, compute_timeline_slices
from kerbline.plans.holding import (
    CYCLE_BOUNDS,
    RIDE_BOUNDS,
    CYCLE_GROUP_KEYS,
    match_innermost_cycles,
    build_numbered_cycles,
    summarize_cycles,
)
from kerbline.plans.report import MAX_REPORT_ITEMS, ride_revenue_order
from kerbline.runtime.scratch import materialize_if_needed


def cycle_performance(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Compute duration, ride count, revenue, distance and time to first ride per deployment.

    Deployments without a timestamp are excluded.
    """
    cycle_totals = summarize_cycles(
        rides,
        deployments,
        pickups,
        rides=running_count(Frame.FROM),
        revenue=sum_of("gross_amount", Frame.FROM),
        distance_km=sum_of(ride_km(), Frame.FROM),
        first_start=min_of("time_ride_start", Frame.FROM),
    )
    return cycle_totals.select(
        *CYCLE_BOUNDS,
        _street_hours().alias("street_hours"),
        "rides",
        "revenue",
        "distance_km",
        elapsed("time_deployment", "first_start", HOUR).alias("hours_to_first_ride"),
    )


def compute_vehicle_utilization(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Compute each vehicle's utilization and revenue per street day over its closed cycles.

    Utilization is ride time divided by street time. Overlapping cycles and the rides they share
    are counted once.
    """
    slices = compute_timeline_slices(deployments, pickups, rides)
    cycles = materialize_if_needed(
        build_dated_cycles(deployments, pickups, slices.tasks)
    )
    is_closed = F.isnotnull("time_pickup")
    max_street_hours = F.max(_street_hours()).alias("street_hours")
    cycle_groups = (
        cycles.filter(is_closed).groupBy(*CYCLE_GROUP_KEYS).agg(max_street_hours)
    )
    ride_hours = F.greatest(
        elapsed("time_ride_start", "time_ride_end", HOUR), F.lit(0.0)
    )
    matched_rides = (
        match_innermost_cycles(rides, cycles, slices.events)
        .filter(is_closed)
        .groupBy("vehicle_id", "ride_id")
        .agg(
            F.first(ride_hours).alias("ride_hours"),
            F.first("gross_amount").alias("revenue"),
        )
    )
    return (
        union_all([cycle_groups, matched_rides])
        .groupBy("vehicle_id")
        .agg(
            total("street_hours").alias("street_hours"),
            F.count("ride_id").alias("rides"),
            total("ride_hours").alias("ride_hours"),
            total("revenue").alias("revenue"),
        )
        .withColumn("utilization", F.col("ride_hours") / F.col("street_hours"))
        .withColumn("revenue_per_street_day", _revenue_per_street_day())
    )


def compute_revenue_by_deployment_cell(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Aggregate the revenue of closed cycles by the grid cell where the vehicle was deployed.

    Tasks have no coordinates, so the start of the cycle's first ride is used as the location.
    """
    start_cell = F.when(
        on_map("start_lat", "start_lng"), F.struct(*cell_columns("start"))
    ).alias("spot")
    cycle_totals = summarize_cycles(
        rides,
        deployments,
        pickups,
        rides=running_count(Frame.FROM),
        revenue=sum_of("gross_amount", Frame.FROM),
        first_ride=min_of(
            F.struct("time_ride_start", "ride_id", start_cell), Frame.FROM
        ),
    )
    return (
        cycle_totals.filter(F.isnotnull("time_pickup") & F.isnotnull("first_ride.spot"))
        .groupBy("first_ride.spot.cell_lat", "first_ride.spot.cell_lng")
        .agg(
            F.count("*").alias("cycles"),
            F.sum("rides").alias("rides"),
            F.sum("revenue").alias("revenue"),
            F.sum(_street_hours()).alias("street_hours"),
        )
        .withColumn("revenue_per_street_day", _revenue_per_street_day())
    )


def estimate_first_ride_survival(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for time to first ride, in whole hours.

    A cycle without rides is censored at its pickup or, if open, at the latest start of any ride.
    """
    cycles = summarize_cycles(
        rides, deployments, pickups, first_start=min_of("time_ride_start", Frame.FROM)
    )
    wait_end = F.coalesce("first_start", "time_pickup", latest_ride_start(rides))
    wait_micros = F.greatest(elapsed_micros("time_deployment", wait_end), F.lit(0))
    hourly_counts = (
        cycles.withColumn("wait", wait_micros)
        .groupBy(floor_div(F.col("wait"), HOUR).alias("wait_hours"))
        .agg(F.count("*").alias("cycles"), F.count("first_start").alias("first_rides"))
    )
    conditional_survival = 1 - F.col("first_rides") / F.col("at_risk")
    return hourly_counts.select(
        "wait_hours",
        F.sum("cycles")
        .over(calendar_window("wait_hours", Frame.FROM))
        .alias("at_risk"),
        "first_rides",
        (F.col("cycles") - F.col("first_rides")).alias("censored"),
    ).withColumn(
        "share_waiting",
        F.product(conditional_survival).over(calendar_window("wait_hours")),
    )


def get_top_rides_per_cycle(
    rides: DataFrame,
    deployments: DataFrame,
    pickups: DataFrame,
    n: int = MAX_REPORT_ITEMS,
) -> DataFrame:
    """Return the top ``n`` rides by revenue for each deployment that has a timestamp.

    ``item_no`` numbers the selected rides in chronological order.

    A ride belongs to the cycles at positions 1 to p of its cycle group. As in a Fenwick tree, that
    range splits into at most log2(p) + 1 blocks, and each cycle is also in a logarithmic number of
    blocks. The top rides are computed per block, then merged across each cycle's blocks. A typical
    group has one cycle and needs one block, and a vehicle that is never picked up does not cause
    an O(rides * cycles) join.
    """
    slices = compute_timeline_slices(deployments, pickups, rides)
    cycles = build_numbered_cycles(
        deployments, pickups, slices.tasks, stint_size=running_count(Frame.WHOLE)
    )
    block_keys = [*CYCLE_GROUP_KEYS, "block"]
    metric_cols = F.col("gross_amount").alias("revenue"), ride_km().alias(
        "ride_distance"
    )
    ride_blocks = match_innermost_cycles(
        rides.select(*RIDE_BOUNDS, *metric_cols), cycles, slices.events
    ).select(
        *CYCLE_GROUP_KEYS,
        F.explode(_fenwick_prefix_blocks(F.col("position"))).alias("block"),
        "ride_id",
        "time_ride_start",
        "revenue",
        "ride_distance",
    )
    top_block_rides = top_per_group(
        ride_blocks, block_keys, ride_revenue_order("revenue"), n, "block_rank"
    )
    cycle_blocks = cycles.select(
        *CYCLE_GROUP_KEYS,
        F.explode(
            _fenwick_containing_blocks(F.col("position"), F.col("stint_size"))
        ).alias("block"),
        "deployment_task_id",
    )
    cycle_keys = ["deployment_task_id"]
    candidate_rides = null_safe_join(cycle_blocks, top_block_rides, block_keys, "inner")
    top_rides = top_per_group(
        candidate_rides, cycle_keys, ride_revenue_order("revenue"), n, "revenue_rank"
    )
    return top_per_group(
        top_rides, cycle_keys, ["time_ride_start", "revenue_rank"], n, "item_no"
    ).select(
        *cycle_keys,
        "item_no",
        "revenue_rank",
        "ride_id",
        "time_ride_start",
        "revenue",
        "ride_distance",
    )


def _fenwick_prefix_blocks(position: Column) -> Column:
    """Return the disjoint Fenwick blocks that cover the range 1 to ``position``.

    Block b ends at position b, and its length is the value of b's lowest set bit.
    """
    block_ends = F.transform(
        _powers_of_two(position), lambda width: position - position % width
    )
    return F.array_distinct(block_ends)


def _fenwick_containing_blocks(position: Column, size: Column) -> Column:
    """Return the Fenwick blocks in the range 1 to ``size`` that contain ``position``."""
    block_ends = F.transform(
        _powers_of_two(size), lambda width: position + F.pmod(-position, width)
    )
    return F.filter(F.array_distinct(block_ends), lambda end: end <= size)


def _powers_of_two(max_value: Column) -> Column:
    exponents = F.sequence(F.lit(0), F.length(F.bin(max_value)) - 1)
    return F.transform(exponents, lambda exponent: F.pow(2.0, exponent).cast("long"))


def _street_hours() -> Column:
    return elapsed("time_deployment", "time_pickup", HOUR)


def _revenue_per_street_day() -> Column:
    return 24 * F.col("revenue") / F.col("street_hours")
