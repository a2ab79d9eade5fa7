"""Match rides to the cycles that contain them, across the full history.

A closed cycle contains its vehicle's rides that both start and end within its bounds, inclusive.
An open cycle contains those that start at or after its deployment, regardless of end time.

Joining on the vehicle and then filtering would compare all of its rides with all of its cycles.
This module uses the structure of the intervals instead. A vehicle's cycles that end at the same
pickup, or are all open, form a *cycle group*. Groups do not overlap, and the cycles within a group
are nested. With ``position`` numbering a group's cycles from the earliest, a ride contained in the
cycle at position n is contained in those at 1 to n. A single as-of join to find a ride's innermost
cycle therefore identifies all of its cycles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import total
from kerbline.functions.times import add_micros
from kerbline.operators.asof import asof_join
from kerbline.operators.joins import null_safe_join, union_all
from kerbline.operators.running import (
    Aggregate,
    Frame,
    running_count,
    min_of,
    with_running_aggregates,
)
from kerbline.operators.slices import Slices
from kerbline.plans.cycles import (
    CYCLE_START_ORDER,
    build_dated_cycles,
    compute_timeline_slices,
    with_qr_codes,
    with_pickup_ids,
)
from kerbline.runtime.scratch import materialize_if_needed
from kerbline.schemas import CYCLE_KEY

CYCLE_GROUP_KEYS = ["vehicle_id", "time_pickup"]
CYCLE_BOUNDS = ["deployment_task_id", "vehicle_id", "time_deployment", "time_pickup"]
RIDE_BOUNDS = ["ride_id", "vehicle_id", "time_ride_start", "time_ride_end"]


def in_closed_cycle() -> Column:
    """Check whether a ride falls within a closed cycle. The ride's end may precede its start."""
    bounds = F.col("time_deployment"), F.col("time_pickup")
    return F.col("time_ride_start").between(*bounds) & F.col("time_ride_end").between(
        *bounds
    )


def in_open_cycle() -> Column:
    return F.isnull("time_pickup") & (
        F.col("time_ride_start") >= F.col("time_deployment")
    )


def in_cycle() -> Column:
    """Check whether a cycle contains a ride of the same vehicle, given the columns of both."""
    return in_closed_cycle() | in_open_cycle()


def build_numbered_cycles(
    deployments: DataFrame, pickups: DataFrame, slices: Slices, **aggregates: Aggregate
) -> DataFrame:
    """Build dated cycles with their ``position`` and running ``aggregates`` per cycle group."""
    cycles = build_dated_cycles(deployments, pickups, slices)
    return materialize_if_needed(
        _with_cycle_group_aggregates(
            cycles, slices, position=running_count(Frame.UP_TO), **aggregates
        )
    )


def asof_join_cycles(rides: DataFrame, cycles: DataFrame, slices: Slices) -> DataFrame:
    """Join each ride to the latest dated cycle as of its start, flagging containment in ``is_held``.

    A ride with zero or negative duration gets a second row, for the latest cycle that started at
    or before its end and strictly before its start. Such a ride can belong to two cycle groups if
    it starts exactly at a pickup time. A ride is flagged at most once per cycle group.
    """
    start, end, pickup = map(F.col, ("time_ride_start", "time_ride_end", "time_pickup"))
    earlier_probe = F.least(end, add_micros(start, -1))
    probe_times = F.when(end <= start, F.array(start, earlier_probe)).otherwise(
        F.array(start)
    )
    joined_df = asof_join(
        rides.withColumn("_probe", F.explode(probe_times)),
        cycles,
        keys=["vehicle_id"],
        left_on=("_probe", "ride_id"),
        right_on=CYCLE_START_ORDER,
        slices=slices,
    )
    is_start_probe = F.col("_probe") == start
    use_start_probe = pickup.isNull() | ((start < pickup) & (start <= end))
    is_match = in_cycle() & (is_start_probe == use_start_probe)
    return joined_df.withColumn("is_held", is_match.eqNullSafe(True)).drop("_probe")


def match_innermost_cycles(
    rides: DataFrame, cycles: DataFrame, slices: Slices
) -> DataFrame:
    """Match each ride to the latest dated cycle that contains it in each cycle group."""
    valid_rides = rides.dropna(subset=["vehicle_id", "time_ride_start"])
    return (
        asof_join_cycles(valid_rides, cycles, slices).filter("is_held").drop("is_held")
    )


def summarize_cycles(
    rides: DataFrame,
    deployments: DataFrame,
    pickups: DataFrame,
    /,
    **aggregates: Aggregate,
) -> DataFrame:
    """Return one row per dated cycle, with aggregates over the rides it contains.

    Each ride is aggregated once, into its innermost cycle, and the results are then rolled up to
    the group's enclosing cycles. Aggregates must be sums, minima or maxima over ``Frame.FROM``.
    """
    slices = compute_timeline_slices(deployments, pickups, rides)
    cycles = materialize_if_needed(
        build_dated_cycles(deployments, pickups, slices.tasks)
    )
    ride_values = rides.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    partials = (
        union_all([match_innermost_cycles(ride_values, cycles, slices.events), cycles])
        .groupBy(*CYCLE_BOUNDS)
        .agg(*(agg.fold(F.col(name)).alias(name) for name, agg in aggregates.items()))
    )
    running_aggregates = {name: agg.of(name) for name, agg in aggregates.items()}
    return _with_cycle_group_aggregates(partials, slices.tasks, **running_aggregates)


def join_cycle_range(
    df: DataFrame, first: Column, last: Column, cycles: DataFrame
) -> DataFrame:
    """Join each row to the ``cycles`` at positions ``first`` to ``last`` in its cycle group.

    Cost is proportional to the output size, since no candidate pairs are filtered after the join.
    """
    extra_columns = [name for name in df.columns if name not in cycles.columns]
    exploded_df = df.select(
        *CYCLE_GROUP_KEYS,
        *extra_columns,
        F.explode(F.sequence(first, last)).alias("position"),
    )
    return null_safe_join(exploded_df, cycles, [*CYCLE_GROUP_KEYS, "position"], "inner")


def join_rides_to_cycles(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Join each row of the cycle table to every ride that the cycle contains."""
    slices = compute_timeline_slices(deployments, pickups, rides)
    cycles = build_numbered_cycles(deployments, pickups, slices.tasks)
    cycle_rows = with_qr_codes(
        with_pickup_ids(cycles, deployments, pickups), pickups, slices.tasks
    )
    matched_rides = join_cycle_range(
        match_innermost_cycles(rides, cycles, slices.events),
        F.lit(1),
        F.col("position"),
        cycle_rows,
    )
    return matched_rides.select(*CYCLE_KEY, *rides.columns)


def tag_rides(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Return one row per ride, with the bounds of the latest cycle that contains it.

    ``holding_cycles`` counts all cycles that contain the ride. Ties on deployment time are broken
    by the smallest task id.
    """

    def when_matched(value: Column) -> Column:
        return F.when(F.col("is_held"), value)

    latest_deployment = min_of(
        F.struct(-F.unix_micros("time_deployment"), "deployment_task_id"), Frame.UP_TO
    )
    cycle = F.struct("time_deployment", "newest.deployment_task_id", "time_pickup")
    slices = compute_timeline_slices(deployments, pickups, rides)
    cycles = build_numbered_cycles(
        deployments, pickups, slices.tasks, newest=latest_deployment
    )
    return (
        asof_join_cycles(rides, cycles, slices.events)
        .groupBy("vehicle_id", "ride_id")
        .agg(
            F.first(F.struct(*rides.columns)).alias("ride"),
            F.max(when_matched(cycle)).alias("cycle"),
            total(when_matched(F.col("position"))).alias("holding_cycles"),
        )
        .select(
            "ride.*",
            "cycle.deployment_task_id",
            "cycle.time_deployment",
            "cycle.time_pickup",
            "holding_cycles",
        )
    )


def _with_cycle_group_aggregates(
    cycles: DataFrame, slices: Slices, /, **aggregates: Aggregate
) -> DataFrame:
    """Add running aggregates within each cycle group. Expects one row per dated cycle."""
    start_slices = slices.ordered_by(*CYCLE_START_ORDER)
    return with_running_aggregates(
        start_slices.settle(cycles), start_slices, ["time_pickup"], **aggregates
    )
