"""Build deployment cycles: the intervals between a vehicle's deployment and its next pickup.

A cycle starts when its deployment task is resolved and ends when the vehicle's next pickup task
is created, strictly later. A cycle with no such pickup is open. A pickup can match multiple
deployments, so two consecutive deployments both end at the same pickup.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.asof import asof_join
from kerbline.operators.joins import null_safe_join, union_all
from kerbline.operators.ranking import top_per_group
from kerbline.operators.slices import Slices, skew_join
from kerbline.schemas import CYCLE_SCHEMA, DEPLOYMENTS, PICKUPS, RIDES

# Sort keys (timestamp, id) for cycle starts and cycle ends.
CYCLE_START_ORDER = ("time_deployment", "deployment_task_id")
CYCLE_END_ORDER = ("time_pickup", "pickup_task_id")


def deployment_recency_order() -> list[Column]:
    """The order of deployments by recency. One that was never resolved counts as the newest."""
    return [F.desc_nulls_first("time_deployment"), F.asc("deployment_task_id")]


def cycle_starts(deployments: DataFrame) -> DataFrame:
    """Select deployments using the cycle table's column names."""
    return deployments.select(
        F.col("task_id").alias("deployment_task_id"),
        "vehicle_id",
        F.col("time_task_resolved").alias("time_deployment"),
    )


def cycle_ends(pickups: DataFrame) -> DataFrame:
    """Select pickups using the cycle table's column names."""
    return pickups.select(
        F.col("task_id").alias("pickup_task_id"),
        "vehicle_id",
        F.col("time_task_created").alias("time_pickup"),
    )


def vehicle_codes(pickups: DataFrame) -> DataFrame:
    """Return the distinct (vehicle, QR code) pairs in the pickups, including those with nulls."""
    return pickups.select("vehicle_id", "qr_code").distinct()


def vehicle_events(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame | None = None
) -> DataFrame:
    """Return ``vehicle_id``, ``time`` and ``id`` for every cycle start, cycle end and ride start."""
    tables = {DEPLOYMENTS: deployments, PICKUPS: pickups, RIDES: rides}
    return union_all(
        df.select(
            "vehicle_id",
            F.col(feed.event_time).alias("time"),
            F.col(feed.key).alias("id"),
        )
        for feed, df in tables.items()
        if df is not None
    )


class TimelineSlices(NamedTuple):
    """Split points for skewed vehicle timelines, for ``tasks`` only and for all ``events``."""

    tasks: Slices
    events: Slices


def compute_task_slices(deployments: DataFrame, pickups: DataFrame) -> Slices:
    return Slices.measure(
        vehicle_events(deployments, pickups), ["vehicle_id"], ["time", "id"]
    )


def compute_timeline_slices(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> TimelineSlices:
    """Compute slices for all three tables in one pass, for reuse across the steps of a query."""
    events = vehicle_events(deployments, pickups, rides)
    events_by_kind = {"tasks": vehicle_events(deployments, pickups), "events": events}
    tagged_events = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in events_by_kind.items()
    )
    slices = Slices.measure(
        tagged_events, ["kind", "vehicle_id"], ["time", "id"], events.count
    )
    return TimelineSlices(*map(slices.part, events_by_kind))


def with_pickup_time(
    starts: DataFrame, pickups: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Add ``time_pickup`` to each cycle start; it is null if the cycle is open."""
    cycles = asof_join(
        starts,
        cycle_ends(pickups),
        keys=["vehicle_id"],
        left_on=CYCLE_START_ORDER,
        right_on=CYCLE_END_ORDER,
        forward=True,
        strict=True,
        slices=slices,
    )
    return cycles.drop("pickup_task_id")


def with_pickup_ids(
    cycles: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Join each cycle of ``deployments`` to all pickups at its end time; open cycles get a null id."""
    # Placeholder rows for open cycles allow an inner join, so Spark can split skew on either side.
    placeholders = deployments.select("vehicle_id").distinct()
    ends = union_all([cycle_ends(pickups).dropna(), placeholders])
    return null_safe_join(cycles, ends, ["vehicle_id", "time_pickup"], "inner")


def with_qr_codes(
    cycles: DataFrame, pickups: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Join each cycle to every QR code ever recorded for its vehicle.

    Codes are recorded only at pickup, so a vehicle that was never picked up gets a null code.
    """
    codes = vehicle_codes(pickups)
    joined_df = skew_join(
        cycles, codes, "vehicle_id", "left", split_by=CYCLE_START_ORDER, like=slices
    )
    return joined_df.select(*cycles.columns, "qr_code")


def join_next_pickups(
    deployments: DataFrame, pickups: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Join each deployment to its next pickup, including ties, or to nulls if there is none."""
    cycles = with_pickup_time(cycle_starts(deployments), pickups, slices)
    return with_pickup_ids(cycles, deployments, pickups)


def build_dated_cycles(
    deployments: DataFrame, pickups: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Return one row of cycle bounds per deployment with a non-null vehicle and timestamp."""
    return with_pickup_time(cycle_starts(deployments).dropna(), pickups, slices)


def deployment_cycles(
    deployments: DataFrame, pickups: DataFrame, codes: DataFrame | None = None
) -> DataFrame:
    """Build the cycle table, with one row per deployment, next pickup and vehicle QR code.

    Args:
        codes: The full history of ``vehicle_id`` and ``qr_code`` pairs. Needed if ``pickups``
            is filtered to those that can close these deployments.
    """
    slices = compute_task_slices(deployments, pickups)
    cycles = join_next_pickups(deployments, pickups, slices)
    return with_qr_codes(cycles, pickups if codes is None else codes, slices).select(
        *CYCLE_SCHEMA.names
    )


def compute_pickup_slices(pickups: DataFrame) -> Slices:
    return Slices.measure(cycle_ends(pickups), ["vehicle_id"], CYCLE_END_ORDER)


def get_latest_deployments(
    deployments: DataFrame, pickups: DataFrame, n: int, slices: Slices
) -> DataFrame:
    """Return each vehicle's ``n`` latest deployments and their next pickups, ranked by ``recency``.

    Args:
        slices: Slices computed from pickups alone are sufficient, since few deployments remain.
    """
    starts = cycle_starts(deployments).filter(F.isnotnull("vehicle_id"))
    latest_starts = top_per_group(
        starts, ["vehicle_id"], deployment_recency_order(), n, "recency"
    )
    return with_pickup_ids(
        with_pickup_time(latest_starts, pickups, slices), deployments, pickups
    )


def slim_cycles(deployments: DataFrame, pickups: DataFrame, n: int) -> DataFrame:
    """Return the cycle rows for each vehicle's ``n`` latest deployments, ranked by ``recency``.

    These always include each QR code's ``n`` latest cycles, so they are sufficient for reports.
    """
    latest_deployments = get_latest_deployments(
        deployments, pickups, n, compute_pickup_slices(pickups)
    )
    deployed_ids, picked_up_ids = (
        df.select("vehicle_id").distinct() for df in (deployments, pickups)
    )
    codes = union_all([vehicle_codes(pickups), deployed_ids.subtract(picked_up_ids)])
    # A vehicle may have many QR codes, so the codes are the skewed side of this join.
    joined_df = skew_join(
        codes, latest_deployments, "vehicle_id", split_by=["qr_code"], like=pickups
    )
    return joined_df.select(*CYCLE_SCHEMA.fieldNames(), "recency")


def with_cycle_ids(cycles: DataFrame) -> DataFrame:
    """Assign unique positive ids to the rows of a full rebuild, without a shuffle."""
    return cycles.select((F.monotonically_increasing_id() + 1).alias("id"), "*")
