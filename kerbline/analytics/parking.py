"""Vehicle parking time per grid cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import CELL, cell_columns, on_map
from kerbline.functions.numbers import total
from kerbline.functions.times import HOUR, elapsed
from kerbline.operators.asof import asof_join
from kerbline.operators.joins import union_all
from kerbline.operators.running import Frame, max_of, with_running_aggregates
from kerbline.operators.slices import Slices
from kerbline.plans.cycles import compute_timeline_slices, vehicle_events


def compute_parked_supply_by_cell(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Aggregate departures and post-ride parking intervals per cell.

    ``parked_hours`` is the total duration of the intervals, and ``covered_hours`` is the time
    during which at least one vehicle was parked.
    """
    arrivals = rides.filter(
        F.isnotnull("vehicle_id")
        & (F.col("time_ride_end") > F.col("time_ride_start"))
        & on_map("end_lat", "end_lng")
    ).select(
        "vehicle_id", F.col("time_ride_end").alias("parked_from"), *cell_columns("end")
    )
    cell_slices = Slices.measure(arrivals, CELL, ["parked_from", "vehicle_id"])
    intervals = cell_slices.settle(
        _build_parking_intervals(arrivals.distinct(), rides, deployments, pickups)
    )

    intervals_with_coverage = with_running_aggregates(
        intervals, cell_slices, covered_until=max_of("parked_to", Frame.BEFORE)
    )
    newly_covered_hours = elapsed(
        F.greatest("parked_from", "covered_until"), "parked_to", HOUR
    )
    departures = rides.filter(on_map("start_lat", "start_lng")).select(
        *cell_columns("start")
    )
    return (
        union_all([intervals_with_coverage, departures])
        .groupBy(*CELL)
        .agg(
            F.count_if(F.isnull("parked_from")).alias("departures"),
            F.count("parked_from").alias("spells"),
            total(elapsed("parked_from", "parked_to", HOUR)).alias("parked_hours"),
            total(F.greatest(newly_covered_hours, F.lit(0.0))).alias("covered_hours"),
        )
    )


def _build_parking_intervals(
    arrivals: DataFrame, rides: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Build a parking interval from each arrival to the vehicle's next event.

    If there is no next event, the interval ends at the latest end time of any ride.
    """
    arrivals_with_next_event = asof_join(
        arrivals,
        vehicle_events(deployments, pickups, rides),
        keys=["vehicle_id"],
        left_on=("parked_from", "vehicle_id"),
        right_on=("time", "id"),
        forward=True,
        slices=compute_timeline_slices(deployments, pickups, rides).events,
    )
    latest_ride_end = rides.agg(F.max("time_ride_end")).scalar()
    return arrivals_with_next_event.select(
        *arrivals.columns, F.coalesce("time", latest_ride_end).alias("parked_to")
    )
