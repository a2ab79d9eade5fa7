"""Dashboard metrics computed by streaming aggregations, with one state row per output row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.analytics.codes import latest_code
from kerbline.functions.geo import ride_km
from kerbline.functions.numbers import total
from kerbline.functions.times import hour_start
from kerbline.operators.joins import union_all
from kerbline.streaming.live import LiveTable, maintain_aggregate


def keep_hourly_revenue(
    rides: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the ride count, revenue and distance per UTC hour of ride start."""
    hourly = (
        rides.filter(F.isnotnull("time_ride_start"))
        .groupBy(hour_start("time_ride_start").alias("hour_start"))
        .agg(
            F.count("*").alias("rides"),
            total("gross_amount").alias("revenue"),
            total(ride_km()).alias("distance_km"),
        )
    )
    return maintain_aggregate(hourly, "hour_start", folder, interval)


def keep_vehicle_state(
    rides: DataFrame,
    deployments: DataFrame,
    pickups: DataFrame,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain each vehicle's on-street status, latest event times, ride count and QR code.

    Every aggregate is a count or a maximum, so the result does not depend on arrival order.
    """
    events = union_all(
        [
            rides.select("vehicle_id", "ride_id", "time_ride_start"),
            deployments.select(
                "vehicle_id", F.col("time_task_resolved").alias("deployed")
            ),
            pickups.select("vehicle_id", "task_id", "qr_code", "time_task_created"),
        ]
    )
    last_deployed = F.max("deployed")
    last_picked_up = F.max("time_task_created")
    on_street = last_deployed.isNotNull() & (
        last_picked_up.isNull() | (last_picked_up <= last_deployed)
    )
    states = (
        events.filter(F.isnotnull("vehicle_id"))
        .groupBy("vehicle_id")
        .agg(
            on_street.alias("on_street"),
            last_deployed.alias("last_deployed"),
            last_picked_up.alias("last_picked_up"),
            F.max("time_ride_start").alias("last_ride_start"),
            F.count("ride_id").alias("rides"),
            latest_code().alias("qr_code"),
        )
    )
    return maintain_aggregate(states, "vehicle_id", folder, interval)
