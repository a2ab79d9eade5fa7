"""Geospatial analysis of ride origins and destinations by grid cell."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import CELL, NEIGHBOUR_STEPS, cell_columns, on_map, ride_km
from kerbline.functions.numbers import total
from kerbline.functions.times import MINUTE, elapsed, utc_date, utc_hour
from kerbline.operators.components import connected_components
from kerbline.operators.joins import union_all
from kerbline.operators.quantiles import grouped_quantiles
from kerbline.operators.running import (
    Frame,
    running_count,
    calendar_window,
    with_running_aggregates,
    sum_of,
)
from kerbline.operators.slices import Slices
from kerbline.runtime.scratch import materialize

# Service areas use a finer grid than the other analyses, with squares about 200 metres across.
SQUARES_PER_DEGREE = 500

_DRIFT_CHECKPOINT_INTERVAL = 5


def compute_demand_by_cell_hour(rides: DataFrame) -> DataFrame:
    """Compute ride starts, revenue and share of the cell's rides per cell and UTC hour of week."""
    hourly_demand = (
        rides.filter(on_map("start_lat", "start_lng") & F.isnotnull("time_ride_start"))
        .groupBy(
            *cell_columns("start"),
            (F.weekday(utc_date("time_ride_start")) + 1).alias("weekday_no"),
            utc_hour("time_ride_start").alias("hour_no"),
        )
        .agg(F.count("*").alias("rides"), total("gross_amount").alias("revenue"))
    )
    # Each window partition has at most 168 rows, one per hour of the week.
    cell_rides = F.sum("rides").over(Window.partitionBy(*CELL))
    return hourly_demand.withColumn("share_of_cell", F.col("rides") / cell_rides)


def compute_origin_destination_flows(rides: DataFrame) -> DataFrame:
    """Compute ride count, revenue, mean distance and median duration per observed cell pair."""
    route_keys = ["from_lat", "from_lng", "to_lat", "to_lng"]
    minutes = elapsed("time_ride_start", "time_ride_end", MINUTE)
    ride_metrics = _filter_valid_coordinates(rides).select(
        *cell_columns("start", "from"),
        *cell_columns("end", "to"),
        F.when(minutes > 0, minutes).alias("minutes"),
        F.lit(1).alias("rides"),
        F.coalesce("gross_amount", F.lit(0.0)).alias("revenue"),
        ride_km().alias("km"),
    )
    flows = grouped_quantiles(
        ride_metrics,
        route_keys,
        "minutes",
        {"median_minutes": 0.5},
        rides=F.sum,
        revenue=F.sum,
        km=F.sum,
    )
    mean_km = (F.col("km") / F.col("rides")).alias("mean_km")
    return flows.select(*route_keys, "rides", "revenue", mean_km, "median_minutes")


def compute_cell_net_flow(rides: DataFrame) -> DataFrame:
    """Compute departures, arrivals, net flow and cumulative net flow per cell and date."""

    def build_event(endpoint: str) -> Column:
        flow_date = utc_date(f"time_ride_{endpoint}").alias("flow_date")
        return F.struct(
            *cell_columns(endpoint),
            flow_date,
            F.lit(endpoint == "end").alias("arrives"),
        )

    daily_flows = (
        _filter_valid_coordinates(
            rides.dropna(subset=["time_ride_start", "time_ride_end"])
        )
        .select(F.inline(F.array(build_event("start"), build_event("end"))))
        .groupBy(*CELL, "flow_date")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )
    cumulative_window = calendar_window("flow_date", group=CELL)
    return daily_flows.withColumn(
        "running_net", F.sum("net_flow").over(cumulative_window)
    )


def find_service_areas(
    rides: DataFrame, min_rides: int = 2, min_share: Fraction = Fraction(1, 50_000)
) -> DataFrame:
    """Cluster dense grid squares that share a side or corner into service areas.

    A square is dense if its ride starts reach both ``min_rides`` and ``min_share`` of all rides
    with valid start coordinates. Each area is identified by its square with the lowest (lat, lng).
    """
    start_counts = materialize(
        rides.filter(on_map("start_lat", "start_lng"))
        .groupBy(*cell_columns("start", "square", SQUARES_PER_DEGREE))
        .agg(F.count("*").alias("rides"))
    )
    (total_rides,) = start_counts.agg(total("rides")).first()
    ride_threshold = max(min_rides, math.ceil(total_rides * min_share))
    dense_squares = start_counts.filter(F.col("rides") >= ride_threshold).withColumn(
        "node", _offset_square(0, 0)
    )

    neighbours = F.explode(
        F.array(*(_offset_square(*offset) for offset in NEIGHBOUR_STEPS))
    )
    edges = dense_squares.select(
        F.col("node").alias("origin"), neighbours.alias("node")
    ).join(dense_squares.select("node"), "node")
    area_id = F.coalesce("root", "node")
    area_assignments = materialize(
        dense_squares.join(
            connected_components(edges, "origin", "node"), "node", "left"
        ).select(
            *start_counts.columns,
            area_id["square_lat"].alias("area_lat"),
            area_id["square_lng"].alias("area_lng"),
        )
    )
    return with_running_aggregates(
        area_assignments,
        Slices.measure(
            area_assignments, ["area_lat", "area_lng"], ["square_lat", "square_lng"]
        ),
        area_squares=running_count(Frame.WHOLE),
        area_rides=sum_of("rides", Frame.WHOLE),
    )


def simulate_vehicle_drift(rides: DataFrame, steps: int = 10) -> DataFrame:
    """Simulate the fleet's distribution after ``steps`` rides per vehicle with no rebalancing.

    The rides define a Markov chain over cells, starting from a uniform distribution. Cells with no
    departures are absorbing states.
    """
    route_counts = materialize(
        _filter_valid_coordinates(rides)
        .groupBy(
            F.struct(*cell_columns("start")).alias("cell"),
            F.struct(*cell_columns("end")).alias("to"),
        )
        .agg(F.count("*").alias("rides"))
    )
    cells = materialize(
        union_all(
            [route_counts.drop("to"), route_counts.select(F.col("to").alias("cell"))]
        )
        .groupBy("cell")
        .agg(total("rides").alias("departures"))
    )
    transitions = materialize(
        cells.join(route_counts, "cell", "left").select(
            "cell",
            F.coalesce("to", "cell").alias("to"),
            F.coalesce(F.try_divide("rides", "departures"), F.lit(1.0)).alias("chance"),
        )
    )
    origin_slices = Slices.measure(transitions, ["cell"], ["to"])
    distribution = cells.select("cell", F.lit(1 / max(cells.count(), 1)).alias("share"))
    for step in range(steps):
        if step and step % _DRIFT_CHECKPOINT_INTERVAL == 0:
            distribution = materialize(distribution)
        distribution = (
            origin_slices.join(transitions, distribution)
            .groupBy(F.col("to").alias("cell"))
            .agg(F.sum(F.col("share") * F.col("chance")).alias("share"))
        )
    return cells.join(distribution, "cell", "left").select(
        "cell.*", "departures", F.coalesce("share", F.lit(0.0)).alias("fleet_share")
    )


def _filter_valid_coordinates(rides: DataFrame) -> DataFrame:
    return rides.filter(on_map("start_lat", "start_lng") & on_map("end_lat", "end_lng"))


def _offset_square(lat_offset: int, lng_offset: int) -> Column:
    return F.struct(
        (F.col("square_lat") + lat_offset).alias("square_lat"),
        (F.col("square_lng") + lng_offset).alias("square_lng"),
    )
