"""Plan the crew moves that correct each day's vehicle imbalance between grid cells."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    CELLS_PER_DEGREE,
    NEIGHBOUR_STEPS,
    cell_columns,
    great_circle_km,
    on_map,
    ride_km,
)
from kerbline.functions.times import utc_date
from kerbline.models import transport
from kerbline.operators.components import connected_components
from kerbline.operators.joins import union_all
from kerbline.runtime.scratch import materialize

cloudpickle.register_pickle_by_value(transport)

_MOVES_SCHEMA = (
    "move_date date, from_lat int, from_lng int, to_lat int, to_lng int, vehicles long"
)


def plan_rebalancing_moves(rides: DataFrame, max_ride_km: float = 50.0) -> DataFrame:
    """Return the daily moves between cells that bring every cell's vehicle surplus to 0.

    One-degree cells with rides form a region if they are adjacent or connected by a ride. No
    vehicle leaves its region, so each (date, region) pair is an independent problem that one task
    solves exactly. Problem size depends on the region's cell count, not its ride count.
    """
    has_valid_coords = on_map("start_lat", "start_lng") & on_map("end_lat", "end_lng")
    valid_rides = rides.filter(
        has_valid_coords & F.isnotnull("time_ride_start") & (ride_km() <= max_ride_km)
    )

    def cell_delta(endpoint: str, delta: int) -> Column:
        return F.struct(
            *cell_columns(endpoint),
            _degree_cell_id(endpoint).alias("node"),
            F.lit(delta).alias("change"),
        )

    imbalanced_cells = materialize(
        valid_rides.select(
            utc_date("time_ride_start").alias("move_date"),
            F.inline(F.array(cell_delta("start", -1), cell_delta("end", 1))),
        )
        .groupBy("move_date", "cell_lat", "cell_lng")
        .agg(F.min("node").alias("node"), F.sum("change").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )
    solve = transport.cheapest_moves

    def plan_region_moves(region: pa.Table) -> pa.Table:
        region = region.sort_by([("cell_lat", "ascending"), ("cell_lng", "ascending")])
        moves = solve(region)
        columns = {"move_date": region["move_date"].take(moves["source"])}
        for prefix, indices in (("from", moves["source"]), ("to", moves["target"])):
            for axis in ("lat", "lng"):
                columns[f"{prefix}_{axis}"] = region[f"cell_{axis}"].take(indices)
        return pa.table(columns | {"vehicles": moves["vehicles"]})

    # There are only about 65,000 one-degree cells worldwide, which bounds the broadcast size.
    return (
        imbalanced_cells.join(
            F.broadcast(_find_connected_regions(valid_rides)), "node", "left"
        )
        .withColumn("region", F.coalesce("root", "node"))
        .withColumns(
            {
                "latitude": _cell_centre("cell_lat"),
                "longitude": _cell_centre("cell_lng"),
            }
        )
        .groupBy("move_date", "region")
        .applyInArrow(plan_region_moves, _MOVES_SCHEMA)
        .withColumn(
            "move_km",
            great_circle_km(
                *map(_cell_centre, ("from_lat", "from_lng", "to_lat", "to_lng"))
            ),
        )
    )


def _find_connected_regions(rides: DataFrame) -> DataFrame:
    """Map each non-root one-degree cell (``node``) to the smallest id in its region (``root``)."""
    ride_edges = materialize(
        rides.select(
            _degree_cell_id("start").alias("one"), _degree_cell_id("end").alias("other")
        ).distinct()
    )
    nodes = ride_edges.select(
        F.explode(F.array("one", "other")).alias("one")
    ).distinct()
    row = F.floor(F.col("one") / 360)
    column = F.col("one") % 360
    neighbour_ids = [
        (row + d_lat) * 360 + (column + d_lng + 360) % 360
        for d_lat, d_lng in NEIGHBOUR_STEPS
    ]
    neighbours = nodes.withColumn("other", F.explode(F.array(*neighbour_ids)))
    adjacency_edges = neighbours.join(nodes.toDF("other"), "other")
    return connected_components(
        union_all([ride_edges, adjacency_edges]), "one", "other"
    )


def _degree_cell_id(endpoint: str) -> Column:
    """Return the id of the one-degree cell in which a ride starts or ends."""
    return (F.floor(f"{endpoint}_lat") + 90) * 360 + (
        F.floor(f"{endpoint}_lng") + 180
    ) % 360


def _cell_centre(index: str) -> Column:
    return (F.col(index) + 0.5) / CELLS_PER_DEGREE
