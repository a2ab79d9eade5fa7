"""Geospatial expressions for distances, points and grid cells. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.numbers import ColumnOrName, as_column

# Stored distances are statute miles on a sphere of this radius, converted with this factor.
# The factor is deliberately not the exact 1.609344, so new rides stay comparable with stored ones.
EARTH_RADIUS_MILES = 3958.747716
KM_PER_MILE = 1.609

# A grid cell is 0.01 degrees per side, roughly 1 km.
CELLS_PER_DEGREE = 100
CELL = ["cell_lat", "cell_lng"]

# Offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
NEIGHBOUR_STEPS = ((0, 1), (1, -1), (1, 0), (1, 1))


def great_circle_km(
    lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName
) -> Column:
    """Return the haversine distance in km: null for a null coordinate, NaN for a non-finite one."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    sin_half_dlat = F.sin((phi2 - phi1) / 2)
    sin_half_dlng = F.sin((F.radians(lng2) - F.radians(lng1)) / 2)
    haversine = sin_half_dlat**2 + F.cos(phi1) * F.cos(phi2) * sin_half_dlng**2
    # Clamp to [0, 1] against rounding error. The guard stops least/greatest masking null or NaN.
    clamped = F.when(
        haversine < 2, F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    )
    return (
        F.asin(F.sqrt(clamped.otherwise(haversine)))
        * (2 * EARTH_RADIUS_MILES)
        * KM_PER_MILE
    )


def ride_km() -> Column:
    """Return the great-circle distance in km between a ride's start and end points."""
    return great_circle_km("start_lat", "start_lng", "end_lat", "end_lng")


def point(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Build a latitude/longitude struct that is non-null even when its fields are null."""
    return F.struct(as_column(lat).alias("latitude"), as_column(lng).alias("longitude"))


def on_map(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    return ((F.abs(lat) <= 90) & (F.abs(lng) <= 180)).eqNullSafe(True)


def has_gps_fix(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that a point is valid and not (0, 0), which devices report without a GPS fix."""
    return on_map(lat, lng) & ((as_column(lat) != 0) | (as_column(lng) != 0))


def grid_index(coordinate: ColumnOrName, per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Return a coordinate's grid row or column index, or null if it is outside [-180, 180]."""
    index = F.floor(as_column(coordinate) * float(per_degree)).cast("int")
    return F.when(F.abs(coordinate) <= 180, index)


def cell_columns(
    endpoint: str, prefix: str = "cell", per_degree: int = CELLS_PER_DEGREE
) -> list[Column]:
    """Return grid indices ``<prefix>_lat`` and ``<prefix>_lng`` for a ride's start or end point.

    ``endpoint`` is either ``"start"`` or ``"end"``.
    """
    return [
        grid_index(f"{endpoint}_{axis}", per_degree).alias(f"{prefix}_{axis}")
        for axis in ("lat", "lng")
    ]
