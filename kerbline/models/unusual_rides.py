"""Anomaly scores for rides, relative to the rest of the fleet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    CELL,
    CELLS_PER_DEGREE,
    cell_columns,
    has_gps_fix,
    ride_km,
)
from kerbline.functions.numbers import is_finite
from kerbline.functions.times import utc_hour
from kerbline.models.tariff import ride_minutes, with_expected_amount
from kerbline.operators.slices import skew_join
from kerbline.runtime.scratch import materialize, materialize_with_metrics

MEASURES = ("duration", "distance", "speed", "price")

# Measures are modelled with a Student's t-distribution so that one extreme value cannot dominate
# the score. Its location and scale are estimated from quantiles, which are robust to outliers.
_DEGREES_OF_FREEDOM = 4
_QUANTILES = (0.1, 0.5, 0.9)
_QUANTILE_RANGE_IN_SCALES = 3.07
_MIN_SCALE = 0.05


def score_unusual_rides(rides: DataFrame) -> DataFrame:
    """Return each ride's ``unusual_score``, its components and top contributor (``main_factor``).

    The score sums the surprisal (negative log-likelihood relative to the most likely value) of the
    ride's duration, distance, speed, price relative to its region's tariff, start cell and UTC
    hour. Missing or invalid values are scored by how rarely they occur.
    """
    features = materialize(_build_features(with_expected_amount(rides, training=rides)))
    stats = features.agg(
        F.count("*").alias("rides"),
        *(F.percentile_approx(name, _QUANTILES).alias(name) for name in MEASURES),
        *(F.count_if(F.isnull(name)).alias(f"without_{name}") for name in MEASURES),
    ).first()

    surprisals = {}
    for name in MEASURES:
        null_surprisal = F.log(
            F.lit((stats.rides + 1) / (stats[f"without_{name}"] + 1))
        )
        surprisals[name] = F.coalesce(
            _measure_surprisal(name, stats[name]), null_surprisal
        )
    scored_df = features
    frequencies = {
        "place": _estimate_cell_density(features),
        "hour": features.groupBy("hour").count(),
    }
    for name, counts in frequencies.items():
        lookup_df, (max_count,) = materialize_with_metrics(counts, F.max("count"))
        lookup_df = lookup_df.select(
            name, F.log(F.lit(max_count) / F.col("count")).alias(f"{name}_surprise")
        )
        scored_df = skew_join(
            scored_df, lookup_df, name, split_by=["ride_id"], like=features
        )
        surprisals[name] = F.col(f"{name}_surprise")

    components_df = scored_df.withColumns(
        {f"{name}_surprise": expr for name, expr in surprisals.items()}
    )
    component_cols = {name: F.col(f"{name}_surprise") for name in surprisals}
    top_component = F.greatest(
        *(
            F.struct(col.alias("size"), F.lit(name).alias("name"))
            for name, col in component_cols.items()
        )
    )
    return components_df.select(
        "ride_id",
        "vehicle_id",
        sum(component_cols.values()).alias("unusual_score"),
        top_component["name"].alias("main_factor"),
        *component_cols.values(),
    )


def _build_features(rides: DataFrame) -> DataFrame:
    """Build the log-scaled measures (null when invalid) and the non-null place and hour features."""
    km = F.when(
        has_gps_fix("start_lat", "start_lng") & has_gps_fix("end_lat", "end_lng"),
        ride_km(),
    )
    minutes = F.when(ride_minutes() > 0, ride_minutes())
    amount = F.when(
        is_finite("gross_amount") & (F.col("gross_amount") >= 0), F.col("gross_amount")
    )
    return rides.select(
        "ride_id",
        "vehicle_id",
        F.log(minutes).alias("duration"),
        F.log1p(km).alias("distance"),
        F.log1p(60 * km / minutes).alias("speed"),
        (F.log1p(amount) - F.log1p("estimated_amount")).alias("price"),
        F.struct(*cell_columns("start")).alias("place"),
        F.coalesce(utc_hour("time_ride_start"), F.lit(-1)).alias("hour"),
    )


def _measure_surprisal(measure_col: str, quantiles: list[float] | None) -> Column:
    low, median, high = quantiles or (0.0, 0.0, 0.0)
    scale = max((high - low) / _QUANTILE_RANGE_IN_SCALES, _MIN_SCALE)
    deviation = (F.col(measure_col) - median) / scale
    return F.log1p(deviation**2 / _DEGREES_OF_FREEDOM) * ((_DEGREES_OF_FREEDOM + 1) / 2)


def _estimate_cell_density(features: DataFrame) -> DataFrame:
    """Return a smoothed leave-one-out ride count for each cell.

    Smoothing adds the mean rides per cell of the enclosing one-degree cell. This distinguishes a
    low-traffic part of a town from an isolated location, and keeps every count above 0.
    """
    degree_keys = (F.floor(F.col("place")[axis] / CELLS_PER_DEGREE) for axis in CELL)
    degree_total = F.sum("count").over(Window.partitionBy(*degree_keys))
    smoothed_count = F.col("count") - 1 + degree_total / CELLS_PER_DEGREE**2
    return features.groupBy("place").count().withColumn("count", smoothed_count)
