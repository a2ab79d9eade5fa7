"""Daily ride demand forecast per grid cell."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import CELL, cell_columns, on_map
from kerbline.functions.times import utc_date
from kerbline.runtime.scratch import materialize


def forecast_cell_demand(
    rides: DataFrame,
    split_date: date,
    horizon_days: int = 7,
    half_life_days: float = 21,
) -> DataFrame:
    """Return forecast and actual ride starts per cell for ``horizon_days`` from ``split_date``.

    Daily counts per cell are too sparse to model directly, so the forecast is top-down: the
    fleet-wide average for the weekday times the cell's share of all rides. Both use only UTC dates
    before ``split_date``, with weights that halve every ``half_life_days``. Cells with no rides
    before ``split_date`` are excluded.
    """
    daily_counts = materialize(
        rides.filter(on_map("start_lat", "start_lng") & F.isnotnull("time_ride_start"))
        .groupBy(
            *cell_columns("start"), utc_date("time_ride_start").alias("forecast_date")
        )
        .agg(F.count("*").alias("actual_rides"))
    )
    age_days = F.datediff(F.lit(split_date), "forecast_date")
    weekday = F.weekday("forecast_date").alias("weekday")
    history = daily_counts.filter(age_days > 0).withColumn(
        "weight", F.pow(0.5, age_days / half_life_days)
    )
    weighted_rides = F.sum(F.col("weight") * F.col("actual_rides"))

    weekday_averages = (
        history.groupBy("forecast_date", "weight")
        .agg(F.sum("actual_rides").alias("actual_rides"))
        .groupBy(weekday)
        .agg(F.try_divide(weighted_rides, F.sum("weight")).alias("fleet_rides"))
    )
    cell_share = F.try_divide("cell_rides", history.agg(weighted_rides).scalar())
    forecast_dates = F.sequence(
        F.lit(split_date), F.date_add(F.lit(split_date), horizon_days - 1)
    )
    return (
        history.groupBy(*CELL)
        .agg(weighted_rides.alias("cell_rides"))
        .select(
            *CELL,
            cell_share.alias("share"),
            F.explode(forecast_dates).alias("forecast_date"),
        )
        .join(daily_counts, [*CELL, "forecast_date"], "left")
        .select("*", weekday)
        .join(F.broadcast(weekday_averages), "weekday", "left")
        .select(
            *CELL,
            "forecast_date",
            F.coalesce("actual_rides", F.lit(0)).alias("actual_rides"),
            F.coalesce(F.col("share") * F.col("fleet_rides"), F.lit(0.0)).alias(
                "forecast_rides"
            ),
        )
    )
