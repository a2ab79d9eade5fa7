"""Fleet-level and per-vehicle revenue aggregations over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.analytics.codes import get_current_codes
from kerbline.functions.geo import ride_km
from kerbline.functions.numbers import total
from kerbline.functions.times import week_start, utc_date, utc_week
from kerbline.operators.exact_sums import exact_sums
from kerbline.operators.joins import union_all
from kerbline.operators.ranking import top_per_group


def compute_revenue_rollup(rides: DataFrame) -> DataFrame:
    """Aggregate rides, distinct vehicles, revenue and distance by day, week, month and overall.

    Rides are pre-aggregated by vehicle and day before being exploded into the four rollup levels.
    """

    def build_period(period_type: str, start: Column) -> Column:
        return F.struct(
            F.lit(period_type).alias("period_type"), start.alias("period_start")
        )

    all_time = build_period("all", F.lit(None).cast("date"))
    periods = F.array(
        all_time,
        build_period("day", F.col("day")),
        build_period("week", week_start("day")),
        build_period("month", F.trunc("day", "month")),
    )
    vehicle_days = (
        rides.groupBy("vehicle_id", utc_date("time_ride_start").alias("day"))
        .agg(
            F.count("*").alias("rides"),
            F.count_if(F.isnull("gross_amount")).alias("unpriced_rides"),
            F.sum("gross_amount").alias("revenue"),
            F.sum(ride_km()).alias("distance_km"),
        )
        .select(
            "*", F.inline(F.when(F.isnull("day"), F.array(all_time)).otherwise(periods))
        )
    )
    default_total_row = rides.sparkSession.range(1).select(F.inline(F.array(all_time)))
    return (
        union_all([vehicle_days, default_total_row])
        .groupBy("period_type", "period_start")
        .agg(
            total("rides").alias("rides"),
            total("unpriced_rides").alias("unpriced_rides"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            total("revenue").alias("revenue"),
            total("distance_km").alias("distance_km"),
        )
    )


def compute_rolling_vehicle_revenue(rides: DataFrame) -> DataFrame:
    """Compute rolling 7-day totals and prior 7-day revenue for each vehicle and ride date."""
    daily = _aggregate_by_vehicle_period(
        rides, utc_date("time_ride_start").alias("ride_date"), "gross_amount"
    )
    # Each window partition has only one row per date, regardless of the vehicle's ride count.
    window = Window.partitionBy("vehicle_id").orderBy(F.unix_date("ride_date"))
    current_7d = window.rangeBetween(-6, 0)
    prior_7d = window.rangeBetween(-13, -7)
    return daily.withColumns(
        {
            "rides_7d": F.sum("rides").over(current_7d),
            "revenue_7d": F.sum("revenue").over(current_7d),
            "revenue_prior_7d": F.coalesce(F.sum("revenue").over(prior_7d), F.lit(0.0)),
        }
    )


def get_top_vehicles_weekly(
    rides: DataFrame, pickups: DataFrame, n: int = 10
) -> DataFrame:
    """Return each week's top ``n`` vehicles by revenue, with their current QR codes.

    Amounts are summed exactly, as whole cents, so that ties do not depend on summation order.
    A total that overflows a long is returned as null but is still ranked correctly.
    """
    valid_rides = rides.dropna(subset=["vehicle_id", "time_ride_start"])
    rides_with_week = valid_rides.withColumn("week_start", utc_week("time_ride_start"))
    weekly = exact_sums(
        rides_with_week, ["vehicle_id", "week_start"], "gross_amount", scale=100
    )
    order_by = [F.desc("total_order"), "vehicle_id"]
    top_vehicles = top_per_group(weekly, ["week_start"], order_by, n, "week_rank")
    return top_vehicles.join(get_current_codes(pickups), "vehicle_id", "left").select(
        "week_start",
        "week_rank",
        "vehicle_id",
        F.col("current_qr_code").alias("qr_code"),
        F.col("rows").alias("rides"),
        F.col("total").alias("revenue_cents"),
    )


def compute_vehicle_cohorts(rides: DataFrame, deployments: DataFrame) -> DataFrame:
    """Aggregate active vehicles, rides and revenue by first deployment week and cohort age."""
    vehicle_cohorts = (
        deployments.dropna(subset=["vehicle_id", "time_task_resolved"])
        .groupBy("vehicle_id")
        .agg(utc_week(F.min("time_task_resolved")).alias("cohort_week"))
    )
    cohort_sizes = vehicle_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_vehicles")
    )
    weekly = _aggregate_by_vehicle_period(
        rides, utc_week("time_ride_start").alias("week"), "gross_amount"
    )
    return (
        weekly.join(vehicle_cohorts, "vehicle_id")
        .withColumn("age_weeks", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .filter(F.col("age_weeks") >= 0)
        .groupBy("cohort_week", "age_weeks")
        .agg(
            F.count("*").alias("active_vehicles"),
            F.sum("rides").alias("rides"),
            F.sum("revenue").alias("revenue"),
        )
        .join(cohort_sizes, "cohort_week")
        .select(
            "cohort_week",
            "age_weeks",
            "cohort_vehicles",
            "active_vehicles",
            "rides",
            "revenue",
        )
    )


def _aggregate_by_vehicle_period(
    rides: DataFrame, period: Column, amount: Column | str
) -> DataFrame:
    """Aggregate ``rides`` and ``revenue`` by vehicle and ride start period."""
    return (
        rides.dropna(subset=["vehicle_id", "time_ride_start"])
        .groupBy("vehicle_id", period)
        .agg(F.count("*").alias("rides"), total(amount).alias("revenue"))
    )
