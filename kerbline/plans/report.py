"""QR code reports: the latest cycle's top rides by revenue, backfilled with earlier cycles.

A report table has one row per code, with a ``status``, a ``rides`` array and a ``deployments``
array. A null array is omitted from the report and is not equivalent to an empty array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import point, ride_km
from kerbline.operators.joins import KeyFilter
from kerbline.operators.ranking import top_per_group
from kerbline.operators.slices import Slices, skew_join
from kerbline.plans.cycles import (
    get_latest_deployments,
    deployment_recency_order,
    compute_pickup_slices,
    vehicle_codes,
)
from kerbline.plans.holding import CYCLE_BOUNDS, in_cycle
from kerbline.runtime.scratch import materialize_with_metrics, materialize_if_needed
from kerbline.runtime.sizes import fits_broadcast
from kerbline.schemas import CYCLE_SCHEMA

MAX_REPORT_ITEMS = 5

OK = "ok"
# The latest deployment was never resolved, so there is no start time to filter rides by.
UNDATED = "undated_latest_cycle"
NOT_FOUND = "not_found"

# Number of vehicle hash buckets in the broadcast table that prunes old rides before the shuffle.
_VEHICLE_HASH_BUCKETS = 2**21


def ride_revenue_order(amount_col: str = "gross_amount") -> list[Column]:
    """Return sort keys for rides: revenue descending with nulls first, then ride ID."""
    return [F.desc_nulls_first(amount_col), F.asc("ride_id")]


def ride_record() -> Column:
    """Build the struct that represents a ride in a report."""
    return F.struct(
        "ride_id",
        F.col("gross_amount").alias("revenue"),
        ride_km().alias("ride_distance"),
        "time_ride_start",
        "time_ride_end",
        point("start_lat", "start_lng").alias("start_point"),
        point("end_lat", "end_lng").alias("end_point"),
    )


def deployment_record() -> Column:
    """Build the struct that represents a deployment cycle in a report."""
    return F.struct("deployment_task_id", "vehicle_id", "time_deployment")


def list_size(array_col: str) -> Column:
    """Return the size of an array column, or 0 if it is null."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def filter_by_codes(df: DataFrame, codes: str | DataFrame) -> DataFrame:
    """Filter rows to a single QR code or to the codes in a DataFrame's ``qr_code`` column."""
    if isinstance(codes, str):
        return df.filter(F.col("qr_code") == codes)
    requested_codes = codes.select("qr_code").distinct()
    return df.join(requested_codes, "qr_code", "left_semi").select(*df.columns)


def build_reportable_cycles(
    deployments: DataFrame, pickups: DataFrame, n: int = MAX_REPORT_ITEMS
) -> DataFrame:
    """Build the subset of the cycle table needed for reports.

    A code's ``n`` latest cycle rows are among the ``n`` latest of its vehicles. Filtering to those
    before joining the codes avoids a row explosion: in the full table, a default vehicle ID with
    many deployments and many codes produces their Cartesian product.
    """
    code_mapping = materialize_if_needed(vehicle_codes(pickups).dropna())
    slices = compute_pickup_slices(pickups)
    latest = _latest_cycles_per_key(
        get_latest_deployments(deployments, pickups, n, slices), "vehicle_id", n
    )
    # A vehicle with few pickups has few codes, so only measure code skew if pickups are skewed.
    skew_reference = slices if slices.cuts is None else code_mapping
    joined = skew_join(
        code_mapping, latest, "vehicle_id", split_by=["qr_code"], like=skew_reference
    )
    return joined.select(*CYCLE_SCHEMA.fieldNames())


def get_latest_cycles(cycles: DataFrame, n: int = MAX_REPORT_ITEMS) -> DataFrame:
    """Return the ``n`` latest cycle rows per QR code across vehicles, ranked by ``recency``."""
    return _latest_cycles_per_key(cycles.filter(F.isnotnull("qr_code")), "qr_code", n)


def get_current_cycles(cycles: DataFrame) -> DataFrame:
    """Return the latest cycle row for each QR code."""
    return get_latest_cycles(cycles, 1).drop("recency")


def get_current_rides(current_cycles: DataFrame, rides: DataFrame) -> DataFrame:
    """Return one row per ride in a current cycle, including that cycle's bounds.

    A code's current cycle is always its vehicle's latest. After deduplicating the cycle bounds,
    each ride therefore matches at most one cycle, however many codes its vehicle has had.
    """
    rides = rides.dropna(subset=["vehicle_id", "time_ride_start"])
    bounds = current_cycles.select(*CYCLE_BOUNDS).distinct()
    candidate_rides = (
        rides if fits_broadcast(bounds) else _prune_old_rides(rides, current_cycles)
    )
    joined = skew_join(
        candidate_rides, bounds, "vehicle_id", split_by=["ride_id"], like=rides
    )
    return joined.filter(in_cycle())


def get_top_rides(
    current_cycles: DataFrame, rides: DataFrame, n: int = MAX_REPORT_ITEMS
) -> DataFrame:
    """Return the top ``n`` rides per current deployment, ranked by ``revenue_rank``."""
    current_rides = get_current_rides(current_cycles, rides)
    top_rides = top_per_group(
        current_rides, ["deployment_task_id"], ride_revenue_order(), n, "revenue_rank"
    )
    return top_rides.select("deployment_task_id", "revenue_rank", *rides.columns)


def build_vehicle_reports(
    cycles: DataFrame, rides: DataFrame, n: int = MAX_REPORT_ITEMS
) -> DataFrame:
    """Build the report table for every QR code that has a cycle.

    ``rides`` lists the latest cycle's top ``n`` rides chronologically, or is null if it has none.
    With fewer than ``n`` rides, ``deployments`` backfills the report with up to ``n - 1`` earlier
    cycles, newest first.
    """
    histories, (min_deployment_micros, code_count) = materialize_with_metrics(
        get_latest_cycles(cycles, n)
        .groupBy("qr_code")
        .agg(
            F.min_by(F.struct(*CYCLE_BOUNDS), "recency").alias("current"),
            _collect_sorted(deployment_record(), "recency").alias("history"),
        )
        .select("qr_code", "current.*", "history"),
        F.min(F.unix_micros("time_deployment")),
        F.count("*"),
    )
    is_recent = F.col("time_ride_start") >= F.timestamp_micros(
        F.lit(min_deployment_micros).cast("long")
    )
    ride_lists = (
        get_top_rides(histories, rides.filter(is_recent), n)
        .groupBy("deployment_task_id")
        .agg(
            _collect_sorted(ride_record(), "time_ride_start", "revenue_rank").alias(
                "rides"
            )
        )
    )
    has_deployment_time = F.isnotnull("time_deployment")
    remaining_slots = n - list_size("rides")
    deployment_slices = Slices.measure(
        histories, ["deployment_task_id"], ["qr_code"], lambda: code_count
    )
    return deployment_slices.join(histories, ride_lists, "left").select(
        "qr_code",
        F.when(has_deployment_time, OK).otherwise(UNDATED).alias("status"),
        "rides",
        F.when(
            has_deployment_time & (remaining_slots > 0),
            F.slice("history", 2, remaining_slots),
        ).alias("deployments"),
    )


def build_reports_for_codes(
    codes: str | DataFrame, rides: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Build reports for the given QR codes, using only rows for their associated vehicles."""
    code_mapping = filter_by_codes(
        pickups.select("vehicle_id", "qr_code").dropna(), codes
    )
    vehicle_filter = KeyFilter(code_mapping, "vehicle_id")
    tasks = (
        materialize_if_needed(vehicle_filter.narrow(df))
        for df in (deployments, pickups)
    )
    return build_vehicle_reports(
        filter_by_codes(build_reportable_cycles(*tasks), codes),
        vehicle_filter.prune(rides),
    )


def look_up(reports: DataFrame, codes: str | DataFrame) -> DataFrame:
    """Return one report row per distinct requested code, with status ``NOT_FOUND`` if missing."""
    if isinstance(codes, str):
        requested_codes = reports.sparkSession.range(1).select(
            F.lit(codes).alias("qr_code")
        )
        reports = filter_by_codes(reports, codes)
    else:
        requested_codes = codes.select("qr_code").distinct()
    return requested_codes.join(reports, "qr_code", "left").fillna(NOT_FOUND, "status")


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Explode reports into one row per item, rides then deployments, with a 1-based ``item_no``.

    A report without items produces a single row with ``item_no`` 0.
    """
    ride_count = list_size("rides")
    item_count = ride_count + list_size("deployments")
    numbered = reports.withColumn(
        "item_no", F.explode(F.sequence(F.least(item_count, F.lit(1)), item_count))
    )
    index = F.col("item_no") - 1
    report_items = numbered.withColumns(
        {
            "ride": F.get("rides", index),
            "deployment": F.get("deployments", index - ride_count),
        }
    )
    item_type = F.when(F.isnotnull("ride"), "ride").when(
        F.isnotnull("deployment"), "deployment"
    )
    return report_items.select(
        "qr_code",
        "item_no",
        "status",
        item_type.alias("item_type"),
        "ride.revenue",
        "ride.ride_distance",
        "ride.time_ride_start",
        "ride.time_ride_end",
        F.col("ride.start_point.latitude").alias("start_lat"),
        F.col("ride.start_point.longitude").alias("start_lng"),
        F.col("ride.end_point.latitude").alias("end_lat"),
        F.col("ride.end_point.longitude").alias("end_lng"),
        "deployment.*",
    )


def _prune_old_rides(rides: DataFrame, current_cycles: DataFrame) -> DataFrame:
    """Drop rides that start before the earliest current cycle in their vehicle's hash bucket."""
    hash_bucket = F.pmod(F.xxhash64("vehicle_id"), F.lit(_VEHICLE_HASH_BUCKETS)).alias(
        "_slot"
    )
    cutoffs = current_cycles.groupBy(hash_bucket).agg(
        F.min("time_deployment").alias("_earliest")
    )
    joined = rides.select("*", hash_bucket).join(F.broadcast(cutoffs), "_slot")
    return joined.filter(F.col("time_ride_start") >= F.col("_earliest")).select(
        *rides.columns
    )


def _latest_cycles_per_key(cycles: DataFrame, key: str, n: int) -> DataFrame:
    return top_per_group(
        cycles, [key], [*deployment_recency_order(), "pickup_task_id"], n, "recency"
    )


def _collect_sorted(item: Column, *sort_cols: str) -> Column:
    """Collect items into a sorted array. Only use on groups already limited to the report size."""
    return F.sort_array(F.collect_list(F.struct(*sort_cols, item.alias("item"))))[
        "item"
    ]
