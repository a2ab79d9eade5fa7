"""QR code assignments per vehicle, and audits for codes with misleading or missing reports."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.components import connected_components
from kerbline.operators.ranking import first_per_group
from kerbline.operators.running import (
    Frame,
    running_count,
    nearest,
    with_running_aggregates,
    sum_of,
)
from kerbline.operators.slices import Slices, skew_join
from kerbline.plans.cycles import cycle_starts, deployment_recency_order, vehicle_codes
from kerbline.runtime.scratch import materialize


def latest_code() -> Column:
    """Return an aggregate expression for the latest non-null QR code.

    Pickups with a null creation time are ignored, and ties go to the highest ``task_id``.
    """
    is_valid_scan = F.isnotnull("time_task_created") & F.isnotnull("qr_code")
    scan = F.struct("time_task_created", "task_id", "qr_code")
    return F.max(F.when(is_valid_scan, scan))["qr_code"]


def get_current_codes(pickups: DataFrame) -> DataFrame:
    """Return the ``current_qr_code``, which may be null, for each vehicle with a pickup."""
    return pickups.groupBy("vehicle_id").agg(latest_code().alias("current_qr_code"))


def summarize_vehicle_codes(pickups: DataFrame) -> DataFrame:
    """Return the pickup count and the first and last scan times per vehicle and QR code."""
    return pickups.groupBy("vehicle_id", "qr_code").agg(
        F.count("*").alias("pickups"),
        F.min("time_task_created").alias("first_seen"),
        F.max("time_task_created").alias("last_seen"),
    )


def build_code_history(pickups: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's QR code.

    Each row covers one run of consecutive pickups with the same code.
    """
    scans = pickups.select(
        "vehicle_id",
        "qr_code",
        F.col("time_task_created").alias("valid_from"),
        "task_id",
    ).dropna()
    slices = Slices.measure(scans, ["vehicle_id"], ["valid_from", "task_id"])
    code_changes = with_running_aggregates(
        scans,
        slices,
        previous_code=nearest("qr_code", Frame.BEFORE),
        readings_before=running_count(Frame.BEFORE),
        readings=running_count(Frame.WHOLE),
    ).filter(~F.col("qr_code").eqNullSafe(F.col("previous_code")))
    versions = with_running_aggregates(
        slices.settle(code_changes),
        slices,
        version_no=running_count(Frame.UP_TO),
        valid_to=nearest("valid_from", Frame.AFTER),
        before_next=nearest("readings_before", Frame.AFTER),
    )
    run_length = F.coalesce("before_next", "readings") - F.col("readings_before")
    return versions.select(
        "vehicle_id",
        "version_no",
        "qr_code",
        "valid_from",
        "valid_to",
        run_length.alias("pickups"),
    )


def find_stale_codes(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Find QR codes whose report shows a vehicle that has since been assigned another code."""
    latest_deployments = first_per_group(
        cycle_starts(deployments), ["vehicle_id"], deployment_recency_order()
    )
    code_deployments = (
        vehicle_codes(pickups).dropna().join(latest_deployments, "vehicle_id")
    )
    # Negate the timestamp so that min_by picks the latest deployment. Null timestamps sort first.
    recency_key = F.struct(-F.unix_micros("time_deployment"), "deployment_task_id")
    return (
        code_deployments.join(get_current_codes(pickups), "vehicle_id")
        .groupBy("qr_code")
        .agg(
            F.min_by(F.struct("vehicle_id", "current_qr_code"), recency_key).alias(
                "reported"
            ),
            F.count("*").alias("vehicles"),
        )
        .select("qr_code", "reported.*", "vehicles")
        .filter(F.col("qr_code") != F.col("current_qr_code"))
    )


def group_vehicles_by_shared_codes(pickups: DataFrame) -> DataFrame:
    """Group vehicles into connected components linked by shared QR codes.

    Vehicles that share a code are linked to the smallest vehicle ID among them rather than
    pairwise, so each code adds at most one edge per vehicle.
    """
    pairs = materialize(vehicle_codes(pickups).filter(F.isnotnull("vehicle_id")))
    pairs_with_code = pairs.filter(F.isnotnull("qr_code"))
    code_owners = pairs_with_code.groupBy("qr_code").agg(
        F.min("vehicle_id").alias("owner")
    )
    edges = skew_join(pairs_with_code, code_owners, "qr_code", split_by=["vehicle_id"])
    components = connected_components(edges, "vehicle_id", "owner").withColumnRenamed(
        "node", "vehicle_id"
    )

    owned_code_counts = code_owners.groupBy(F.col("owner").alias("vehicle_id")).count()
    vehicle_groups = materialize(
        pairs.select("vehicle_id")
        .distinct()
        .join(components, "vehicle_id", "left")
        .join(owned_code_counts, "vehicle_id", "left")
        .select(
            "vehicle_id", F.coalesce("root", "vehicle_id").alias("group_id"), "count"
        )
    )
    return with_running_aggregates(
        vehicle_groups,
        Slices.measure(vehicle_groups, ["group_id"], ["vehicle_id"]),
        group_vehicles=running_count(Frame.WHOLE),
        group_codes=sum_of("count", Frame.WHOLE),
    ).drop("count")


def count_requests_per_code(requests: DataFrame) -> DataFrame:
    """Return the deduplicated request count and the first and last request times per QR code."""
    return (
        requests.select("request_id", "qr_code", "time_requested")
        .distinct()
        .groupBy("qr_code")
        .agg(
            F.count("*").alias("requests"),
            F.min("time_requested").alias("first_requested"),
            F.max("time_requested").alias("last_requested"),
        )
    )


def find_unknown_codes(
    requests: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Find requested QR codes with no cycle, i.e. never scanned on a vehicle with a deployment."""
    deployed_vehicles = (
        deployments.select("vehicle_id").distinct().withColumn("deployed", F.lit(True))
    )
    scanned_codes = (
        vehicle_codes(pickups)
        .join(deployed_vehicles, "vehicle_id", "left")
        .groupBy("qr_code")
        .agg(F.bool_or(F.isnotnull("deployed")).alias("has_cycle"))
    )
    return (
        count_requests_per_code(requests)
        .join(scanned_codes, "qr_code", "left")
        .filter(~F.col("has_cycle").eqNullSafe(True))
        .withColumn("seen_in_pickups", F.isnotnull("has_cycle"))
        .drop("has_cycle")
    )


def find_popular_codes(
    requests: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find QR codes that account for at least ``min_share`` of all requests.

    Counts are exact. Deduplicating the request log already requires a shuffle, so an approximate
    frequency sketch would save very little.
    """
    request_counts = materialize(
        count_requests_per_code(requests).select("qr_code", "requests")
    )
    total_requests = request_counts.agg(F.sum("requests")).scalar()
    return request_counts.withColumn("total_requests", total_requests).filter(
        F.col("requests") * min_share.denominator
        >= F.col("total_requests") * min_share.numerator
    )
