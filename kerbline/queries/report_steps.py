"""Individual steps of report generation, exposed for debugging."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import point
from kerbline.plans import documents, report
from kerbline.plans.cycles import cycle_starts, deployment_cycles
from kerbline.plans.holding import RIDE_BOUNDS, in_closed_cycle, in_open_cycle
from kerbline.runtime.scratch import materialize_if_needed
from kerbline.sources.data_folder import DataFolder


def cycles_for_qr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycles for QR codes that appear in report requests."""
    data = DataFolder(spark, data_dir)
    cycles = deployment_cycles(data.deployments, data.pickups)
    return report.filter_by_codes(cycles, data.report_requests)


def current_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each QR code's latest cycle, which supplies the rides for its report."""
    return report.get_current_cycles(_build_cycles(DataFolder(spark, data_dir)))


def rides_in_closed_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that start and end within a closed current cycle, by deployment."""
    return _filter_current_rides(DataFolder(spark, data_dir), in_closed_cycle())


def rides_in_open_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that start at or after the start of an open current cycle, by deployment."""
    return _filter_current_rides(DataFolder(spark, data_dir), in_open_cycle())


def top_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rides by revenue for each current cycle, null amounts first."""
    data = DataFolder(spark, data_dir)
    ranked_rides = report.get_top_rides(
        report.get_current_cycles(_build_cycles(data)), data.rides
    )
    return ranked_rides.select(
        "deployment_task_id", "revenue_rank", "ride_id", "gross_amount"
    )


def top_rides_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's rides, numbered in chronological order."""
    report_rides = _listed(DataFolder(spark, data_dir), "rides")
    return report_rides.select(
        "qr_code", "item_no", "ride_id", "time_ride_start", "revenue"
    )


def backfill_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earlier cycles that backfill reports with fewer than five rides, newest first."""
    return _listed(DataFolder(spark, data_dir), "deployments")


def report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each report's rides, backfilled cycles and cycles available for backfill."""
    data = DataFolder(spark, data_dir)
    latest = materialize_if_needed(report.get_latest_cycles(_build_cycles(data)))
    remaining_counts = latest.groupBy("qr_code").agg(
        (F.max("recency") - 1).alias("remaining_cycles")
    )
    return (
        report.build_vehicle_reports(latest, data.rides)
        .join(remaining_counts, "qr_code")
        .select(
            "qr_code",
            "status",
            report.list_size("rides").alias("ride_items"),
            report.list_size("deployments").alias("deployment_items"),
            "remaining_cycles",
        )
    )


def ride_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each ride's start and end points as JSON objects, even with null coordinates."""
    points = (
        documents.to_json(point(f"{prefix}_lat", f"{prefix}_lng")).alias(
            f"{prefix}_point"
        )
        for prefix in ("start", "end")
    )
    return DataFolder(spark, data_dir).rides.select("ride_id", *points)


def ride_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each ride as the JSON object used in reports."""
    record = documents.to_json(documents.client_ride(report.ride_record()))
    return DataFolder(spark, data_dir).rides.select("ride_id", record.alias("record"))


def deployment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each deployment as the JSON object used in reports."""
    record = documents.to_json(documents.client_deployment(report.deployment_record()))
    starts = cycle_starts(DataFolder(spark, data_dir).deployments)
    return starts.select("deployment_task_id", record.alias("record"))


def format_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ride's revenue, distance and timestamps as client-facing strings."""
    fields = documents.client_ride(report.ride_record()).dropFields(
        "start_point", "end_point"
    )
    rides = DataFolder(spark, data_dir).rides
    return rides.select("ride_id", fields.alias("fields")).select("ride_id", "fields.*")


def report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each QR code's status and JSON document, which is null unless the status is "ok"."""
    document = documents.report_document().alias("document")
    return _build_reports(DataFolder(spark, data_dir)).select(
        "qr_code", "status", document
    )


def _build_cycles(data: DataFolder) -> DataFrame:
    return report.build_reportable_cycles(data.deployments, data.pickups)


def _build_reports(data: DataFolder) -> DataFrame:
    return report.build_vehicle_reports(_build_cycles(data), data.rides)


def _filter_current_rides(data: DataFolder, condition: Column) -> DataFrame:
    current_rides = report.get_current_rides(
        report.get_current_cycles(_build_cycles(data)), data.rides
    )
    return current_rides.filter(condition).select("deployment_task_id", *RIDE_BOUNDS)


def _listed(data: DataFolder, array_col: str) -> DataFrame:
    exploded = _build_reports(data).select(
        "qr_code", F.posexplode(array_col).alias("index", "item")
    )
    return exploded.select("qr_code", (F.col("index") + 1).alias("item_no"), "item.*")
