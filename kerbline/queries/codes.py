"""Queries on QR codes, their vehicle assignments and report requests."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import codes, suggestions
from kerbline.sources.data_folder import DataFolder


def vehicle_qr_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the QR codes that have been assigned to each vehicle."""
    return codes.summarize_vehicle_codes(DataFolder(spark, data_dir).pickups)


def qr_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's QR code history with validity intervals."""
    return codes.build_code_history(DataFolder(spark, data_dir).pickups)


def stale_qr_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes whose report shows a vehicle that now has a different code."""
    data = DataFolder(spark, data_dir)
    return codes.find_stale_codes(data.deployments, data.pickups)


def vehicle_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles whose reports are linked by shared QR codes."""
    return codes.group_vehicles_by_shared_codes(DataFolder(spark, data_dir).pickups)


def unknown_qr_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested codes that have no cycle, with their request counts."""
    data = DataFolder(spark, data_dir)
    return codes.find_unknown_codes(
        data.report_requests, data.deployments, data.pickups
    )


def suggest_qr_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested code without a cycle, suggest the closest codes that have one."""
    data = DataFolder(spark, data_dir)
    return suggestions.suggest_codes(
        data.report_requests, data.deployments, data.pickups
    )


def approx_popular_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with at least 0.1% of all requests, whose reports are worth caching."""
    return codes.find_popular_codes(DataFolder(spark, data_dir).report_requests)
