"""Streaming queries that run on a data folder's tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.jobs.warehouse import Warehouse
from kerbline.plans.report import build_reportable_cycles
from kerbline.queries.trial import (
    create_sandbox_warehouse,
    unpack_to_bucket,
    warehouse_with_reports,
)
from kerbline.runtime.scratch import scratch_path
from kerbline.schemas import DEPLOYMENTS, FEEDS, PICKUPS, REPORT_REQUEST_SCHEMA, RIDES
from kerbline.sources.data_folder import DataFolder, stream_table
from kerbline.streaming.alerts import keep_unridden_alerts
from kerbline.streaming.cycles import maintain_cycles
from kerbline.streaming.dashboards import keep_hourly_revenue, keep_vehicle_state
from kerbline.streaming.imports import import_arriving_files, merge_stream
from kerbline.streaming.reports import serve_request_stream, maintain_top_rides
from kerbline.streaming.sessions import keep_ride_sessions


def stream_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files on arrival and return the inserted rows.

    Invalid files are rejected without blocking the stream.
    """
    data = DataFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(data, FEEDS)
    bucket = unpack_to_bucket(data.bucket_records)
    return import_arriving_files(
        warehouse, bucket, scratch_path(spark, "stream")
    ).finished()


def stream_merge_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged rides into the ride table and return each inserted ride exactly once."""
    data = DataFolder(spark, data_dir)
    # The staged table's files are unordered, so read all available files in one micro-batch.
    staged = stream_table(
        spark, data.path("staged_rides"), RIDES.staged_schema, batch_bytes=None
    )
    warehouse = create_sandbox_warehouse(data, [RIDES])
    merge_job = merge_stream(staged, warehouse, RIDES, scratch_path(spark, "stream"))
    return merge_job.finished().join(data.rides, "ride_id", "left_anti")


def stream_deployment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cycle table incrementally from the deployment and pickup streams."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    streams = data.stream(DEPLOYMENTS), data.stream(PICKUPS)
    return (
        maintain_cycles(*streams, warehouse, scratch_path(spark, "stream"))
        .finished()
        .drop("id")
    )


def stream_top_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five rides per QR code incrementally from the ride stream."""
    data = DataFolder(spark, data_dir)
    cycles = build_reportable_cycles(data.deployments, data.pickups, n=1)
    return maintain_top_rides(
        data.stream(RIDES), cycles, scratch_path(spark, "stream")
    ).finished()


def stream_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per streamed request, looked up in the stored reports."""
    data = DataFolder(spark, data_dir)
    requests = stream_table(spark, data.path("report_requests"), REPORT_REQUEST_SCHEMA)
    reports = warehouse_with_reports(data).reports
    responses = serve_request_stream(
        requests, reports, scratch_path(spark, "stream")
    ).finished()
    return responses.drop("time_requested", "document")


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ride stream into hourly ride counts, revenue and distance."""
    rides = DataFolder(spark, data_dir).stream(RIDES)
    return keep_hourly_revenue(rides, scratch_path(spark, "stream")).finished()


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one status row per vehicle, updated from the ride, deployment and pickup streams."""
    streams = map(DataFolder(spark, data_dir).stream, FEEDS)
    return keep_vehicle_state(*streams, scratch_path(spark, "stream")).finished()


def stream_ride_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the ride stream by vehicle, with a maximum gap of one hour between rides."""
    rides = DataFolder(spark, data_dir).stream(RIDES)
    return keep_ride_sessions(rides, scratch_path(spark, "stream")).finished()


def stream_unridden_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts for deployments with no ride within a day."""
    data = DataFolder(spark, data_dir)
    streams = data.stream(DEPLOYMENTS), data.stream(RIDES)
    return keep_unridden_alerts(*streams, scratch_path(spark, "stream")).finished()
