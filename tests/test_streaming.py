"""Test that streams match batch SQL despite out-of-order input and a crash after each batch's writes."""

import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kerbline.jobs.feed_files import FeedFiles
from kerbline.jobs.warehouse import Warehouse
from kerbline.plans.cycles import deployment_cycles
from kerbline.queries.trial import create_sandbox_warehouse, warehouse_with_reports
from kerbline.schemas import DEPLOYMENTS, FEEDS, RIDES
from kerbline.sources.bucket import Bucket
from kerbline.sources.data_folder import DataFolder, stream_table
from kerbline.streaming import (
    alerts,
    cycles,
    dashboards,
    imports,
    live,
    reports,
    sessions,
)
from tests.support.compare import assert_matches
from tests.support.tables import (
    INPUT_SCHEMAS,
    at_hour,
    deployment,
    ride,
    collect_rows,
    write_files,
    write_parquet,
)

NUM_BATCHES = 3


class StreamSource:
    """File-based streaming source for tests, with one input directory per table."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root

    def stream(self, table):
        return stream_table(self.spark, str(self._folder(table)), INPUT_SCHEMAS[table])

    def deliver(self, table, rows):
        folder = self._folder(table)
        write_parquet(
            folder / f"{len(list(folder.iterdir()))}.parquet",
            rows,
            INPUT_SCHEMAS[table],
        )

    def _folder(self, table):
        folder = self.root / table
        folder.mkdir(parents=True, exist_ok=True)
        return folder


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def data(spark, awkward_data):
    return DataFolder(spark, awkward_data)


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Return a runner that crashes each batch between write and commit, then replays it."""
    original_start = live._start

    def start_failing_query(stream, process_batch, *args):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("planned crash")

        return original_start(stream, process_and_crash, *args)

    def run(deliver_batch, start_job):
        for batch_index in range(NUM_BATCHES):
            deliver_batch(batch_index)
            with monkeypatch.context() as patch:
                patch.setattr(live, "_start", start_failing_query)
                with pytest.raises(StreamingQueryException, match="planned crash"):
                    start_job().finished()
            result = start_job().finished()
        return result

    return run


@pytest.fixture
def replay(inbox, data, run_with_crashes):
    """Return a runner that streams the named tables into a job, shuffled or sorted by a key."""

    def run(tables, start_job, sort_key=None):
        def deliver_batch(batch_index):
            for table in tables:
                all_rows = pq.read_table(data.path(table)).to_pylist()
                random.Random(0).shuffle(all_rows)
                rows = get_batch(
                    sorted(all_rows, key=sort_key) if sort_key else all_rows,
                    batch_index,
                )
                inbox.deliver(table, [tuple(row.values()) for row in rows])

        return run_with_crashes(
            deliver_batch, lambda: start_job(*map(inbox.stream, tables))
        )

    return run


def get_batch(items, index):
    return items[
        len(items) * index // NUM_BATCHES : len(items) * (index + 1) // NUM_BATCHES
    ]


@pytest.mark.parametrize(
    ("sql_name", "job", "tables"),
    [
        ("stream_hourly_revenue", dashboards.keep_hourly_revenue, ["rides"]),
        (
            "stream_vehicle_state",
            dashboards.keep_vehicle_state,
            [feed.name for feed in FEEDS],
        ),
        ("stream_ride_sessions", sessions.keep_ride_sessions, ["rides"]),
        (
            "stream_unridden_deployments",
            alerts.keep_unridden_alerts,
            ["deployments", "rides"],
        ),
    ],
)
def test_stream_only_jobs_match_batch_sql(replay, data, folder, sql_name, job, tables):
    assert_matches(
        replay(tables, lambda *streams: job(*streams, folder)), sql_name, data
    )


def test_top_rides(replay, data, folder):
    cycles_df = deployment_cycles(data.deployments, data.pickups)
    result = replay(
        ["rides"], lambda rides: reports.maintain_top_rides(rides, cycles_df, folder)
    )
    assert_matches(result, "stream_top_rides", data)


def test_report_requests(replay, data, folder):
    reports_table = warehouse_with_reports(data).reports
    result = replay(
        ["report_requests"],
        lambda requests: reports.serve_request_stream(requests, reports_table, folder),
    )
    assert_matches(
        result.drop("time_requested", "document"), "stream_report_requests", data
    )
    assert result.filter((F.col("status") == "ok") != F.isnotnull("document")).isEmpty()


def test_merging_rides(replay, data, folder):
    warehouse = create_sandbox_warehouse(data, [RIDES])
    result = replay(
        ["staged_rides"],
        lambda staged_df: imports.merge_stream(staged_df, warehouse, RIDES, folder),
        sort_key=lambda row: (row["file_name"], row["record_no"]),
    )
    assert_matches(result, "append_new_rows", data)


def test_importing_files(spark, run_with_crashes, data, folder, tmp_path):
    warehouse = create_sandbox_warehouse(data, FEEDS)
    bucket = str(tmp_path / "bucket")
    records = data.bucket_records
    file_names = [
        name for (name,) in collect_rows(records.select("file_name").distinct())
    ]

    def deliver_batch(batch_index):
        Bucket(spark, bucket).write(
            records.filter(F.col("file_name").isin(get_batch(file_names, batch_index)))
        )

    result = run_with_crashes(
        deliver_batch, lambda: imports.import_arriving_files(warehouse, bucket, folder)
    )
    assert_matches(result, "stream_import_files", data)
    inserted_count = result.filter("feed = 'rides'").count()
    assert warehouse.read_rides().count() == data.rides.count() + inserted_count
    feed_files = FeedFiles(Bucket(spark, bucket), RIDES, warehouse.path("rides"))
    rejected_df = feed_files.log.read().filter(F.isnotnull("problem"))
    assert collect_rows(rejected_df, "file_name", "first_bad_record_no", "problem") == [
        ("rides/6.csv", 3, "field_count"),
        ("rides/9.csv", 2, "field_count"),
    ]


def test_running_import_detects_late_and_corrected_files(spark, folder, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    bucket = tmp_path / "bucket"
    job = imports.import_arriving_files(
        warehouse, str(bucket), folder, "200 milliseconds"
    )

    def count_completed_batches():
        return (job.query.lastProgress or {"batchId": -1})["batchId"] + 1

    def upload_and_get_ids(file_name, content):
        bucket.mkdir(exist_ok=True)
        Path(write_files(tmp_path, {"upload": content}), "upload").replace(
            bucket / file_name
        )
        # The in-flight micro-batch may have already listed the bucket, so wait for the next one.
        target_batch_count = count_completed_batches() + 2
        while count_completed_batches() < target_batch_count and job.query.isActive:
            time.sleep(0.1)
        return collect_rows(warehouse.base(DEPLOYMENTS).read(), "task_id")

    try:
        # The first file is deliberately one field short.
        assert upload_and_get_ids("deployments_9.csv", "h\nd9,v,\n") == []
        assert upload_and_get_ids("deployments_1.csv", "h\nd1,v,,\n") == [("d1",)]
        assert upload_and_get_ids("deployments_9.csv", "h\nd9,v,,\n") == [
            ("d1",),
            ("d9",),
        ]
    finally:
        job.query.stop()


def test_bucket_watch_emits_only_new_and_modified_files(spark, folder, tmp_path):
    def write_and_poll(files):
        detected_files = []
        bucket = Bucket(spark, write_files(tmp_path / "bucket", files))

        def collect_file_names(batch_df, _):
            detected_files.extend(collect_rows(batch_df, "file_name"))

        live.for_each_batch(
            bucket.watch("rides"), collect_file_names, folder, None
        ).awaitTermination()
        return detected_files

    assert write_and_poll({"rides/2": "a", "rides/3": "a", "other": "a"}) == [
        ("rides/2",),
        ("rides/3",),
    ]
    assert write_and_poll({}) == []
    assert write_and_poll({"rides/1": "a", "rides/3": "changed"}) == [
        ("rides/1",),
        ("rides/3",),
    ]


def test_late_ride_merges_two_sessions(inbox, folder):
    def ingest_and_get_sessions(*hours):
        inbox.deliver("rides", [ride(f"r{hour}", "v", hour, None) for hour in hours])
        return collect_rows(
            sessions.keep_ride_sessions(inbox.stream("rides"), folder).finished()
        )

    assert ingest_and_get_sessions(1, 3, 4) == [
        ("v", at_hour(1), at_hour(1), 1, 1.0),
        ("v", at_hour(3), at_hour(4), 2, 2.0),
    ]
    assert ingest_and_get_sessions(2, 0) == [("v", at_hour(0), at_hour(4), 5, 5.0)]


def test_alert_fires_after_deadline_and_is_retracted_by_late_ride(inbox, folder):
    def ingest_and_get_alerts(vehicle_id, hour):
        inbox.deliver("rides", [ride(f"{vehicle_id}{hour}", vehicle_id, hour, None)])
        streams = inbox.stream("deployments"), inbox.stream("rides")
        return collect_rows(alerts.keep_unridden_alerts(*streams, folder).finished())

    inbox.deliver("deployments", [deployment("d", "v", 0)])
    assert ingest_and_get_alerts("other", 24) == []
    assert ingest_and_get_alerts("other", 25) == [("d", "v", at_hour(0), at_hour(24))]
    assert ingest_and_get_alerts("v", 24) == []


def test_alerts_persist_max_event_time_and_prune_date_partitions(inbox, folder):
    def run_alerts_job():
        streams = inbox.stream("deployments"), inbox.stream("rides")
        active_alerts_df = alerts.keep_unridden_alerts(*streams, folder).finished()
        return collect_rows(active_alerts_df, "deployment_task_id")

    inbox.deliver(
        "rides", [ride("near", "ridden", 30, None), ride("far", "other", 240, None)]
    )
    assert run_alerts_job() == []
    # Corrupt the ride start file that set the max event time, so the batch fails if it is read.
    (latest_file,) = Path(folder).glob("ride_starts/ride_date=2021-04-11/*.parquet")
    latest_file.write_bytes(b"unreadable")
    inbox.deliver(
        "deployments", [deployment("a", "ridden", 20), deployment("b", "unridden", 20)]
    )
    assert run_alerts_job() == [("b",)]
