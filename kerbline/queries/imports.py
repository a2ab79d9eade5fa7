"""Queries that validate and load pending CSV files and staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.free_form import FREE_FORM
from kerbline.jobs import imports
from kerbline.jobs.warehouse import Warehouse
from kerbline.operators.joins import union_all
from kerbline.plans import merging, parsing
from kerbline.queries.trial import create_sandbox_warehouse, unpack_to_bucket
from kerbline.runtime.scratch import scratch_path
from kerbline.runtime.session import run_concurrently, parallel_map
from kerbline.schemas import (
    DEPLOYMENTS,
    FEEDS,
    INT,
    LONG,
    PICKUPS,
    RIDES,
    TEXT,
    Feed,
    make_struct,
)
from kerbline.sources.bucket import Bucket
from kerbline.sources.data_folder import DataFolder
from kerbline.sources.tables import create_local_df

_IMPORT_RUN_SCHEMA = make_struct(
    feed=TEXT,
    run_no=INT,
    files_accepted=LONG,
    data_records=LONG,
    rows_added=LONG,
    table_rows=LONG,
    stopped_at=TEXT,
)


def import_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ride files up to the first invalid one and return the ride table with distances."""
    return _run_import(DataFolder(spark, data_dir), RIDES)


def import_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deployment files up to the first invalid one and return the deployment table."""
    return _run_import(DataFolder(spark, data_dir), DEPLOYMENTS)


def import_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pickup files up to the first invalid one and return the pickup table."""
    return _run_import(DataFolder(spark, data_dir), PICKUPS)


def import_free_form_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both buckets into empty tables with lenient parsing and return the loaded rows."""
    data = DataFolder(spark, data_dir)
    free_form_bucket = scratch_path(spark, "bucket")
    Bucket(spark, free_form_bucket).write_pieces(data.free_form_files)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    for bucket in (unpack_to_bucket(data.bucket_records), free_form_bucket):
        imports.import_feeds(warehouse, bucket, dialect=FREE_FORM)

    def read_loaded_rows(feed: Feed) -> DataFrame:
        df = warehouse.base(feed).read().withColumnRenamed(feed.key, "key_value")
        return df.select(F.lit(feed.name).alias("feed"), "*")

    return union_all(map(read_loaded_rows, FEEDS))


def resume_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each import until it stops, quarantine the invalid files, then rerun it twice."""
    data = DataFolder(spark, data_dir)
    bucket = unpack_to_bucket(data.bucket_records)
    warehouse = create_sandbox_warehouse(data, FEEDS)

    def run(feed: Feed, run_no: int) -> tuple:
        (result,) = imports.import_feeds(warehouse, bucket, [feed])
        metrics = result.files_accepted, result.data_records, result.rows_added
        return (
            feed.name,
            run_no,
            *metrics,
            warehouse.base(feed).read().count(),
            result.stopped_at,
        )

    def run_and_resume(feed: Feed) -> list[tuple]:
        first_run = run(feed, 1)
        imports.set_aside_bad_files(warehouse, bucket, feed)
        return [first_run, run(feed, 2), run(feed, 3)]

    runs_per_feed = parallel_map(spark, run_and_resume, FEEDS)
    return create_local_df(
        spark, [row for runs in runs_per_feed for row in runs], _IMPORT_RUN_SCHEMA
    )


def scan_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ``.csv`` file directly inside the bucket's ``rides`` folder."""
    bucket = Bucket(
        spark, unpack_to_bucket(DataFolder(spark, data_dir).bucket_records, "rides")
    )
    records = bucket.read(bucket.with_suffix("rides", ".csv"))
    return parsing.summarize_ride_files(parsing.parse_records(records, RIDES))


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pending files an import would accept, reject or not reach (dry run)."""
    return parsing.get_file_statuses(
        parsing.validate_records(DataFolder(spark, data_dir).bucket_records)
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pending records and return them with their rejection reasons."""
    data = DataFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(data)
    imports.quarantine_bad_records(
        warehouse, parsing.validate_records(data.bucket_records)
    )
    return warehouse.quarantine.read()


def merge_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged rows into the base tables and return row counts for each file."""
    data = DataFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(data, FEEDS)

    def merge(feed: Feed) -> DataFrame:
        return imports.merge_staged_rows(warehouse, data.staged(feed), feed)

    return union_all(parallel_map(spark, merge, FEEDS))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with changed values that a merge discards as duplicate keys."""
    data = DataFolder(spark, data_dir)
    return union_all(
        merging.find_ignored_corrections(data.staged(feed), data.stored(feed), feed)
        for feed in FEEDS
    )


def vehicle_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable integer surrogate keys to vehicles from the stored, then the staged rows."""
    data = DataFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(data)
    stored_vehicle_ids = [data.stored(feed).select("vehicle_id") for feed in FEEDS]
    imports.register_vehicles(warehouse, stored_vehicle_ids, load_no=1)
    imports.register_vehicles(
        warehouse, [data.staged(feed) for feed in FEEDS], load_no=2
    )
    row_counts = (
        union_all(stored_vehicle_ids)
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("stored_rows"))
    )
    registry = warehouse.vehicle_registry.read()
    return registry.join(row_counts, "vehicle_id", "left").fillna(0, "stored_rows")


def _run_import(data: DataFolder, feed: Feed) -> DataFrame:
    bucket, table = run_concurrently(
        data.spark,
        lambda: unpack_to_bucket(data.bucket_records, feed.prefix),
        lambda: create_sandbox_warehouse(data, [feed]).base(feed),
    )
    imports.import_feed(data.spark, feed, bucket, table.path)
    return table.read()
