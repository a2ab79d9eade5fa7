"""Individual import steps, exposed for tracing where a row was dropped or modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import ride_km
from kerbline.jobs.fleet import load_staged
from kerbline.operators.joins import union_all, filter_new_rows
from kerbline.plans.merging import LOAD_ORDER, to_stored_schema, deduplicate_incoming
from kerbline.plans.parsing import select_valid_rows, parse_records
from kerbline.queries.trial import create_sandbox_warehouse, unpack_to_bucket
from kerbline.schemas import DEPLOYMENTS, FEEDS, PICKUPS, RIDES, Feed
from kerbline.sources.bucket import Bucket
from kerbline.sources.data_folder import DataFolder


def scan_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read numbered records from every file with the prefix "rides", regardless of suffix."""
    return _read_feed_records(DataFolder(spark, data_dir), RIDES)


def read_rides_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from all ride files as typed rows with source positions."""
    return _read_typed_rows(DataFolder(spark, data_dir), RIDES)


def read_deployments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from all deployment files as typed rows with source positions."""
    return _read_typed_rows(DataFolder(spark, data_dir), DEPLOYMENTS)


def read_pickups_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from all pickup files as typed rows with source positions."""
    return _read_typed_rows(DataFolder(spark, data_dir), PICKUPS)


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source position of the first staged row per key in each feed."""
    data = DataFolder(spark, data_dir)
    return union_all(
        _select_row_origins(deduplicate_incoming(data.staged(feed), feed), feed)
        for feed in FEEDS
    )


def unseen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source positions of staged rows whose key is not in the feed's base table."""
    data = DataFolder(spark, data_dir)
    return union_all(
        _select_row_origins(
            filter_new_rows(data.staged(feed), data.stored(feed), [feed.key]), feed
        )
        for feed in FEEDS
    ).distinct()


def ride_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance of each ride."""
    return DataFolder(spark, data_dir).rides.select(
        "ride_id", ride_km().alias("distance")
    )


def project_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project staged rides to the ride table schema, including distance."""
    return to_stored_schema(DataFolder(spark, data_dir).staged(RIDES), RIDES)


def append_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged rides with new keys and return the resulting ride table."""
    data = DataFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(data, [RIDES])
    load_staged(warehouse, {RIDES: data.staged(RIDES)})
    return warehouse.read_rides()


def _read_feed_records(data: DataFolder, feed: Feed) -> DataFrame:
    bucket = Bucket(data.spark, unpack_to_bucket(data.bucket_records))
    return bucket.read(bucket.with_prefix(feed.prefix))


def _read_typed_rows(data: DataFolder, feed: Feed) -> DataFrame:
    return select_valid_rows(parse_records(_read_feed_records(data, feed), feed), feed)


def _select_row_origins(rows: DataFrame, feed: Feed) -> DataFrame:
    key = F.col(feed.key).alias("key_value")
    return rows.select(F.lit(feed.name).alias("feed"), key, *LOAD_ORDER)
