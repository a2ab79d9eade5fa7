"""Streaming ingestion into the base tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.csv_dialect import STRICT, CsvDialect
from kerbline.jobs.feed_files import FeedFiles, is_new_file, summarize_file_validation
from kerbline.jobs.imports import append_new_rows
from kerbline.jobs.warehouse import Warehouse
from kerbline.operators.joins import union_all
from kerbline.operators.slices import skew_join
from kerbline.plans.merging import to_stored_schema, get_rows_to_insert
from kerbline.plans.parsing import select_valid_rows
from kerbline.runtime.scratch import materialize
from kerbline.runtime.session import parallel_map
from kerbline.schemas import FEEDS, ORIGIN_SCHEMA, TEXT, TIME, Feed, make_struct
from kerbline.sources.bucket import Bucket
from kerbline.sources.tables import InsertOnlyTable
from kerbline.streaming.live import LiveTable, for_each_batch


def merge_stream(
    staged: DataFrame,
    warehouse: Warehouse,
    feed: Feed,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Append a stream of parsed rows to the feed's table, deduplicating by key with no time limit.

    Keys are checked against the target table, so there is no streaming state to grow or expire.
    """
    table = warehouse.base(feed)

    def merge_batch(batch: DataFrame, _: int) -> None:
        append_new_rows(table, batch, feed)

    return LiveTable(for_each_batch(staged, merge_batch, folder, interval), table.read)


def import_arriving_files(
    warehouse: Warehouse,
    bucket_folder: str,
    folder: str,
    interval: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
    dialect: CsvDialect = STRICT,
) -> LiveTable:
    """Import the feeds' CSV files as they land in the bucket.

    A file with an invalid record loads no rows and is logged as quarantined (see ``FeedFiles``),
    without blocking later files. Files in the same batch take precedence in name order, and each
    must be complete when it appears. The result lists the inserted rows with their source lineage.
    """
    spark = warehouse.spark
    bucket = Bucket(spark, bucket_folder)

    def import_batch(batch: DataFrame, _: int) -> None:
        def import_feed_files(feed: Feed) -> None:
            files = FeedFiles(bucket, feed, warehouse.path(feed.name), dialect)
            if not batch.filter(F.col("file_name").startswith(feed.prefix)).isEmpty():
                _load_new_files(files, batch, open_row_log(spark, folder, feed))

        parallel_map(spark, import_feed_files, feeds)

    def read_row_logs() -> DataFrame:
        return union_all(open_row_log(spark, folder, feed).read() for feed in feeds)

    file_stream = bucket.watch(*(feed.prefix for feed in feeds))
    return LiveTable(
        for_each_batch(file_stream, import_batch, folder, interval), read_row_logs
    )


def open_row_log(spark: SparkSession, folder: str, feed: Feed) -> InsertOnlyTable:
    """Return the feed's log of rows inserted by the stream, with their source lineage."""
    schema = make_struct(
        make_struct(feed=TEXT, key_value=TEXT),
        ORIGIN_SCHEMA,
        vehicle_id=TEXT,
        event_time=TIME,
    )
    return InsertOnlyTable(spark, f"{folder}/rows/{feed.name}", schema, ["key_value"])


def _load_new_files(
    files: FeedFiles, batch: DataFrame, row_log: InsertOnlyTable
) -> None:
    feed, table = files.feed, files.table
    new_files = files.look_up(batch)[0].filter(is_new_file())
    parsed, _ = files.parse(new_files)
    validation_summary = materialize(summarize_file_validation(new_files, parsed))
    valid_files = validation_summary.filter(F.isnull("problem")).select("file_name")
    valid_rows = select_valid_rows(parsed, feed)
    accepted = skew_join(valid_rows, valid_files, "file_name", split_by=["record_no"])
    new_rows = materialize(get_rows_to_insert(accepted, table.read(), feed))
    log_columns = {
        "feed": F.lit(feed.name),
        "key_value": F.col(feed.key),
        "event_time": F.col(feed.event_time),
    }
    # Write order matters: replaying the batch after any of these writes completes the rest.
    row_log.insert(new_rows.withColumns(log_columns))
    table.append(to_stored_schema(new_rows, feed))
    files.add_to_log(validation_summary)
