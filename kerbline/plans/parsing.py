"""Parse raw CSV records into typed rows and determine each file's validation status.

Input records have ``file_name``, ``record_no`` and ``record_text``, as returned by ``Bucket.read``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kerbline.functions.csv_dialect import STRICT, CsvDialect
from kerbline.operators.joins import union_all
from kerbline.operators.running import (
    Frame,
    running_count,
    with_running_aggregates,
    sum_of,
)
from kerbline.operators.slices import Slices
from kerbline.runtime.scratch import materialize
from kerbline.schemas import FEEDS, NUMBER, TEXT, TIME, Feed


def is_data_record() -> Column:
    """Check whether a record follows its file's header. Header values are never used."""
    return F.col("record_no") > 1


def is_valid_record() -> Column:
    return is_data_record() & F.isnull("problem")


def parse_records(
    records: DataFrame, feed: Feed, dialect: CsvDialect = STRICT
) -> DataFrame:
    """Parse the feed's columns by position and report any validation error in ``problem``.

    The error is the first that applies of "encoding" (not UTF-8), "quoting", "field_count",
    "null_key", "bad_timestamp" and "bad_number", or null if none does. For headers, the dialect
    checks at most the encoding. The feed's columns are meaningful only for valid records.
    """
    converters = {
        TEXT: lambda text: text,
        TIME: dialect.timestamp,
        NUMBER: dialect.number,
    }
    raw_columns = {
        _raw_column_name(name): dialect.text(F.get("_fields", position))
        for position, name in enumerate(feed.columns)
    }
    typed_columns = {
        field.name: converters[field.dataType](F.col(_raw_column_name(field.name)))
        for field in feed.schema
    }
    error_code = (
        F.when(
            dialect.is_misencoded(F.col("record_text"), ~is_data_record()), "encoding"
        )
        .when(~is_data_record(), F.lit(None))
        .when(F.isnull("_fields"), "quoting")
        .when(F.array_size("_fields") != len(feed.columns), "field_count")
        .when(F.isnull(feed.key), "null_key")
        .when(_has_unparseable_field(feed, TIME), "bad_timestamp")
        .when(_has_unparseable_field(feed, NUMBER), "bad_number")
    )
    parsed_record = F.struct(*feed.columns, error_code.alias("problem"))
    return (
        records.withColumn("_fields", dialect.fields(F.col("record_text")))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        # The generator blocks predicate pushdown, which would reparse the record for each field.
        .select(*records.columns, F.inline(F.array(parsed_record)))
    )


def select_valid_rows(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid records as typed rows, with their source file and record number."""
    return parsed_df.filter(is_valid_record()).select(
        *feed.columns, "file_name", "record_no"
    )


def validate_records(
    records: DataFrame, feeds: Sequence[Feed] = FEEDS, dialect: CsvDialect = STRICT
) -> DataFrame:
    """Validate the records of all files that belong to a feed, adding ``feed`` and ``problem``."""

    def validate_feed(feed: Feed) -> DataFrame:
        feed_records = records.filter(F.col("file_name").startswith(feed.prefix))
        parsed_df = parse_records(feed_records, feed, dialect)
        return parsed_df.select(
            *records.columns, F.lit(feed.name).alias("feed"), "problem"
        )

    return union_all(map(validate_feed, feeds))


def bad_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw records that would fail an import, with the failure ``reason``."""
    return validated_df.filter(F.isnotnull("problem")).select(
        "file_name",
        "record_no",
        "feed",
        F.col("problem").alias("reason"),
        "record_text",
    )


def file_validation_aggregates() -> list[Column]:
    """Return aggregates for a file's data record count, invalid record count and first error."""
    bad_record_no = F.when(F.isnotnull("problem"), F.col("record_no"))
    return [
        F.count_if(is_data_record()).alias("data_records"),
        F.count("problem").alias("bad_records"),
        F.min(bad_record_no).alias("first_bad_record_no"),
        F.min_by("problem", bad_record_no).alias("problem"),
    ]


def get_file_statuses(validated_df: DataFrame) -> DataFrame:
    """Return the status that an import would assign to each file, given its validated records.

    A feed's files load in name order. A file with an invalid record is "rejected" and stops the
    import, so valid files after it are "blocked"; those before it are "accepted".
    """
    file_stats = materialize(
        validated_df.groupBy("file_name", "feed").agg(*file_validation_aggregates())
    )
    running_stats = with_running_aggregates(
        file_stats,
        Slices.measure(file_stats, ["feed"], ["file_name"]),
        load_order=running_count(Frame.UP_TO),
        bad_before=sum_of("bad_records", Frame.BEFORE),
    )
    status = (
        F.when(F.col("bad_records") > 0, "rejected")
        .when(F.col("bad_before") > 0, "blocked")
        .otherwise("accepted")
    )
    return running_stats.select(
        "file_name",
        "feed",
        "load_order",
        "data_records",
        "bad_records",
        "first_bad_record_no",
        status.alias("verdict"),
    )


def summarize_ride_files(parsed_rides: DataFrame) -> DataFrame:
    """Return each file's record counts and the earliest and latest start of its valid rides."""
    valid_start = F.when(is_valid_record(), F.col("time_ride_start"))
    return parsed_rides.groupBy("file_name").agg(
        F.count_if(is_data_record()).alias("data_records"),
        F.count_if(is_valid_record()).alias("good_records"),
        F.min(valid_start).alias("first_start"),
        F.max(valid_start).alias("last_start"),
    )


def _raw_column_name(column: str) -> str:
    return f"_text_of_{column}"


def _has_unparseable_field(feed: Feed, data_type: DataType) -> Column:
    """Check whether any field of this type has a non-null raw value that failed to parse."""
    parse_failures = (
        F.isnotnull(_raw_column_name(field.name)) & F.isnull(field.name)
        for field in feed.schema
        if field.dataType == data_type
    )
    return reduce(or_, parse_failures, F.lit(False))
