"""A read-only folder that holds each input table as ``<name>.parquet``."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.schemas import (
    BUCKET_RECORD_SCHEMA,
    DEPLOYMENTS,
    FILE_CHUNK_SCHEMA,
    PICKUPS,
    REPORT_REQUEST_SCHEMA,
    RIDES,
    Feed,
)

DEFAULT_BATCH_BYTES = 64 * 1024**3


@dataclass(frozen=True)
class DataFolder:
    """Reader for the input tables with their declared schemas. A table is a file or a directory."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def stored(self, feed: Feed) -> DataFrame:
        """Read a feed's base table, excluding derived columns."""
        return self._read(feed.name, feed.schema)

    def staged(self, feed: Feed) -> DataFrame:
        """Read a feed's staged rows, which have been parsed but not yet merged."""
        return self._read(f"staged_{feed.name}", feed.staged_schema)

    def stream(self, feed: Feed) -> DataFrame:
        """Read a feed's base table as a streaming DataFrame."""
        return stream_table(self.spark, self.path(feed.name), feed.schema)

    @property
    def rides(self) -> DataFrame:
        return self.stored(RIDES)

    @property
    def deployments(self) -> DataFrame:
        return self.stored(DEPLOYMENTS)

    @property
    def pickups(self) -> DataFrame:
        return self.stored(PICKUPS)

    @property
    def bucket_records(self) -> DataFrame:
        """The CSV files pending import, archived as one row per record."""
        return self._read("bucket_records", BUCKET_RECORD_SCHEMA)

    @property
    def free_form_files(self) -> DataFrame:
        """The loosely formatted CSV files from a second bucket, archived as binary chunks."""
        return self._read("free_form_files", FILE_CHUNK_SCHEMA)

    @property
    def report_requests(self) -> DataFrame:
        return self._read("report_requests", REPORT_REQUEST_SCHEMA)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new Parquet files in a directory.

    Args:
        batch_bytes: The maximum input size per micro-batch. None reads all available files.
    """
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # Spark would ignore files that are moved in with a modification time over a week old.
    reader = reader.option("maxFileAge", "36500d")
    # The file source rejects a single-file path, but accepts a glob that matches only that file.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))
