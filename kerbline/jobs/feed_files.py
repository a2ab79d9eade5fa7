"""Validate a feed's files and track the processed ones in an import log."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.csv_dialect import STRICT, CsvDialect
from kerbline.jobs.warehouse import base_table
from kerbline.operators.ranking import first_per_group
from kerbline.plans.parsing import file_validation_aggregates, parse_records
from kerbline.runtime.scratch import materialize_with_metrics
from kerbline.schemas import BUCKET_FILE_SCHEMA, FLAG, LONG, TEXT, Feed, make_struct
from kerbline.sources.bucket import Bucket
from kerbline.sources.tables import InsertOnlyTable

_LOG_ENTRY_SCHEMA = make_struct(
    BUCKET_FILE_SCHEMA,
    data_records=LONG,
    first_bad_record_no=LONG,
    problem=TEXT,
    dialect=TEXT,
    stops=FLAG,
)


class BadFile(NamedTuple):
    """A file that failed validation, with its first bad record and the failure reason."""

    file_name: str
    first_bad_record_no: int
    problem: str


def is_new_file() -> Column:
    """Return whether a file from ``FeedFiles.look_up`` has no import log entry."""
    return F.isnull("data_records")


@dataclass(frozen=True)
class FeedFiles:
    """The source files for one table.

    An import log in the table's folder records loaded files and invalid files. An invalid file
    either blocks imports (``stops``) or is skipped. Imports therefore read only new files,
    regardless of the bucket's history. A file counts as new again if it changes, e.g. after a
    repair, or if it failed validation under a different CSV dialect.
    """

    bucket: Bucket
    feed: Feed
    table_path: str
    dialect: CsvDialect = STRICT

    @property
    def table(self) -> InsertOnlyTable:
        return base_table(self.bucket.spark, self.feed, self.table_path)

    @property
    def log(self) -> InsertOnlyTable:
        path = f"{self.table_path}/_imports/files"
        return InsertOnlyTable(
            self.bucket.spark, path, _LOG_ENTRY_SCHEMA, BUCKET_FILE_SCHEMA.names
        )

    def look_up(
        self, files: DataFrame | None = None
    ) -> tuple[DataFrame, BadFile | None]:
        """Return the feed's files joined to the import log, and the first file blocking imports.

        Args:
            files: A file listing to use instead of listing the bucket.
        """
        listing = self.bucket.with_prefix(self.feed.prefix) if files is None else files
        feed_files = listing.filter(F.col("file_name").startswith(self.feed.prefix))
        is_applicable = F.isnull("problem") | (F.col("dialect") == self.dialect.name)
        entries = self.log.read().filter(is_applicable)
        # A file can have several log entries: first blocking, then skipped, and finally loaded.
        latest = first_per_group(
            entries, BUCKET_FILE_SCHEMA.names, [F.isnotnull("problem"), "stops"]
        )
        blocking_file = F.when(F.col("stops"), F.struct(*BadFile._fields))
        return _materialize_with_first_bad_file(
            feed_files.join(latest, BUCKET_FILE_SCHEMA.names, "left"), blocking_file
        )

    def parse(self, files: DataFrame) -> tuple[DataFrame, BadFile | None]:
        """Parse the files, and return their records and the first file with a bad record.

        The records are materialized so that the load uses exactly the data that was validated.
        """
        parsed = parse_records(
            self.bucket.read(files, self.dialect), self.feed, self.dialect
        )
        bad_file = F.when(
            F.isnotnull("problem"), F.struct("file_name", "record_no", "problem")
        )
        return _materialize_with_first_bad_file(parsed.drop("record_text"), bad_file)

    def add_to_log(self, validation_results: DataFrame, blocking: bool = False) -> None:
        """Log valid files as loaded and invalid files as skipped. Call after storing the rows.

        Args:
            blocking: Whether invalid files should block imports instead of being skipped.
        """
        status_cols = {
            "dialect": F.lit(self.dialect.name),
            "stops": F.isnotnull("problem") & blocking,
        }
        self.log.append(validation_results.withColumns(status_cols))


def summarize_file_validation(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Aggregate the validation results of the parsed records per file. Empty files are valid."""
    file_stats = parsed.groupBy("file_name").agg(*file_validation_aggregates())
    summary = files.select(*BUCKET_FILE_SCHEMA.names).join(
        file_stats, "file_name", "left"
    )
    return summary.fillna(0, ["data_records", "bad_records"])


def _materialize_with_first_bad_file(
    df: DataFrame, bad_file: Column
) -> tuple[DataFrame, BadFile | None]:
    materialized, (first_bad_file,) = materialize_with_metrics(df, F.min(bad_file))
    return materialized, first_bad_file and BadFile(*first_bad_file)
