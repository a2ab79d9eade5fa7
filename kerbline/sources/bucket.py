"""Read and write CSV files in a bucket as a DataFrame of numbered records.

Spark's built-in CSV reader would lose data here. It skips files whose name starts with an
underscore, drops empty lines, repairs malformed quotes and provides no record numbers. In multiline
mode it also reads each file in a single task. Instead, tasks read byte ranges through Arrow and
only detect record boundaries. Fields are parsed and validated later by built-in expressions.

File listings and byte ranges are DataFrames, so this scales to any number of files of any size.
"""

import posixpath
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.csv_dialect import STRICT, CsvDialect
from kerbline.functions.numbers import total
from kerbline.operators.running import Frame, nearest, with_running_aggregates, sum_of
from kerbline.operators.slices import Slices
from kerbline.runtime.folder import Folder
from kerbline.schemas import BUCKET_FILE_SCHEMA
from kerbline.sources import file_tasks

# Pickle the module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(file_tasks)

MIN_TASK_BYTES = 1024**2
MAX_TASK_BYTES = 64 * 1024**2

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
OPEN_COST_BYTES = 16 * 1024

_RANGE_SUMMARY_SCHEMA = """file_name string, start long, stop long,
    closes_at long, records array<long>, open_lines array<long>"""
_RAW_RECORD_SCHEMA = "file_name string, record_no long, record_text binary"


class Bucket:
    """A directory of CSV files on a shared mount, HDFS, S3 or GCS. File names are relative to it.

    Listings have the columns ``file_name``, ``size`` and ``modified_ns``, which together identify
    a file version. Listings are lazy and are recomputed on every action.

    Args:
        range_bytes: The input split size in bytes. Defaults to a size based on cluster parallelism.
    """

    def __init__(
        self, spark: SparkSession, location: str, range_bytes: int | None = None
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self.uri = self._folder.uri
        self._files, self._root = FileSystem.from_uri(self.uri)
        self._range_bytes = range_bytes

    def with_prefix(self, *prefixes: str) -> DataFrame:
        """List the files whose name starts with any of ``prefixes``, regardless of extension.

        Prefixes match as plain strings: ``rides`` matches ``rides/a/1.txt`` and ``rides_old.csv``.
        """
        return self._all_files(self.spark.range(0, 1, 1, 1), prefixes)

    def with_suffix(self, folder: str, suffix: str = ".csv") -> DataFrame:
        """List the files directly inside ``folder`` whose name ends with ``suffix``."""
        entries = self._first_level(
            self.spark.range(0, 1, 1, 1), [posixpath.join(folder, "")]
        )
        return entries.filter(F.isnotnull("size") & F.col("file_name").endswith(suffix))

    def watch(self, *prefixes: str) -> DataFrame:
        """Return a stream of new or modified files matching ``prefixes``.

        Discovery does not rely on name or modification time order, so late files are never missed.
        """
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        trigger = rate_reader.options(rowsPerBatch=1, numPartitions=1).load()
        return self._all_files(trigger, prefixes).dropDuplicates()

    def read(self, files: DataFrame, dialect: CsvDialect = STRICT) -> DataFrame:
        """Read one row per record: ``file_name``, ``record_no`` (header is 1) and ``record_text``.

        Large files are split across tasks, and a quoted field may span any number of byte ranges.
        A record over Spark's size limit of about 2 GB raises an error that reports its location.
        """
        size = F.col("size")
        scan_bytes, max_size = files.agg(
            total(size + OPEN_COST_BYTES), F.max(size)
        ).first()
        bytes_per_core = scan_bytes // self.spark.sparkContext.defaultParallelism
        task_bytes = min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)
        range_bytes = self._range_bytes or task_bytes
        num_tasks = scan_bytes // task_bytes + 1
        framing = file_tasks.RecordFraming(
            dialect.record_pattern, dialect.ends_lines_at_cr
        )

        start_offsets = F.explode(
            F.sequence(F.lit(0), size - 1, F.lit(range_bytes))
        ).alias("start")
        ranges = (
            files.filter(size > 0)
            .select("file_name", "size", start_offsets)
            .select(
                "file_name",
                "start",
                F.least(F.col("start") + range_bytes, size).alias("stop"),
            )
        )
        if (max_size or 0) > range_bytes:
            summarize = partial(file_tasks.outline_ranges, framing=framing)
            ranges = _align_to_record_boundaries(
                self._map(
                    ranges.repartition(num_tasks), summarize, _RANGE_SUMMARY_SCHEMA
                )
            )
        else:
            ranges = ranges.withColumn("first_record_no", F.lit(1))
        read_records = partial(file_tasks.read_records, framing=framing)
        records = self._map(
            ranges.repartition(num_tasks), read_records, _RAW_RECORD_SCHEMA
        )
        return records.withColumn("record_text", F.col("record_text").cast("string"))

    def write(self, records: DataFrame) -> None:
        """Write records to files, the inverse of ``read``. The files must not already exist."""
        line = F.concat("record_text", F.lit("\n")).cast("binary").alias("content")
        self.write_pieces(
            records.select("file_name", F.col("record_no").alias("piece_no"), line)
        )

    def write_pieces(self, chunks: DataFrame) -> None:
        """Create one new file per ``file_name`` from its ``content`` chunks in ``piece_no`` order.

        On a mounted file system, multiple tasks write a very large file in parallel. Other stores
        require a single output stream per file.
        """
        if self._folder.exists():
            if conflict := chunks.join(
                self.with_prefix(""), "file_name", "left_semi"
            ).first():
                raise FileExistsError(f"{self.uri}/{conflict.file_name}")
        slices = Slices.measure(chunks, ["file_name"], ["piece_no"])
        if slices.cuts is None or not isinstance(self._files, LocalFileSystem):
            ordered = chunks.repartition("file_name").sortWithinPartitions(
                "file_name", "piece_no"
            )
            self._run(ordered, file_tasks.write_files)
            return
        length = F.octet_length("content")
        staging_dir = f".unfinished-{uuid.uuid4().hex}"
        with_offsets = with_running_aggregates(
            chunks, slices, offset=sum_of(length, Frame.BEFORE)
        )
        self._run(with_offsets, partial(file_tasks.write_in_place, draft=staging_dir))
        file_names = chunks.select("file_name").distinct()
        self._run(file_names, partial(file_tasks.publish_drafts, draft=staging_dir))
        self._files.delete_dir(f"{self._root}/{staging_dir}")

    def _first_level(self, trigger: DataFrame, prefixes: Sequence[str]) -> DataFrame:
        """List matching files and directories non-recursively, once per row of ``trigger``."""
        null_metadata = dict.fromkeys(["size", "modified_ns"], F.lit(None).cast("long"))
        prefix_df = trigger.select(F.explode(F.lit(list(prefixes))).alias("file_name"))
        list_shallow = partial(file_tasks.list_entries, deep=False)
        return self._map(
            prefix_df.withColumns(null_metadata), list_shallow, BUCKET_FILE_SCHEMA
        )

    def _all_files(self, trigger: DataFrame, prefixes: Sequence[str]) -> DataFrame:
        roots = {
            min((p for p in prefixes if prefix.startswith(p)), key=len)
            for prefix in prefixes
        }
        entries = self._first_level(trigger, sorted(roots)).repartition("file_name")
        list_recursive = partial(file_tasks.list_entries, deep=True)
        return self._map(entries, list_recursive, BUCKET_FILE_SCHEMA).filter(
            F.isnotnull("size")
        )

    def _map(
        self, df: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        return df.mapInArrow(partial(func, self._files, self._root), schema)

    def _run(self, df: DataFrame, func: Callable) -> None:
        self._map(df, func, "file_name string").write.format("noop").mode(
            "append"
        ).save()


def _align_to_record_boundaries(summaries: DataFrame) -> DataFrame:
    """Align byte ranges to record boundaries and add each range's ``first_record_no``.

    A range's end state (inside or outside a record) is either fixed, equal to its start state, or
    its start state flipped. Each state can therefore be derived from the last range with a fixed
    end state and the number of flips since.
    """
    by_file = Slices(["file_name"], ["start"])

    def end_state(starts_in_record: Column | int) -> Column:
        spans_range = (F.lit(starts_in_record) == 1) & F.isnull("closes_at")
        is_open = spans_range | (F.col("open_lines")[starts_in_record] > 0)
        return (
            (is_open & (F.col("next_close") != file_tasks.MALFORMED))
            .eqNullSafe(True)
            .cast("int")
        )

    flips_state = (end_state(0) > end_state(1)).cast("int")
    fixed_state = F.when(
        end_state(0) == end_state(1), end_state(0) + F.col("opposites")
    )
    ranges = with_running_aggregates(
        summaries, by_file, next_close=nearest("closes_at", Frame.AFTER)
    )
    ranges = with_running_aggregates(
        ranges, by_file, opposites=sum_of(flips_state, Frame.BEFORE)
    )
    ranges = with_running_aggregates(
        ranges, by_file, certain=nearest(fixed_state, Frame.BEFORE)
    )

    start_state = ((F.coalesce("certain", F.lit(0)) + F.col("opposites")) % 2).cast(
        "int"
    )
    ends_in_record = end_state(start_state)
    num_records = F.col("records")[start_state] - ends_in_record * (
        F.col("open_lines")[start_state] - 1
    )
    boundary_ranges = ranges.filter((start_state == 0) | F.isnotnull("closes_at"))
    return with_running_aggregates(
        boundary_ranges, by_file, before=sum_of(num_records, Frame.BEFORE)
    ).select(
        "file_name",
        F.when(start_state == 1, F.col("closes_at"))
        .otherwise(F.col("start"))
        .alias("start"),
        F.when(ends_in_record == 1, F.col("next_close"))
        .otherwise(F.col("stop"))
        .alias("stop"),
        (F.col("before") + 1).alias("first_record_no"),
    )
