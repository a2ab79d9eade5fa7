"""Insert-only and versioned tables, stored as plain directories with one writer at a time.

Files are never deleted or modified, so an interrupted job cannot corrupt a table.
"""

import math
import posixpath
import re
import secrets
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from kerbline.functions.numbers import total
from kerbline.operators.joins import null_safe_join, filter_new_rows
from kerbline.operators.ranking import first_per_group
from kerbline.runtime.folder import Folder
from kerbline.runtime.sizes import estimated_bytes, estimate_task_count
from kerbline.schemas import FLAG, INT, make_struct

# Tombstone column: marks the rows of a change set that delete their key.
IS_DELETED = "is_deleted"

# Compact the latest change sets once there are more than MAX_CHANGE_SETS. Each older version, back
# to the snapshot, is included while it is at most MERGE_SIZE_RATIO times the size selected so far.
MAX_CHANGE_SETS = 16
MERGE_SIZE_RATIO = 2

# Bytes per field in a shuffle or sort, excluding variable-length string data.
_VALUE_BYTES = 8

# Small pages let a filter on the sort columns skip nearly all of a file.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": 2000}

_VERSION_NAME_PATTERN = re.compile(
    r"v(?P<number>\d{9})-(?P<kind>full|changes|merged)(?:-(?P<tag>.+))?"
)
_COMMIT_MARKER = "_COMMITTED"


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a file listing, whose size is known to the optimizer."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class InsertOnlyTable:
    """An insert-only Parquet table with first-write-wins semantics per key.

    Any Parquet reader can read ``data_path``. Retrying an interrupted insert completes it.

    Attributes:
        order: The sort columns within each file.
        partition_by: The partition columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    order: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def data_path(self) -> str:
        """Return the directory of the latest committed rewrite, or ``path`` if there is none."""
        rewrites = (
            path
            for path in reversed(self._rewrites())
            if _is_committed(self.spark, path)
        )
        return next(rewrites, self.path)

    def read(self) -> DataFrame:
        """Read the current rows, isolated from later writes. A missing table reads as empty."""
        if not Folder(self.spark, self.path).exists():
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.data_path())

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not already in the table."""
        return filter_new_rows(rows, self.read(), self.key)

    def append(self, rows: DataFrame) -> int:
        """Append rows and return the row count. Keys must be unique and not yet in the table."""
        observation = Observation()
        rows = rows.select(self.schema.names)
        if self.order:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.order)
        observed = rows.observe(observation, F.count("*").alias("rows"))
        # With the default attempt id, Hadoop would also commit files left by a killed insert.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)
        }
        writer = observed.write.mode("append").options(
            **attempt_conf, **_SORTED_WRITE_OPTIONS
        )
        writer.partitionBy(*self.partition_by).parquet(self.data_path())
        return observation.get["rows"]

    def insert(self, rows: DataFrame) -> int:
        """Insert the rows with new keys and return their count. Input keys must be unique."""
        return self.append(self.unseen(rows))

    def rewrite(self, rows: DataFrame, file_bytes: int | None = None) -> None:
        """Replace the table contents with ``rows``, written as range-partitioned files.

        The files are written to a new subdirectory. Reads and inserts switch to it only after it
        has been read back and its fingerprint matches the input.

        Args:
            file_bytes: Approximate target file size. One task has to fetch and sort all of a
                file's rows, so by default a file holds ``spark.sql.files.maxPartitionBytes`` of
                uncompressed rows, regardless of the compression ratio.
        """
        rows = rows.select(self.schema.names)
        sort_cols = [*self.order, *self.key]
        expected = _compute_fingerprint(rows)
        if file_bytes is None:
            num_files = estimate_task_count(self.spark, expected["bytes"])
        else:
            num_files = math.ceil(estimated_bytes(self.read()) / file_bytes)
        last_rewrite_no = max(
            (int(posixpath.basename(path)) for path in self._rewrites()), default=0
        )
        folder = f"{self.path}/_rewrites/{last_rewrite_no + 1:09d}"
        sorted_rows = rows.repartitionByRange(
            max(num_files, 1), *sort_cols
        ).sortWithinPartitions(*sort_cols)
        sorted_rows.write.options(**_SORTED_WRITE_OPTIONS).partitionBy(
            *self.partition_by
        ).parquet(folder)
        if (
            _compute_fingerprint(self.spark.read.schema(self.schema).parquet(folder))
            != expected
        ):
            raise RuntimeError(
                f"{folder} does not hold the rows that were written to it"
            )
        Folder(self.spark, folder).touch(_COMMIT_MARKER)

    def _rewrites(self) -> list[str]:
        parent = f"{self.path}/_rewrites"
        return [
            f"{parent}/{name}" for name in sorted(Folder(self.spark, parent).names())
        ]


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table for derived data, with atomic overwrites, upserts and deletes.

    Each write saves a full snapshot or a change set to a new numbered subdirectory, then adds a
    commit marker. Readers combine the latest committed snapshot with the change sets after it, so
    they never see a partial write. Change sets are compacted by size, so the whole table is
    rewritten only once they reach a significant fraction of its size.

    Attributes:
        key: The primary key columns, compared null-safely. Only required for change sets.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read the current rows, isolated from later writes. A missing table reads as empty."""
        snapshot_paths, change_sets = self._live_versions()
        rows = self._scan(snapshot_paths, self.schema)
        if not change_sets:
            return rows
        changes = self._changes(change_sets)
        unchanged = null_safe_join(
            rows, changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged.union(
            self._newest(changes).where(~F.col(IS_DELETED)).select(rows.columns)
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents with ``rows``."""
        self._commit(
            rows.select(*self.schema.fieldNames()), self._next_number(), "full"
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. Input keys must be unique."""
        self.apply(rows.withColumn(IS_DELETED, F.lit(False)))

    def apply(self, changes: DataFrame, tag: str | None = None) -> None:
        """Delete the keys of the rows marked ``IS_DELETED``, then upsert the other rows.

        Args:
            tag: An idempotency token committed with the changes. Callers can check it with
                ``has_applied`` after a restart to avoid applying the same changes twice.
        """
        version_no = self._next_number()
        columns = [
            *self.schema.fieldNames(),
            IS_DELETED,
            F.lit(version_no).alias("version_no"),
        ]
        self._commit(
            changes.select(*columns), version_no, f"changes-{tag}" if tag else "changes"
        )
        if len(self._live_versions()[1]) > MAX_CHANGE_SETS:
            self._merge_newest()

    def has_applied(self, tag: str) -> bool:
        return any(
            version["tag"] == tag and self._is_committed(version)
            for version in self._versions()
        )

    def newest_tag(self) -> str | None:
        """Return the latest change set's tag, or None if a full snapshot was written after it."""
        committed = filter(self._is_committed, reversed(self._versions()))
        return next(
            (version["tag"] for version in committed if version["kind"] != "merged"),
            None,
        )

    def current_paths(self) -> list[str]:
        """Return the directories of the live versions. After ``replace`` there is exactly one."""
        snapshot_paths, change_sets = self._live_versions()
        return snapshot_paths + change_sets

    def superseded_paths(self) -> list[str]:
        """Return the directories new readers no longer need, for a retention policy to expire."""
        live_paths = self.current_paths()
        paths = map(self._folder, self._versions())
        return [
            path
            for path in paths
            if path not in live_paths and path < max(live_paths, default="")
        ]

    def _merge_newest(self) -> None:
        live_paths = self.current_paths()
        older_paths = live_paths[:-2]
        to_compact = live_paths[-2:]
        sizes = {path: Folder(self.spark, path).size() for path in live_paths}
        while older_paths and sizes[older_paths[-1]] <= MERGE_SIZE_RATIO * sum(
            map(sizes.get, to_compact)
        ):
            to_compact.insert(0, older_paths.pop())
        if not older_paths:
            self.replace(self.read())
            return
        base_version_no = _VERSION_NAME_PATTERN.fullmatch(
            posixpath.basename(older_paths[-1])
        )["number"]
        changes = self._newest(self._changes(to_compact))
        self._commit(changes, self._next_number(), f"merged-{base_version_no}")

    def _changes(self, paths: list[str]) -> DataFrame:
        return self._scan(
            paths, make_struct(self.schema, **{IS_DELETED: FLAG}, version_no=INT)
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_group(changes, self.key, [F.desc("version_no"), IS_DELETED])

    def _versions(self) -> list[re.Match]:
        """List all versions, oldest first, including uncommitted ones."""
        names = sorted(Folder(self.spark, self.path).names())
        return [
            version
            for name in names
            if (version := _VERSION_NAME_PATTERN.fullmatch(name))
        ]

    def _live_versions(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest full snapshot, if any, and of the change sets after it.

        A compacted change set supersedes the change sets between the version in its tag and itself.
        """
        change_sets, last_uncompacted = [], math.inf
        for version in reversed(self._versions()):
            if int(version["number"]) > last_uncompacted or not self._is_committed(
                version
            ):
                continue
            if version["kind"] == "full":
                return [self._folder(version)], change_sets
            if version["kind"] == "merged":
                last_uncompacted = int(version["tag"])
            change_sets.insert(0, self._folder(version))
        return [], change_sets

    def _next_number(self) -> int:
        return (
            max((int(version["number"]) for version in self._versions()), default=0) + 1
        )

    def _folder(self, version: re.Match) -> str:
        return f"{self.path}/{version[0]}"

    def _is_committed(self, version: re.Match) -> bool:
        return _is_committed(self.spark, self._folder(version))

    def _commit(self, rows: DataFrame, version_no: int, suffix: str) -> None:
        folder = f"{self.path}/v{version_no:09d}-{suffix}"
        rows.write.format(self.file_format).save(folder)
        Folder(self.spark, folder).touch(_COMMIT_MARKER)

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).format(self.file_format).load(paths)


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return Folder(spark, folder).contains(_COMMIT_MARKER)


def _compute_fingerprint(rows: DataFrame) -> Row:
    """Return the row count, uncompressed size (``bytes``) and an order-independent checksum."""
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + _VALUE_BYTES * len(
        rows.columns
    )
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    checksum = F.sum(row_hash.cast("decimal(20, 0)"))
    return rows.agg(F.count("*"), total(row_bytes).alias("bytes"), checksum).first()
