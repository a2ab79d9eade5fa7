"""Base table maintenance: compaction and retraction of faulty source files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.jobs.cycles import rebuild_vehicle_cycles
from kerbline.jobs.warehouse import Warehouse
from kerbline.operators.joins import union_all, filter_new_rows
from kerbline.plans.merging import (
    to_stored_schema,
    deduplicate_incoming,
    get_rows_to_insert,
)
from kerbline.runtime.scratch import materialize
from kerbline.runtime.session import parallel_map
from kerbline.schemas import FEEDS, TASK_FEEDS, Feed
from kerbline.sources.tables import IS_DELETED


def compact_tables(
    warehouse: Warehouse, file_bytes: int | None = None, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Compact base tables into files of about ``file_bytes``, range-partitioned by vehicle.

    Each file is sorted by a single task. By default, a file holds
    ``spark.sql.files.maxPartitionBytes`` of uncompressed rows.
    """

    def compact(feed: Feed) -> None:
        table = warehouse.base(feed)
        table.rewrite(table.read(), file_bytes)

    parallel_map(warehouse.spark, compact, feeds)


def load_with_lineage(warehouse: Warehouse, staged: Mapping[Feed, DataFrame]) -> None:
    """Merge each feed's parsed rows into its table, recording each inserted row's source file."""

    def merge(feed: Feed) -> None:
        table = warehouse.base(feed)
        inserts = materialize(get_rows_to_insert(staged[feed], table.read(), feed))
        warehouse.origins(feed).upsert(inserts)
        table.append(to_stored_schema(inserts, feed))

    parallel_map(warehouse.spark, merge, list(staged))


def retract_files(
    warehouse: Warehouse,
    staged: Mapping[Feed, DataFrame],
    files: Mapping[Feed, DataFrame],
) -> DataFrame:
    """Roll back the base tables and cycles as if ``load_with_lineage`` had never loaded the files.

    Returns one row per feed and key loaded from a retracted file, with its replacement row if there
    is one. Any table that loses rows is rewritten. The lineage (``origins``) tables are updated
    last, so a retry after an interruption finds the same keys and completes the retraction.

    Args:
        staged: Parsed rows by feed, used to look up replacements.
        files: The ``file_name`` of each file to retract, by feed.
    """

    def retract(feed: Feed) -> DataFrame:
        table = warehouse.base(feed)
        withdrawn = warehouse.withdrawn_files(feed)
        withdrawn.insert(files[feed].select("file_name").distinct())
        retracted = (
            warehouse.origins(feed)
            .read()
            .join(withdrawn.read(), "file_name", "left_semi")
        )
        remaining = staged[feed].join(withdrawn.read(), "file_name", "left_anti")
        changes = materialize(
            retracted.withColumnRenamed("file_name", "withdrawn_file").join(
                deduplicate_incoming(remaining, feed), feed.key, "left"
            )
        )
        if not changes.isEmpty():
            replacements = to_stored_schema(
                changes.filter(F.isnotnull("file_name")), feed
            )
            table.rewrite(
                filter_new_rows(table.read(), changes, [feed.key]).union(replacements)
            )
        return changes

    changes = dict(zip(files, parallel_map(warehouse.spark, retract, list(files))))
    if task_feeds := [feed for feed in TASK_FEEDS if feed in changes]:
        affected = (
            staged[feed].join(changes[feed], feed.key, "left_semi")
            for feed in task_feeds
        )
        rebuild_vehicle_cycles(
            warehouse, materialize(union_all(affected).select("vehicle_id"))
        )
    for feed, df in changes.items():
        warehouse.origins(feed).apply(df.withColumn(IS_DELETED, F.isnull("file_name")))
    return union_all(_build_retraction_report(feed, df) for feed, df in changes.items())


def _build_retraction_report(feed: Feed, changes: DataFrame) -> DataFrame:
    return changes.select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.key).alias("key_value"),
        "withdrawn_file",
        F.when(F.isnull("file_name"), "removed").otherwise("replaced").alias("outcome"),
        "file_name",
        "record_no",
        "vehicle_id",
    )
