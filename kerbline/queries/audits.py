"""Data quality audits for tables, rides and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.analytics import cycle_audits, ride_audits, table_audits
from kerbline.operators.joins import union_all
from kerbline.plans.cycles import deployment_cycles
from kerbline.plans.merging import preview_merge
from kerbline.runtime.scratch import materialize
from kerbline.runtime.session import parallel_map
from kerbline.schemas import FEEDS, TASK_FEEDS, Feed
from kerbline.sources.data_folder import DataFolder


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null or duplicate keys that would exist after appending all staged rows."""
    data = DataFolder(spark, data_dir)
    return union_all(
        _with_table_name(
            feed,
            table_audits.find_key_violations(
                data.stored(feed), data.staged(feed), feed.key
            ),
        )
        for feed in FEEDS
    )


def orphan_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles that would be orphaned by rolling back the staged load of the task tables."""
    data = DataFolder(spark, data_dir)

    def materialize_merge_preview(feed: Feed) -> DataFrame:
        return materialize(preview_merge(data.staged(feed), data.stored(feed), feed))

    cycles = materialize(
        deployment_cycles(*parallel_map(spark, materialize_merge_preview, TASK_FEEDS))
    )
    return table_audits.find_orphan_cycles(cycles, data.deployments, data.pickups)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile base table columns: row, null, distinct and empty string counts, and lengths."""
    data = DataFolder(spark, data_dir)
    return union_all(
        _with_table_name(feed, table_audits.column_profile(data.stored(feed)))
        for feed in FEEDS
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each day's new rows arrive, to size the reprocessing window."""
    data = DataFolder(spark, data_dir)

    def compute_lateness(feed: Feed) -> DataFrame:
        return table_audits.compute_arrival_lateness(
            data.staged(feed), data.stored(feed), feed
        )

    return union_all(parallel_map(spark, compute_lateness, FEEDS))


def implausible_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides with invalid times, locations, speeds or amounts, one row per violation."""
    return ride_audits.find_implausible_rides(DataFolder(spark, data_dir).rides)


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that start while their vehicle is still on another ride."""
    return ride_audits.find_overlapping_rides(DataFolder(spark, data_dir).rides)


def double_billed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips stored under different ride IDs."""
    return ride_audits.find_double_billed_rides(DataFolder(spark, data_dir).rides)


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that moved more than 500 metres between two rides without a pickup."""
    data = DataFolder(spark, data_dir)
    return ride_audits.find_position_jumps(data.rides, data.pickups)


def rides_outside_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides whose revenue is not attributed to any cycle, with the reason."""
    data = DataFolder(spark, data_dir)
    return cycle_audits.find_rides_outside_cycles(
        data.rides, data.deployments, data.pickups
    )


def unmatched_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickups that do not close any cycle, with the reason."""
    data = DataFolder(spark, data_dir)
    return cycle_audits.find_unmatched_pickups(data.deployments, data.pickups)


def overlapping_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles redeployed without a pickup, whose rides count in multiple cycles."""
    data = DataFolder(spark, data_dir)
    return cycle_audits.find_overlapping_cycles(data.deployments, data.pickups)


def _with_table_name(feed: Feed, findings: DataFrame) -> DataFrame:
    return findings.select(F.lit(feed.name).alias("table_name"), "*")
