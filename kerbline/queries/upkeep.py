"""Base table maintenance: compaction and rollback of faulty deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.analytics.table_audits import summarize_rows_by_vehicle
from kerbline.functions.times import utc_date
from kerbline.jobs import upkeep
from kerbline.jobs.cycles import rebuild_cycles
from kerbline.operators.joins import union_all
from kerbline.plans.merging import to_stored_schema, get_rows_to_insert
from kerbline.queries.trial import create_sandbox_warehouse
from kerbline.runtime.scratch import materialize
from kerbline.runtime.session import parallel_map
from kerbline.schemas import FEEDS, Feed
from kerbline.sources.data_folder import DataFolder


def retract_delivery(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 4, 30),
    last_day: date = date(2025, 5, 3),
) -> DataFrame:
    """Retract the files received in a date range and return the merged keys deleted or replaced."""
    data = DataFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(data, FEEDS)
    staged = {feed: data.staged(feed) for feed in FEEDS}
    upkeep.load_with_lineage(warehouse, staged)
    rebuild_cycles(warehouse)
    in_date_range = utc_date("time_received").between(first_day, last_day)
    to_retract = {feed: df.filter(in_date_range) for feed, df in staged.items()}
    return upkeep.retract_files(warehouse, staged, to_retract)


def compact_fleet_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base tables in daily batches, compact them and return a per-vehicle summary."""
    data = DataFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(data, FEEDS)

    def load_daily_batches(feed: Feed) -> None:
        table = warehouse.base(feed)
        received_date = utc_date("time_received").alias("day")
        inserts = get_rows_to_insert(data.staged(feed), table.read(), feed)
        dated_inserts = materialize(inserts.select("*", received_date))
        for (day,) in dated_inserts.select("day").distinct().collect():
            table.append(
                to_stored_schema(dated_inserts.filter(F.col("day") == day), feed)
            )

    parallel_map(spark, load_daily_batches, FEEDS)
    upkeep.compact_tables(warehouse)
    return union_all(
        summarize_rows_by_vehicle(warehouse.base(feed).read(), feed) for feed in FEEDS
    )
