"""Incremental updates to the cycle table from streaming deployment and pickup tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.jobs.cycles import refresh_cycles
from kerbline.jobs.warehouse import Warehouse
from kerbline.operators.joins import union_all
from kerbline.operators.ranking import first_per_group
from kerbline.runtime.session import parallel_map
from kerbline.schemas import DEPLOYMENTS, PICKUPS, Feed
from kerbline.streaming.live import LiveTable, for_each_batch


def maintain_cycles(
    deployments: DataFrame,
    pickups: DataFrame,
    warehouse: Warehouse,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Insert each batch of tasks into the warehouse and refresh the affected vehicles' cycles.

    A late-arriving task can change cycles of any age, so the full history is needed. It is kept in
    the task tables because streaming state would have to fit a hot vehicle into one Spark task.
    """
    streams = {DEPLOYMENTS: deployments, PICKUPS: pickups}
    tasks = union_all(
        df.withColumn("feed", F.lit(feed.name)) for feed, df in streams.items()
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        tasks_by_feed = {
            feed: batch.filter(F.col("feed") == feed.name) for feed in streams
        }

        def insert_tasks(feed: Feed) -> int:
            deduplicated = first_per_group(
                tasks_by_feed[feed], [feed.key], feed.columns
            )
            return warehouse.base(feed).insert(deduplicated)

        parallel_map(warehouse.spark, insert_tasks, list(streams))
        refresh_cycles(warehouse, tasks_by_feed)

    return LiveTable(
        for_each_batch(tasks, process_batch, folder, interval), warehouse.cycles.read
    )
