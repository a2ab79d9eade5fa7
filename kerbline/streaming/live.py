"""Helpers for processing micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline.runtime.scratch import materialize, scratch_scope
from kerbline.sources.tables import VersionedTable


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its output table at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finished(self) -> DataFrame:
        """Wait for a query started without an interval to terminate, then return its table."""
        self.query.awaitTermination()
        return self.read()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its id. A restart may replay the last batch.

    The batch is materialized so ``handler`` can reuse it and Spark has accurate size statistics.
    Scratch space is freed after each batch.

    Args:
        folder: The parent directory of the checkpoint.
        interval: The trigger interval, such as "1 minute". If None, the query processes all
            available input and then stops.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(materialize(batch, reader=spark), batch_id)

    return _start(stream, process_batch, folder, interval)


def maintain_aggregate(
    aggregated: DataFrame, key: str, folder: str, interval: str | None
) -> LiveTable:
    """Write a streaming aggregation to a table, upserting only the rows each batch changes."""
    table = VersionedTable(aggregated.sparkSession, folder, aggregated.schema, [key])
    query = _start(
        aggregated, lambda updates, _: table.upsert(updates), folder, interval
    )
    return LiveTable(query, table.read)


def _start(
    stream: DataFrame,
    run: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(run)
        .outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
