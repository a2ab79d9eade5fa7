"""Gap-based sessionization of each vehicle's streaming rides."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import total
from kerbline.functions.times import elapsed_micros, to_micros
from kerbline.operators.joins import union_all
from kerbline.operators.running import Frame, max_of, with_running_aggregates
from kerbline.operators.slices import Slices
from kerbline.schemas import LONG, NUMBER, TEXT, TIME, make_struct
from kerbline.sources.tables import IS_DELETED, VersionedTable
from kerbline.streaming.live import LiveTable, for_each_batch

SESSION_SCHEMA = make_struct(
    vehicle_id=TEXT, first_start=TIME, last_start=TIME, rides=LONG, revenue=NUMBER
)
_SESSION_KEY = ["vehicle_id", "first_start"]


def keep_ride_sessions(
    rides: DataFrame,
    folder: str,
    interval: str | None = None,
    max_gap: timedelta = timedelta(minutes=60),
) -> LiveTable:
    """Maintain per-vehicle sessions in which consecutive rides start at most ``max_gap`` apart.

    Spark's session windows require a watermark, which would drop a late ride that bridges two old
    sessions. Instead, each batch is merged into the stored sessions it could affect.
    """
    table = VersionedTable(rides.sparkSession, folder, SESSION_SCHEMA, _SESSION_KEY)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # The merge is not idempotent, so skip replayed batches to avoid double counting.
        tag = f"batch{batch_id}"
        if not table.has_applied(tag):
            table.apply(compute_session_changes(table.read(), batch, max_gap), tag)

    return LiveTable(for_each_batch(rides, merge_batch, folder, interval), table.read)


def compute_session_changes(
    sessions: DataFrame, rides: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return upserts for new or extended sessions and tombstones for those merged into them."""
    max_gap_micros = to_micros(max_gap)
    new_sessions = rides.dropna(subset=["vehicle_id", "time_ride_start"]).select(
        "vehicle_id",
        F.col("time_ride_start").alias("first_start"),
        F.col("time_ride_start").alias("last_start"),
        F.lit(1).alias("rides"),
        F.col("gross_amount").alias("revenue"),
        "ride_id",
    )
    time_bounds = new_sessions.groupBy("vehicle_id").agg(
        F.min("first_start").alias("earliest"), F.max("first_start").alias("latest")
    )
    candidate_sessions = sessions.join(time_bounds, "vehicle_id").filter(
        (elapsed_micros("last_start", "earliest") <= max_gap_micros)
        & (elapsed_micros("latest", "first_start") <= max_gap_micros)
    )
    intervals = union_all([new_sessions, candidate_sessions.select(*sessions.columns)])

    slices = Slices.measure(new_sessions, ["vehicle_id"], ["first_start", "ride_id"])
    with_previous = with_running_aggregates(
        intervals, slices, previous=max_of("last_start", Frame.BEFORE)
    )
    is_session_start = F.isnull("previous") | (
        elapsed_micros("previous", "first_start") > max_gap_micros
    )
    session_start = F.when(is_session_start, F.col("first_start"))
    sessionized = with_running_aggregates(
        slices.settle(with_previous), slices, session=max_of(session_start, Frame.UP_TO)
    )

    # If a stored session now starts earlier, also emit a tombstone for its old key.
    has_key_changed = F.isnull("ride_id") & (F.col("first_start") != F.col("session"))
    keys = F.when(has_key_changed, F.array("session", "first_start")).otherwise(
        F.array("session")
    )
    return (
        sessionized.withColumn("first_start", F.explode(keys))
        .groupBy(
            *_SESSION_KEY, (F.col("first_start") != F.col("session")).alias(IS_DELETED)
        )
        .agg(
            F.max("last_start").alias("last_start"),
            F.sum("rides").alias("rides"),
            total("revenue").alias("revenue"),
        )
    )
