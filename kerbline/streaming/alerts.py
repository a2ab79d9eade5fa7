"""Streaming alerts for deployments with no ride by their deadline."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import to_micros, add_micros, utc_date
from kerbline.operators.asof import asof_join
from kerbline.operators.joins import union_all
from kerbline.plans.cycles import CYCLE_START_ORDER, cycle_starts
from kerbline.schemas import DATE, FLAG, LONG, TEXT, TIME, make_struct
from kerbline.sources.tables import (
    IS_DELETED,
    InsertOnlyTable,
    VersionedTable,
    create_local_df,
)
from kerbline.streaming.live import LiveTable, for_each_batch

ALERT_SCHEMA = make_struct(
    deployment_task_id=TEXT, vehicle_id=TEXT, time_deployment=TIME, deadline=TIME
)
_RIDE_START_SCHEMA = make_struct(
    ride_id=TEXT, vehicle_id=TEXT, time_ride_start=TIME, ride_date=DATE
)


def keep_unridden_alerts(
    deployments: DataFrame,
    rides: DataFrame,
    folder: str,
    interval: str | None = None,
    patience: timedelta = timedelta(hours=24),
) -> LiveTable:
    """Maintain an alert for each deployment whose vehicle starts no ride within ``patience``.

    The latest ride start across the fleet is the event-time clock. An alert is raised once it
    passes the deadline, and retracted if a late-arriving ride met the deadline. Each batch reads
    only the stored ride starts for its deployments' dates and the alerts its rides could affect.
    """
    spark = rides.sparkSession
    # A replayed batch appends duplicates, which affect neither the earliest nor the latest start.
    ride_starts = InsertOnlyTable(
        spark,
        f"{folder}/ride_starts",
        _RIDE_START_SCHEMA,
        ["ride_id"],
        partition_by=["ride_date"],
    )
    clock = VersionedTable(spark, f"{folder}/clock", make_struct(micros=LONG))
    unridden = VersionedTable(
        spark,
        f"{folder}/unridden",
        make_struct(ALERT_SCHEMA, is_overdue=FLAG),
        ["deployment_task_id"],
    )

    def update_alerts(batch: DataFrame, _: int) -> None:
        new_starts = batch.filter(F.isnotnull("ride_id")).select(
            *_RIDE_START_SCHEMA.fieldNames()
        )
        new_deployments = batch.filter(F.isnotnull("deadline")).select(
            *ALERT_SCHEMA.fieldNames()
        )
        start_micros = F.unix_micros("time_ride_start")
        times = union_all([new_starts, clock.read()])
        min_start, max_start = times.agg(
            F.min(start_micros), F.greatest(F.max(start_micros), F.max("micros"))
        ).first()
        date_range = F.sequence(utc_date("time_deployment"), utc_date("deadline"))
        # Safe to collect: at most one row per calendar day.
        scan_dates = new_deployments.select(F.explode(date_range)).distinct().collect()
        stored_starts = ride_starts.read().filter(
            F.col("ride_date").isin([day for (day,) in scan_dates])
        )
        may_change = ~F.col("is_overdue") | (
            F.col("deadline") >= _timestamp_literal(min_start)
        )

        ride_starts.append(new_starts)
        clock.replace(create_local_df(spark, [(max_start,)], clock.schema))
        candidates = union_all([unridden.read().filter(may_change), new_deployments])
        vehicles = new_deployments.select("vehicle_id").distinct()
        # Existing deployments have already been checked against the stored ride starts.
        unchecked_starts = stored_starts.join(vehicles, "vehicle_id", "left_semi")
        unridden.apply(
            _alert_changes(
                candidates,
                union_all([new_starts, unchecked_starts]),
                _timestamp_literal(max_start),
            )
        )

    deadline = add_micros("time_deployment", to_micros(patience))
    events = union_all(
        [
            cycle_starts(deployments).dropna().withColumn("deadline", deadline),
            rides.filter(F.isnotnull("time_ride_start"))
            .withColumn("ride_date", utc_date("time_ride_start"))
            .select(*_RIDE_START_SCHEMA.fieldNames()),
        ]
    )
    query = for_each_batch(events, update_alerts, folder, interval)
    return LiveTable(
        query, lambda: unridden.read().filter("is_overdue").drop("is_overdue")
    )


def _timestamp_literal(unix_micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(unix_micros).cast("long"))


def _alert_changes(
    candidates: DataFrame, ride_starts: DataFrame, max_event_time: Column
) -> DataFrame:
    """Build a change set that upserts new and newly overdue deployments and deletes ridden ones."""
    with_next_ride = asof_join(
        candidates,
        ride_starts,
        keys=["vehicle_id"],
        left_on=CYCLE_START_ORDER,
        right_on=("time_ride_start", "ride_id"),
        forward=True,
    )
    flagged = with_next_ride.select(
        *ALERT_SCHEMA.fieldNames(),
        F.col("is_overdue").alias("was_overdue"),
        (F.col("deadline") < max_event_time).eqNullSafe(True).alias("is_overdue"),
        (F.col("time_ride_start") <= F.col("deadline"))
        .eqNullSafe(True)
        .alias(IS_DELETED),
    )
    is_stored = F.isnotnull("was_overdue")
    has_changed = ~F.col("is_overdue").eqNullSafe(F.col("was_overdue"))
    return flagged.filter(F.when(F.col(IS_DELETED), is_stored).otherwise(has_changed))
