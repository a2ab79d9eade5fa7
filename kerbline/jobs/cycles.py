"""Full rebuilds and incremental refreshes of the cycle table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import DAY, periods_since_epoch
from kerbline.jobs.warehouse import Warehouse
from kerbline.operators.joins import KeyFilter, null_safe_join, diff_rows, union_all
from kerbline.operators.ranking import with_sequential_ids
from kerbline.plans.cycles import deployment_cycles, slim_cycles, with_cycle_ids
from kerbline.plans.holding import tag_rides
from kerbline.plans.merging import to_stored_schema
from kerbline.plans.report import MAX_REPORT_ITEMS
from kerbline.runtime.scratch import materialize, materialize_with_metrics
from kerbline.runtime.session import parallel_map
from kerbline.schemas import RIDES, Feed
from kerbline.sources.tables import IS_DELETED


def rebuild_cycles(warehouse: Warehouse) -> None:
    """Overwrite the cycle table with cycles computed from all stored tasks."""
    warehouse.cycles.replace(with_cycle_ids(deployment_cycles(*warehouse.read_tasks())))


def rebuild_slim_cycles(
    warehouse: Warehouse, max_deployments: int = MAX_REPORT_ITEMS
) -> None:
    """Overwrite the slim cycle table, which holds only each vehicle's latest deployments."""
    slim_df = slim_cycles(*warehouse.read_tasks(), max_deployments)
    warehouse.slim_cycles.replace(slim_df)


def rebuild_tagged_rides(warehouse: Warehouse) -> None:
    """Overwrite the table of rides tagged with their cycle, which saves readers the join."""
    rides = to_stored_schema(warehouse.read_rides(), RIDES)
    warehouse.tagged_rides.replace(tag_rides(rides, *warehouse.read_tasks()))


def refresh_cycles(
    warehouse: Warehouse, new_tasks: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Incrementally refresh the cycle table after a load, and return the inserted and deleted rows.

    A task affects only its own vehicle, and only the deployments since that vehicle's preceding
    pickup. The exception is a QR code that is new to the vehicle, which adds a row to every
    deployment. Only the affected cycles are rebuilt, and only the changed rows are written.

    Args:
        new_tasks: All tasks stored since the last refresh, by feed. Extra tasks are harmless.
    """
    deployments, pickups = warehouse.read_tasks()
    task_events = (
        df.withColumn("time", F.col(feed.event_time)) for feed, df in new_tasks.items()
    )
    affected_keys = materialize(
        union_all([*task_events, pickups.limit(0)])
        .groupBy("vehicle_id", "qr_code")
        .agg(F.min("time").alias("earliest"))
    )
    vehicle_filter = KeyFilter(affected_keys, "vehicle_id")
    qr_codes, ranges = _get_codes_and_rebuild_ranges(
        vehicle_filter.prune(pickups), affected_keys
    )

    def filter_to_rebuild_ranges(table: tuple[DataFrame, str]) -> DataFrame:
        df, time_col = table
        joined = null_safe_join(
            vehicle_filter.prune(df), ranges, ["vehicle_id"], "inner"
        )
        is_before_range = (F.col(time_col) < F.col("since")).eqNullSafe(True)
        return materialize(joined.filter(~is_before_range).drop("since"))

    tables = [
        (warehouse.cycles.read(), "time_deployment"),
        (deployments, "time_task_resolved"),
        (pickups, "time_task_created"),
    ]
    existing, *tasks = parallel_map(warehouse.spark, filter_to_rebuild_ranges, tables)
    return _replace_rows(warehouse, existing, deployment_cycles(*tasks, qr_codes))


def rebuild_vehicle_cycles(warehouse: Warehouse, vehicles: DataFrame) -> DataFrame:
    """Rebuild all cycles of the given vehicles, e.g. after deleting tasks; return the changes."""
    key_filter = KeyFilter(vehicles, "vehicle_id")
    tables = [warehouse.cycles.read(), *warehouse.read_tasks()]
    existing, *tasks = parallel_map(
        warehouse.spark, lambda df: materialize(key_filter.narrow(df)), tables
    )
    return _replace_rows(warehouse, existing, deployment_cycles(*tasks))


def refresh_recent_cycles(warehouse: Warehouse, days: int = 21) -> DataFrame:
    """Rebuild only the cycles deployed within the lookback window, leaving the rest unchanged.

    The window covers ``days`` UTC dates, ending on the date of the latest deployment. Returns the
    whole table, with ``refreshed`` flagging the rows in the window.
    """
    deployments, pickups = warehouse.read_tasks()
    (last_day,) = deployments.agg(
        periods_since_epoch(F.max("time_task_resolved"), DAY)
    ).first()
    window_start = F.timestamp_micros((F.lit(last_day).cast("long") - days + 1) * DAY)

    def in_window(time_col: str) -> Column:
        return F.isnotnull(time_col) & (F.col(time_col) >= window_start)

    recent = deployments.filter(in_window("time_task_resolved"))
    rebuilt = deployment_cycles(
        recent, pickups.filter(in_window("time_task_created")), pickups
    )
    _replace_rows(
        warehouse, warehouse.cycles.read().filter(in_window("time_deployment")), rebuilt
    )
    return warehouse.cycles.read().withColumn("refreshed", in_window("time_deployment"))


def _get_codes_and_rebuild_ranges(
    pickups: DataFrame, affected_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the affected vehicles' QR codes and each vehicle's rebuild start time, ``since``.

    A null ``since`` means a full rebuild of the vehicle. ``settled`` is the time of a code's last
    pickup before all of the vehicle's new tasks; the cycle table already reflects that pickup.
    """
    keys = ["vehicle_id", "qr_code"]
    created_at = F.col("time_task_created")
    earliest = affected_keys.groupBy("vehicle_id").agg(
        F.min("earliest").alias("earliest")
    )
    qr_codes = materialize(
        pickups.join(earliest, "vehicle_id")
        .groupBy(*keys)
        .agg(F.max(F.when(created_at < F.col("earliest"), created_at)).alias("settled"))
    )
    new_codes = null_safe_join(
        qr_codes.filter(F.isnull("settled")), affected_keys, keys, "left_semi"
    )
    rebuild_start = F.when(F.count("is_new") == 0, F.max("settled")).alias("since")
    combined = union_all(
        [earliest, qr_codes, new_codes.withColumn("is_new", F.lit(True))]
    )
    return qr_codes, materialize(combined.groupBy("vehicle_id").agg(rebuild_start))


def _replace_rows(
    warehouse: Warehouse, existing: DataFrame, rebuilt: DataFrame
) -> DataFrame:
    """Replace ``existing`` rows with ``rebuilt`` rows in one commit. Unchanged rows keep their id.

    The commit is tagged with the last assigned id, so only a full version needs a max-id scan.
    """
    table = warehouse.cycles
    is_deleted = F.col("change_type") == "delete"
    changes, (num_inserts,) = materialize_with_metrics(
        diff_rows(existing, rebuilt), F.count_if(~is_deleted)
    )
    last_id = int(table.newest_tag() or table.read().agg(F.max("id")).first()[0] or 0)
    flagged = changes.withColumn(IS_DELETED, is_deleted)
    inserts = with_sequential_ids(flagged.filter(~is_deleted), "id", after=last_id)
    table.apply(
        union_all([inserts, flagged.filter(is_deleted)]), tag=str(last_id + num_inserts)
    )
    return changes
