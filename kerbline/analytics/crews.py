"""Crew performance metrics: task resolution times, backlog and depot turnaround."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import HOUR, MINUTE, elapsed, utc_date, utc_week
from kerbline.operators.asof import asof_join
from kerbline.operators.quantiles import grouped_quantiles
from kerbline.operators.running import calendar_window


def compute_resolution_times(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Compute mean, median and p90 resolution times in minutes per task type and creation week.

    Tasks that are ``unresolved`` or ``inverted`` (resolved before creation) are counted, but
    excluded from the duration statistics.
    """
    minutes = elapsed("time_task_created", "time_task_resolved", MINUTE)
    valid_minutes = F.when(minutes >= 0, minutes)
    tasks = _union_created_tasks(deployments, pickups).select(
        "task_type",
        utc_week("time_task_created").alias("week_start"),
        valid_minutes.alias("minutes"),
        valid_minutes.alias("total_minutes"),
        F.lit(1).alias("tasks"),
        minutes.isNull().cast("int").alias("unresolved"),
        F.when(minutes < 0, 1).otherwise(0).alias("inverted"),
    )
    weekly_stats = grouped_quantiles(
        tasks,
        ["task_type", "week_start"],
        "minutes",
        {"p50_minutes": 0.5, "p90_minutes": 0.9},
        tasks=F.sum,
        unresolved=F.sum,
        inverted=F.sum,
        total_minutes=F.sum,
    )
    valid_task_count = F.col("tasks") - F.col("unresolved") - F.col("inverted")
    return weekly_stats.select(
        "task_type",
        "week_start",
        "tasks",
        "unresolved",
        "inverted",
        F.try_divide("total_minutes", valid_task_count).alias("mean_minutes"),
        "p50_minutes",
        "p90_minutes",
    )


def compute_task_backlog(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Count opened, closed and outstanding tasks per task type and date.

    Tasks resolved before their creation time are excluded.
    """

    def build_event(time_col: str, opens_task: bool) -> Column:
        return F.struct(
            utc_date(time_col).alias("task_date"), F.lit(opens_task).alias("opens")
        )

    resolved_at = F.col("time_task_resolved")
    events = F.array(
        build_event("time_task_created", True), build_event("time_task_resolved", False)
    )
    daily_counts = (
        _union_created_tasks(deployments, pickups)
        .filter(resolved_at.isNull() | (resolved_at >= F.col("time_task_created")))
        .select("task_type", F.inline(events))
        .filter(F.isnotnull("task_date"))
        .groupBy("task_type", "task_date")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    cumulative_window = calendar_window("task_date", group=["task_type"])
    return daily_counts.withColumn(
        "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    )


def compute_depot_turnaround(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Match each completed pickup to the vehicle's next deployment and compute the gap in hours."""

    def select_resolved_tasks(
        tasks: DataFrame, output_cols: tuple[str, str]
    ) -> DataFrame:
        time_col, id_col = output_cols
        return tasks.select(
            F.col("task_id").alias(id_col),
            "vehicle_id",
            F.col("time_task_resolved").alias(time_col),
        ).dropna()

    pickup_cols = ("time_collected", "pickup_task_id")
    deployment_cols = ("time_redeployed", "deployment_task_id")
    return asof_join(
        select_resolved_tasks(pickups, pickup_cols),
        select_resolved_tasks(deployments, deployment_cols),
        keys=["vehicle_id"],
        left_on=pickup_cols,
        right_on=deployment_cols,
        forward=True,
        strict=True,
    ).withColumn("depot_hours", elapsed("time_collected", "time_redeployed", HOUR))


def _union_created_tasks(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    def tag_task_type(tasks: DataFrame, task_type: str) -> DataFrame:
        return tasks.select(
            F.lit(task_type).alias("task_type"),
            "time_task_created",
            "time_task_resolved",
        )

    all_tasks = tag_task_type(deployments, "deployment").union(
        tag_task_type(pickups, "pickup")
    )
    return all_tasks.filter(F.isnotnull("time_task_created"))
