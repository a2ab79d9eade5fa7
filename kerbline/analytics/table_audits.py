"""Data quality checks for stored tables and their loads, since Parquet enforces no constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from kerbline.functions.numbers import total
from kerbline.functions.times import HOUR, elapsed, utc_date
from kerbline.operators.joins import union_all
from kerbline.operators.quantiles import grouped_quantiles
from kerbline.plans.merging import get_rows_to_insert
from kerbline.runtime.scratch import materialize
from kerbline.schemas import CYCLE_KEY, NUMBER, TEXT, TIME, Feed, make_struct
from kerbline.sources.tables import create_local_df


def find_key_violations(stored: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate keys that would exist after appending ``staged`` to ``stored``.

    ``versions`` counts the distinct rows per key, compared on the stored table's columns. To audit
    a single table, pass an empty ``staged`` DataFrame.
    """
    combined = union_all(
        [
            stored.withColumn("stored_rows", F.lit(1)),
            staged.select(*stored.columns, F.lit(1).alias("staged_rows")),
        ]
    )
    counts = [
        total(col_name).alias(col_name) for col_name in ("stored_rows", "staged_rows")
    ]
    return (
        combined.groupBy(*stored.columns)
        .agg(*counts)
        .groupBy(F.col(key).alias("key_value"))
        .agg(*counts, F.count("*").alias("versions"))
        .filter(
            F.isnull("key_value") | (F.col("stored_rows") + F.col("staged_rows") > 1)
        )
    )


def find_orphan_cycles(
    cycles: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Return cycles that reference a deployment or pickup missing from its parent table."""

    def get_keys(tasks: DataFrame, kind: str) -> DataFrame:
        return tasks.select(
            F.col("task_id").alias(f"{kind}_task_id"), F.lit(True).alias(kind)
        )

    has_pickup_id = F.isnotnull("pickup_task_id")
    # Open cycles bypass the pickup join to avoid skew: null keys would all go to one partition.
    joined = union_all(
        [
            cycles.filter(has_pickup_id).join(
                get_keys(pickups, "pickup"), "pickup_task_id", "left"
            ),
            cycles.filter(~has_pickup_id),
        ]
    ).join(get_keys(deployments, "deployment"), "deployment_task_id", "left")
    return joined.select(
        *CYCLE_KEY,
        F.isnull("deployment").alias("missing_deployment"),
        (has_pickup_id & F.isnull("pickup")).alias("missing_pickup"),
    ).filter(F.col("missing_deployment") | F.col("missing_pickup"))


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact row, null and distinct value counts.

    String columns also get an empty string count and a maximum length. All columns share one scan
    and one shuffle, with map-side aggregation of equal values.
    """
    value_cols = {TEXT: "text", TIME: "time", NUMBER: "number"}

    def build_value_struct(field: StructField) -> Column:
        values = (
            (
                F.col(field.name)
                if dtype == field.dataType
                else F.lit(None).cast(dtype)
            ).alias(name)
            for dtype, name in value_cols.items()
        )
        return F.struct(F.lit(field.name).alias("column_name"), *values)

    value_counts = (
        df.select(F.inline(F.array(*map(build_value_struct, df.schema))))
        .groupBy("column_name", *value_cols.values())
        .count()
    )
    names = [(name,) for name in df.columns]
    all_columns = create_local_df(df.sparkSession, names, make_struct(column_name=TEXT))

    row_count = F.col("count")
    is_null = F.isnull("text") & F.isnull("time") & F.isnull("number")
    text_columns = [field.name for field in df.schema if field.dataType == TEXT]
    is_text = F.col("column_name").isin(text_columns)
    return (
        union_all([value_counts, all_columns])
        .groupBy("column_name")
        .agg(
            total(row_count).alias("total_rows"),
            total(F.when(is_null, row_count)).alias("null_rows"),
            F.count_if(~is_null).alias("distinct_values"),
            F.when(is_text, total(F.when(F.col("text") == "", row_count))).alias(
                "empty_rows"
            ),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def compute_arrival_lateness(
    staged: DataFrame, stored: DataFrame, feed: Feed, late_hours: float = 24
) -> DataFrame:
    """Summarize the delay between event time and arrival for the new rows in each day's load.

    ``earliest_event`` indicates how far back results must be recomputed after that load.
    """
    delay = elapsed(feed.event_time, "time_received", HOUR)
    delays = materialize(
        get_rows_to_insert(staged, stored, feed)
        .filter(F.isnotnull(feed.event_time))
        .select(
            utc_date("time_received").alias("received_date"),
            delay.alias("hours"),
            F.lit(1).alias("new_rows"),
            (delay > late_hours).cast("int").alias("late_rows"),
            F.col(feed.event_time).alias("earliest_event"),
        )
    )
    return grouped_quantiles(
        delays,
        ["received_date"],
        "hours",
        {"median_hours": 0.5, "max_hours": 1},
        new_rows=F.sum,
        late_rows=F.sum,
        earliest_event=F.min,
    ).select(
        F.lit(feed.name).alias("feed"),
        "received_date",
        "new_rows",
        "late_rows",
        "median_hours",
        "max_hours",
        "earliest_event",
    )


def summarize_rows_by_vehicle(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the row count, key range and event time range for each vehicle in a base table."""
    return df.groupBy(F.lit(feed.name).alias("table_name"), "vehicle_id").agg(
        F.count("*").alias("vehicle_rows"),
        F.min(feed.key).alias("smallest_key"),
        F.max(feed.key).alias("greatest_key"),
        F.min(feed.event_time).alias("first_event"),
        F.max(feed.event_time).alias("last_event"),
    )
