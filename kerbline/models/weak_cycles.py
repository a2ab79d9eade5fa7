"""Predict at deployment time which cycles will end with too few rides to fill a report."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import DAY, HOUR, elapsed
from kerbline.operators.joins import union_all
from kerbline.operators.running import (
    Frame,
    running_count,
    max_of,
    with_running_aggregates,
    sum_of,
)
from kerbline.operators.slices import Slices
from kerbline.plans.holding import summarize_cycles
from kerbline.plans.report import MAX_REPORT_ITEMS
from kerbline.runtime.scratch import materialize

# Event types in tie-break order. Cycles sort first, so their history excludes simultaneous events.
_CYCLE, _RIDE, _PICKUP = range(3)


def predict_weak_cycles(
    rides: DataFrame, deployments: DataFrame, pickups: DataFrame, split_time: datetime
) -> DataFrame:
    """Return ``is_weak`` and its probability for closed cycles started at or after ``split_time``.

    A logistic regression is trained on cycles closed before ``split_time``. To avoid leakage, its
    features use only what a crew would know: the deployment time and the vehicle's earlier events.
    """
    cycles = (
        summarize_cycles(rides, deployments, pickups, rides=running_count(Frame.FROM))
        .filter(F.isnotnull("time_pickup"))
        .withColumn("is_weak", F.col("rides") < MAX_REPORT_ITEMS)
    )
    examples = materialize(_with_vehicle_history(materialize(cycles), rides, pickups))
    score = _fit_logistic_regression(
        examples.filter(F.col("time_pickup") < split_time), _feature_columns()
    )
    return examples.filter(F.col("time_deployment") >= split_time).select(
        "deployment_task_id", "vehicle_id", "is_weak", score.alias("weak_score")
    )


def _with_vehicle_history(
    cycles: DataFrame, rides: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Add the counts and latest timestamps of the vehicle's rides and pickups before each cycle."""

    def to_events(
        df: DataFrame, event_type: int, time_col: str, id_col: str, *extra_cols: str
    ) -> DataFrame:
        sort_cols = (
            F.col(time_col).alias("time"),
            F.lit(event_type).alias("turn"),
            F.col(id_col).alias("id"),
        )
        return df.dropna(subset=["vehicle_id", time_col]).select(
            "vehicle_id", *sort_cols, *extra_cols
        )

    cycle_cols = ["deployment_task_id", "time_deployment", "time_pickup", "is_weak"]
    timeline = union_all(
        [
            to_events(
                cycles, _CYCLE, "time_deployment", "deployment_task_id", *cycle_cols
            ),
            to_events(rides, _RIDE, "time_ride_start", "ride_id"),
            to_events(pickups, _PICKUP, "time_task_created", "task_id"),
        ]
    )
    is_ride = F.col("turn") == _RIDE
    is_pickup = F.col("turn") == _PICKUP
    return with_running_aggregates(
        timeline,
        Slices.measure(timeline, ["vehicle_id"], ["time", "turn", "id"]),
        rides_before=sum_of(is_ride.cast("int"), Frame.BEFORE),
        pickups_before=sum_of(is_pickup.cast("int"), Frame.BEFORE),
        last_ride=max_of(F.when(is_ride, F.col("time")), Frame.BEFORE),
        last_pickup=max_of(F.when(is_pickup, F.col("time")), Frame.BEFORE),
    ).filter(F.col("turn") == _CYCLE)


def _feature_columns() -> list[Column]:
    def log_hours_since(time_col: str) -> Column:
        return F.coalesce(
            F.log1p(elapsed(time_col, "time_deployment", HOUR)), F.lit(0.0)
        )

    def encode_cyclical_time(period: int) -> list[Column]:
        angle = F.unix_micros("time_deployment") % period * (math.tau / period)
        return [F.sin(angle), F.cos(angle)]

    log_rides_per_cycle = F.log(
        (F.col("rides_before") + 1) / (F.col("pickups_before") + 1)
    )
    inverse_cycle_count = 1 / (F.col("pickups_before") + 1)
    return [
        log_rides_per_cycle,
        inverse_cycle_count,
        log_rides_per_cycle * inverse_cycle_count,
        log_hours_since("last_ride"),
        log_hours_since("last_pickup"),
        *encode_cyclical_time(DAY),
        *encode_cyclical_time(7 * DAY),
    ]


def _fit_logistic_regression(training: DataFrame, features: list[Column]) -> Column:
    """Fit the model and return the weak-cycle probability as a column expression.

    Falls back to the smoothed base rate unless the training data contains both classes.
    """
    cycle_count, weak_count = training.agg(F.count("*"), F.count_if("is_weak")).first()
    if weak_count in (0, cycle_count):
        return F.lit((weak_count + 1) / (cycle_count + 2))
    labelled_df = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("is_weak").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=30).fit(labelled_df)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (feature * weight for feature, weight in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
