"""Correctness tests for very large amounts and fleets that span many grid cells."""

import math
import random
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from kerbline.analytics.revenue import get_top_vehicles_weekly
from kerbline.models.unusual_rides import score_unusual_rides
from kerbline.schemas import PICKUP_SCHEMA, RIDE_SCHEMA
from kerbline.sources.tables import create_local_df
from tests.support.tables import ride, collect_rows

AMOUNTS = [
    0.0,
    0.125,
    1.0,
    5.0,
    2**53 / 100,
    9e16,
    9.3e16,
    1e27,
    3e27,
    2.0**106 / 100,
    1.7e308,
]


def cents(amount):
    """Convert to cents at double precision without overflow, rounding half away from zero."""
    if amount is None or not math.isfinite(amount):
        return 0
    magnitude = math.floor(Fraction(abs(amount) / 128 * 100) * 128 + Fraction(1, 2))
    return -magnitude if amount < 0 else magnitude


def test_weekly_totals_are_exact_and_ranked_despite_long_overflow(spark):
    rng, totals = random.Random(0), defaultdict(int)
    choices = [*AMOUNTS, *(-amount for amount in AMOUNTS), None, math.nan, math.inf]
    amounts_by_vehicle = [[1e27, 1.0], [1e27], [1e27, -1e27, 5.0], [1.7e308] * 3]
    amounts_by_vehicle += [
        rng.choices(choices, k=rng.randint(1, 5)) for _ in range(400)
    ]
    rows = []
    for vehicle, amounts in enumerate(amounts_by_vehicle):
        totals[str(vehicle)] = sum(map(cents, amounts))
        rows += [
            ride(f"{vehicle}-{i}", str(vehicle), 1, 2, amount)
            for i, amount in enumerate(amounts)
        ]

    result_df = get_top_vehicles_weekly(
        create_local_df(spark, rows, RIDE_SCHEMA),
        create_local_df(spark, [], PICKUP_SCHEMA),
        n=999,
    )
    expected_ranking = sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))
    assert collect_rows(result_df, "week_rank", "vehicle_id", "revenue_cents") == [
        (rank, vehicle, total if -(2**63) <= total < 2**63 else None)
        for rank, (vehicle, total) in enumerate(expected_ranking, 1)
    ]


def test_only_isolated_location_is_anomalous_in_large_uniform_grid(spark):
    row_id, num_cells = F.col("id"), 400_000
    lat = F.when(row_id < 0, -40.0).otherwise(
        (F.floor(row_id % num_cells / 500) + 1000.5) / 100
    )
    lng = (row_id % 500 + 0.5) / 100
    columns = [row_id, F.lit("v"), F.lit(0), F.lit(600), lat, lng, lat, lng, F.lit(3)]
    rides = spark.range(-1, 3 * num_cells).select(
        *(
            col.cast(field.dataType).alias(field.name)
            for col, field in zip(columns, RIDE_SCHEMA)
        )
    )
    outliers_df = score_unusual_rides(rides).filter(F.col("place_surprise") != 0)
    assert collect_rows(outliers_df, "ride_id", "main_factor") == [("-1", "place")]
