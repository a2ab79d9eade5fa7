"""Test the generic operators against plain Python, both unsliced and with very small slices."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.operators.asof import asof_join
from kerbline.operators.components import connected_components
from kerbline.operators.joins import diff_rows
from kerbline.operators.quantiles import grouped_quantiles
from kerbline.operators.ranking import with_sequential_ids
from kerbline.operators.running import (
    Frame,
    max_of,
    min_of,
    nearest,
    with_running_aggregates,
    sum_of,
)
from kerbline.operators.slices import SLICE_COLUMN, SLICE_ROWS_SETTING, Slices
from tests.support.tables import sort_rows, collect_rows

SCHEMA = "key string, time int, id string, value int"


@pytest.fixture(params=["spark", "slicing_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def random_rows(seed, size=120):
    """Generate rows with a hot key, a null key, tied and null times, and mostly null values."""
    choice = random.Random(seed).choice
    keys = ["hot", "hot", "hot", None, None, "a", "b"]
    times = [None, *range(12)]
    values = [None] * 12 + list(range(-3, 6))
    return [
        (choice(keys), choice(times), f"{i:03d}", choice(values)) for i in range(size)
    ]


def values_in_frame(rows, row, frame, group_key):
    """Return the non-null values in a row's window frame, with the nearest value last."""
    group = sort_rows(other for other in rows if group_key(other) == group_key(row))
    group = group[::-1] if frame.descending else group
    frame_rows = (
        group if frame is Frame.WHOLE else group[: group.index(row) + frame.end + 1]
    )
    return [value for *_, value in frame_rows if value is not None]


@pytest.mark.parametrize("within", [[], ["is_late"]], ids=["whole groups", "runs"])
def test_running_aggregates(session, within):
    reference_fns = {
        sum_of: sum,
        min_of: lambda values: min(values, default=None),
        max_of: lambda values: max(values, default=None),
        nearest: lambda values: values[-1] if values else None,
    }
    cases = [
        case
        for case in itertools.product(reference_fns, Frame)
        if case != (nearest, Frame.WHOLE)
    ]
    rows = random_rows(1)

    def group_key(row):
        return row[0], bool(within) and row[1] is not None and row[1] > 6

    df = session.createDataFrame(rows, SCHEMA)
    df = df.withColumn("is_late", F.when(F.col("time") > 6, True))
    aggregates = {f"c{i}": agg("value", frame) for i, (agg, frame) in enumerate(cases)}
    result = with_running_aggregates(
        df, Slices.measure(df, ["key"], ["time", "id"]), within, **aggregates
    )
    assert collect_rows(result.drop("is_late")) == sort_rows(
        (
            *row,
            *(
                reference_fns[agg](values_in_frame(rows, row, frame, group_key))
                for agg, frame in cases
            ),
        )
        for row in rows
    )


def test_nearest_requires_directional_frame():
    with pytest.raises(ValueError, match="direction"):
        nearest("value", Frame.WHOLE)


@pytest.mark.parametrize("strict", [False, True], ids=["inclusive", "strict"])
@pytest.mark.parametrize("forward", [False, True], ids=["back", "forward"])
def test_asof_join(session, forward, strict):
    left = random_rows(2)
    right = random_rows(3, size=40)

    def find_nearest_match(key, time):
        candidates = [
            (right_time, right_id)
            for right_key, right_time, right_id, _ in right
            if None not in (key, time, right_time)
            and right_key == key
            and (right_time - time) * (1 if forward else -1) >= strict
        ]
        return (min if forward else max)(candidates, default=(None, None))

    joined_df = asof_join(
        session.createDataFrame(left, SCHEMA),
        session.createDataFrame(
            [row[:3] for row in right], "key string, since int, found string"
        ),
        keys=["key"],
        left_on=("time", "id"),
        right_on=("since", "found"),
        forward=forward,
        strict=strict,
    )
    assert collect_rows(joined_df) == sort_rows(
        (*row, *find_nearest_match(*row[:2])) for row in left
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(slicing_spark, how):
    df = slicing_spark.createDataFrame(random_rows(4), SCHEMA)
    lookup_df = slicing_spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("absent", 5)],
        "key string, label int",
    )
    slices = Slices.measure(df, ["key"], ["id"])
    assert slices.cuts is not None
    assert collect_rows(slices.join(df, lookup_df, how)) == collect_rows(
        df.join(lookup_df, "key", how)
    )


def test_default_slicing_splits_only_hot_keys_into_balanced_slices(spark):
    is_hot = F.col("id") % 3 == 0
    df = spark.range(1_200_000).select(
        F.when(~is_hot, F.col("id") % 5000).alias("key"), F.lit(0).alias("time"), "id"
    )
    slices = Slices.measure(df, ["key"], ["time", "id"])
    slice_sizes = dict(collect_rows(slices.label(df).groupBy(SLICE_COLUMN).count()))
    assert slice_sizes.pop(None) == 800_000
    assert max(slice_sizes.values()) < 1_200_000 / 16


def test_running_aggregates_scale_to_thousands_of_slices(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "2")
    df = session.range(20_000).withColumn("key", F.col("id") < 0)
    slices = Slices.measure(df, ["key"], ["id"])
    totals_df = with_running_aggregates(df, slices, total=sum_of("id", Frame.UP_TO))
    assert slices.most_cuts == 10_000
    assert totals_df.filter(
        F.col("total") != F.col("id") * (F.col("id") + 1) / 2
    ).isEmpty()


def test_quantiles_are_exact(session):
    rows = [
        *random_rows(5, size=300),
        ("no values", 1, "x", None),
        ("one value", 1, "y", 7),
    ]
    quantiles = {"least": 0, "median": 0.5, "p90": 0.9, "greatest": 1}
    df = session.createDataFrame(rows, SCHEMA).withColumn("rows", F.lit(1))
    result = collect_rows(
        grouped_quantiles(df, ["key"], "value", quantiles, rows=F.sum)
    )
    assert {key: count for key, count, *_ in result} == Counter(key for key, *_ in rows)
    for key, _, *actual in result:
        values = [row[3] for row in rows if row[0] == key and row[3] is not None]
        expected = (
            np.quantile(values, list(quantiles.values())).tolist()
            if values
            else [None] * 4
        )
        assert actual == pytest.approx(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain_nodes = random.Random(6).sample(range(300), 300)
    star = [(1400, leaf) for leaf in range(1000, 1100)]
    cycles = [(2001, 2002), (2002, 2000), (2000, 2001), (2000, 2001), (3000, 3000)]
    edges = spark.createDataFrame(
        [*itertools.pairwise(chain_nodes), *star, *cycles], "a int, b int"
    )
    assert dict(collect_rows(connected_components(edges, "a", "b"))) == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(1001, 1100), 1400], 1000),
        **dict.fromkeys([2001, 2002], 2000),
    }


def test_sequential_ids_are_consecutive_across_partitions(spark):
    df = spark.range(0, 100, numPartitions=7).filter("id < 20 OR id > 60")
    ids = collect_rows(with_sequential_ids(df, "number", after=41), "number")
    assert ids == [(number,) for number in range(42, 42 + 59)]


def test_diff_rows_treats_nulls_as_equal(spark):
    old_df = spark.createDataFrame(
        [("a", None), ("b", None), (None, 1)], "key string, value int"
    )
    new_df = spark.createDataFrame(
        [("a", None), ("b", 2), (None, 1)], "key string, value int"
    )
    assert collect_rows(diff_rows(old_df, new_df)) == [
        ("delete", "b", None),
        ("insert", "b", 2),
    ]
