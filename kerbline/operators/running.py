"""Skew-resistant running aggregates over ordered groups.

``with_running_aggregates`` returns the same results as ordinary window functions, but no task
processes more than one slice of a skewed group. Each slice is first pre-aggregated to a single
row. These partial aggregates are accumulated into a carryover from the other slices, which is
then merged with the window result within each slice. The table is shuffled once, as it would be
for a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions.numbers import ColumnOrName, as_column
from kerbline.operators.joins import null_safe_join
from kerbline.operators.slices import SLICE_COLUMN, Slices


class Frame(Enum):
    """A window frame relative to the current row, defined as (descending, frame end).

    Forward-looking frames sort in descending order, because Spark evaluates a growing frame
    incrementally but recomputes a shrinking frame for every row.
    """

    BEFORE = (False, -1)
    UP_TO = (False, Window.currentRow)
    FROM = (True, Window.currentRow)
    AFTER = (True, -1)
    WHOLE = (False, Window.unboundedFollowing)

    def __init__(self, descending: bool, end: int) -> None:
        self.descending = descending
        self.end = end

    def window(self, group: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.descending else F.asc
        window_spec = Window.partitionBy(*group).orderBy(*map(direction, order_by))
        return window_spec.rowsBetween(Window.unboundedPreceding, self.end)


@dataclass(frozen=True)
class Aggregate:
    """An aggregate that can be computed per slice and then merged. Null values are ignored.

    Attributes:
        fold: Aggregates input values, or per-slice partial results, over an ordered window.
        merge: Combines the result within the row's slice with the carryover from other slices.
        ordered: Whether ``fold`` is order-sensitive, selecting the value nearest the current row.
        default: The value to return instead of null when there is nothing to aggregate.
    """

    value: Column
    frame: Frame
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    ordered: bool = False
    default: int | None = None

    def of(self, value: ColumnOrName) -> "Aggregate":
        """Return a copy of this aggregate with a different input column."""
        return replace(self, value=as_column(value))

    def of_slice(self, sort_key: Column) -> Column:
        """Return an expression that aggregates a whole slice without requiring sorted input."""
        if not self.ordered:
            return self.fold(self.value)
        nearest_by = F.min_by if self.frame.descending else F.max_by
        return nearest_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def or_default(self, result: Column) -> Column:
        return (
            result if self.default is None else F.coalesce(result, F.lit(self.default))
        )


def sum_of(value: ColumnOrName, frame: Frame) -> Aggregate:
    """Sum the values in the frame, defaulting to 0 if there are none."""
    return Aggregate(as_column(value), frame, F.sum, _null_safe_add, default=0)


def running_count(frame: Frame) -> Aggregate:
    """Count the rows in the frame. Over ``Frame.UP_TO`` this is the 1-based row number."""
    return sum_of(F.lit(1), frame)


def min_of(value: ColumnOrName, frame: Frame) -> Aggregate:
    return Aggregate(as_column(value), frame, F.min, F.least)


def max_of(value: ColumnOrName, frame: Frame) -> Aggregate:
    return Aggregate(as_column(value), frame, F.max, F.greatest)


def nearest(value: ColumnOrName, frame: Frame) -> Aggregate:
    """Select the nearest non-null value: lag over ``Frame.BEFORE``, lead over ``Frame.AFTER``."""
    if frame is Frame.WHOLE:
        raise ValueError("The nearest value needs a frame with a direction")
    return Aggregate(as_column(value), frame, _last_non_null, F.coalesce, ordered=True)


def with_running_aggregates(
    rows: DataFrame,
    slices: Slices,
    subgroup_keys: Sequence[str] = (),
    /,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add a column for each aggregate, using the grouping and ordering defined by ``slices``.

    Args:
        rows: The input, which is scanned twice if any group is skewed; see ``Slices.settle``.
        slices: The grouping keys, sort order (ascending, nulls first) and split points.
        subgroup_keys: Additional grouping keys. Each subgroup must be contiguous in sort order.
        aggregates: The aggregates to compute, keyed by output column name.
    """
    group = [*slices.keys, *subgroup_keys]
    if slices.cuts is None:
        results = {
            name: _aggregate_over_window(agg, group, slices.order)
            for name, agg in aggregates.items()
        }
        return _with_aggregate_columns(rows, aggregates, results)

    carryovers = _compute_carryovers(
        _aggregate_slices(rows, slices, subgroup_keys, aggregates), group, aggregates
    )
    joined_df = null_safe_join(
        slices.label(rows), F.broadcast(carryovers), [*group, SLICE_COLUMN], "left"
    )
    results = {
        name: agg.merge(
            _aggregate_over_window(agg, [*group, SLICE_COLUMN], slices.order),
            F.col(_carry_column_name(name)),
        )
        for name, agg in aggregates.items()
    }
    return _with_aggregate_columns(joined_df, aggregates, results).drop(
        SLICE_COLUMN, *map(_carry_column_name, aggregates)
    )


def calendar_window(
    time_column: str, frame: Frame = Frame.UP_TO, group: Sequence[str] = ()
) -> WindowSpec:
    """Return a plain window for totals with at most one row per time bucket in each group.

    Group size is bounded by the time range regardless of fleet size, so no slicing is needed.
    """
    return frame.window(group, [time_column])


def _aggregate_slices(
    rows: DataFrame,
    slices: Slices,
    subgroup_keys: Sequence[str],
    aggregates: dict[str, Aggregate],
) -> DataFrame:
    """Compute partial aggregates for groups spanning multiple slices, at most two rows per slice."""
    group = [*slices.keys, *subgroup_keys]
    sort_key = F.struct(*slices.order)

    def aggregate_by_slice(df: DataFrame) -> DataFrame:
        return (
            slices.label(df)
            .filter(F.isnotnull(SLICE_COLUMN))
            .groupBy(*group, SLICE_COLUMN)
            .agg(
                *(
                    agg.of_slice(sort_key).alias(_carry_column_name(name))
                    for name, agg in aggregates.items()
                )
            )
        )

    if subgroup_keys:
        # Only the first and last subgroups in a slice can cross a slice boundary.
        is_split = F.count("*").over(Window.partitionBy(*group)) > 1
        return (
            aggregate_by_slice(rows)
            .withColumn("_split", is_split)
            .filter("_split")
            .drop("_split")
        )
    # Filtering out rows with only null values avoids a second scan of an as-of join's left side.
    has_value = reduce(or_, (agg.value.isNotNull() for agg in aggregates.values()))
    partials = aggregate_by_slice(rows.filter(has_value))
    return null_safe_join(slices.listed(), partials, [*group, SLICE_COLUMN], "left")


def _compute_carryovers(
    partials: DataFrame, group: list[str], aggregates: dict[str, Aggregate]
) -> DataFrame:
    """For each slice, combine the partial aggregates of the group's other slices in the frame."""

    def build_carryover(name: str, agg: Aggregate) -> Column:
        def aggregate_partials(frame: Frame) -> Column:
            return agg.fold(F.col(_carry_column_name(name))).over(
                frame.window(group, [SLICE_COLUMN])
            )

        if agg.frame is Frame.WHOLE:
            return agg.merge(
                aggregate_partials(Frame.BEFORE), aggregate_partials(Frame.AFTER)
            )
        return aggregate_partials(Frame.AFTER if agg.frame.descending else Frame.BEFORE)

    return partials.withColumns(
        {
            _carry_column_name(name): build_carryover(name, agg)
            for name, agg in aggregates.items()
        }
    )


def _aggregate_over_window(
    aggregate: Aggregate, group: Sequence[str], order_by: Sequence[str]
) -> Column:
    return aggregate.fold(aggregate.value).over(aggregate.frame.window(group, order_by))


def _with_aggregate_columns(
    rows: DataFrame, aggregates: dict[str, Aggregate], results: dict[str, Column]
) -> DataFrame:
    return rows.withColumns(
        {name: aggregates[name].or_default(result) for name, result in results.items()}
    )


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _null_safe_add(one: Column, other: Column) -> Column:
    return F.coalesce(one + other, one, other)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
