"""Exact quantiles for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.running import Frame, with_running_aggregates, sum_of
from kerbline.operators.slices import Slices


def grouped_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    /,
    **extra_aggs: Callable[[str], Column],
) -> DataFrame:
    """Return one row per group with exact quantiles of its non-null values, or null if it has none.

    Spark's ``percentile`` holds all of a group's values in one task's memory. This function counts
    each distinct value first, then finds the required ranks with a sliced running sum of the counts.

    Args:
        quantiles: Maps each output column name to its probability q. Values are interpolated
            linearly at zero-based position q * (n - 1) of the sorted values.
        extra_aggs: Other columns to aggregate in the same pass, by ``F.sum``, ``F.min`` or ``F.max``.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in extra_aggs.items()]
    slices = Slices.measure(rows, keys, [value_col])
    value_counts = rows.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("_copies"), *agg_exprs
    )
    ranked_df = with_running_aggregates(
        slices.settle(value_counts),
        slices,
        _smaller=sum_of("_copies", Frame.BEFORE),
        _values=sum_of("_copies", Frame.WHOLE),
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("_smaller") <= rank, F.col(value_col)))

    def interpolate_quantile(q: float) -> Column:
        position = (F.col("_values") - 1) * float(q)
        lower = value_at_rank(F.floor(position))
        upper = value_at_rank(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked_df.groupBy(*keys).agg(
        *agg_exprs,
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )
