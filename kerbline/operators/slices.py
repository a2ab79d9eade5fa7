"""Mitigate data skew by splitting large groups into slices that can be processed in parallel.

Fleet data is skewed: many units report the same default vehicle id, and a few QR codes get most
of the requests. A window or join on such a hot key would send much of the table to one task.
``Slices`` detects hot keys by sampling and range-partitions their rows into slices of similar
size. Other keys are not split, and a table without hot keys uses a plain window or join.

Sampling affects only how work is distributed. Results do not depend on the split points.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.joins import null_safe_join
from kerbline.runtime.scratch import materialize
from kerbline.runtime.sizes import fits_broadcast, is_tiny

SLICE_COLUMN = "_slice"

# Overrides the number of rows per slice. If unset, it is chosen per table within the limits below.
SLICE_ROWS_SETTING = "spark.kerbline.sliceRows"
MIN_SLICE_ROWS = 10_000
MAX_SLICE_ROWS = 1_000_000

# A group is split as skewed once it fills this many slices, normally one shuffle partition.
SLICES_PER_PARTITION = 4

# Slice size is increased to stay within this limit, which bounds the sample and broadcast sizes.
MAX_SPLIT_POINTS = 65_536
SAMPLES_PER_SLICE = 32

# Tables up to this size are not sliced, since a single task can process them quickly.
SMALL_TABLE_ROWS = 160_000


@dataclass(frozen=True)
class Slices:
    """Split points that range-partition the skewed groups of a table.

    Attributes:
        keys: The grouping columns. Null is treated as a regular key value.
        order: The sort columns within a group. Rows with equal sort keys share a slice, so the
            last column should be an id.
        cuts: One row per skewed group, with its sorted split points in ``_cuts``; None if no
            group is skewed.
        most_cuts: The maximum number of split points in any group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        count_rows: Callable[[], int] | None = None,
    ) -> "Slices":
        """Compute split points from a count and sample of ``df``, reading only the given columns.

        The result also applies to any DataFrame derived from ``df`` that retains these columns,
        so sample the stored table rather than one that is expensive to compute.

        Args:
            count_rows: Returns the row count used to size the slices. Defaults to counting ``df``.
        """
        keys_df = df.select(*keys, *order_by)
        slice_size = _rows_per_slice(keys_df, count_rows or keys_df.count)
        if slice_size is None:
            return cls(keys, order_by)
        stride = min(SAMPLES_PER_SLICE, slice_size)
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        split_points = (
            keys_df.sample(stride / slice_size, seed=0)
            .withColumn("_is_cut", row_number % stride == 0)
            .filter("_is_cut")
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("_cuts"))
            .filter(F.array_size("_cuts") >= SLICES_PER_PARTITION)
        )
        arrow_table = split_points.toArrow()
        if not arrow_table.num_rows:
            return cls(keys, order_by)
        max_splits = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
        return cls(
            keys,
            order_by,
            df.sparkSession.createDataFrame(arrow_table, split_points.schema),
            max_splits,
        )

    def part(self, key_value: str) -> "Slices":
        """Return the slices for one value of the first key, so one pass can sample several tables."""
        first_key, *keys = self.keys
        if (
            self.cuts is None
            or (
                split_points := self.cuts.filter(F.col(first_key) == key_value)
            ).isEmpty()
        ):
            return Slices(keys, self.order)
        return replace(self, keys=keys, cuts=split_points.drop(first_key))

    def ordered_by(
        self, *order_by: str, fill: Mapping[str, Column] | None = None
    ) -> "Slices":
        """Rename the sort columns so another table can reuse the split points without sampling.

        Args:
            fill: A value for each new sort column that has no counterpart in the split points.
        """
        if self.cuts is None:
            return Slices(self.keys, order_by)
        fill_values = dict(fill or {})
        mapped_columns = [name for name in order_by if name not in fill_values]
        old_names = dict(zip(mapped_columns, self.order, strict=True))

        def rename_fields(split_point: Column) -> Column:
            values = fill_values | {
                name: split_point[old] for name, old in old_names.items()
            }
            return F.struct(*(values[name].alias(name) for name in order_by))

        split_points = self.cuts.withColumn(
            "_cuts", F.transform("_cuts", rename_fields)
        )
        return replace(self, order=order_by, cuts=split_points)

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: the 0-based slice id in skewed groups, or null in other groups."""
        labelled_df = self._with_cuts(df).withColumn(
            SLICE_COLUMN, F.when(F.isnotnull("_cuts"), 0)
        )
        # Binary search, one bit at a time, for the number of split points at or before the row.
        slice_id = F.col(SLICE_COLUMN)
        sort_key = F.struct(*self.order)
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_id = slice_id + (1 << bit)
            should_advance = F.get("_cuts", candidate_id - 1) <= sort_key
            labelled_df = labelled_df.withColumn(
                SLICE_COLUMN, F.when(should_advance, candidate_id).otherwise(slice_id)
            )
        # The generator is an optimization barrier. Without it, a filter or join on the slice id
        # would make the optimizer inline the steps, tripling the expression size at each step.
        return labelled_df.select(
            *df.columns, F.explode(F.array(slice_id)).alias(SLICE_COLUMN)
        )

    def listed(self) -> DataFrame:
        """Return one row per slice of each skewed group."""
        return self.cuts.select(*self.keys, _explode_slice_ids())

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner or left equi-join, salting the hot keys of ``df`` by slice id.

        Only the lookup rows for hot keys are replicated, once per slice.
        """
        if self.cuts is None:
            return df.join(lookup_df, list(self.keys), how)
        replicated_df = self._with_cuts(lookup_df).select(
            *lookup_df.columns, _explode_slice_ids()
        )
        salted_df = self.label(df).withColumn(
            SLICE_COLUMN, _coalesce_to_zero(F.col(SLICE_COLUMN))
        )
        return salted_df.join(replicated_df, [*self.keys, SLICE_COLUMN], how).drop(
            SLICE_COLUMN
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive ``df`` if there are split points.

        In that case ``with_running_aggregates`` scans its input twice.
        """
        return df if self.cuts is None else materialize(df)

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, F.broadcast(self.cuts), self.keys, "left")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    split_by: Sequence[str],
    like: DataFrame | Slices | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join where ``df`` may be skewed on the join key.

    If the lookup is within the session's broadcast threshold, Spark is left to broadcast it, so
    ``df`` is not shuffled. Otherwise, the hot keys are salted.

    Args:
        split_by: Columns that distinguish rows with the same join key.
        like: A DataFrame with a key distribution similar to ``df`` that is cheaper to sample, or
            slices already computed from one.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, how)
    if isinstance(like, Slices):
        return like.ordered_by(*split_by).join(df, lookup_df, how)
    return Slices.measure(df if like is None else like, join_keys, split_by).join(
        df, lookup_df, how
    )


def _rows_per_slice(df: DataFrame, count_rows: Callable[[], int]) -> int | None:
    """Return the target number of rows per slice, or None if the table is too small to slice."""
    conf = df.sparkSession.conf
    configured_size = int(conf.get(SLICE_ROWS_SETTING, None) or 0)
    if not configured_size and is_tiny(df):
        return None
    row_count = count_rows()
    if row_count <= (configured_size * SLICES_PER_PARTITION or SMALL_TABLE_ROWS):
        return None
    if configured_size:
        return max(configured_size, row_count // MAX_SPLIT_POINTS)
    target_size = (
        row_count
        // int(conf.get("spark.sql.shuffle.partitions"))
        // SLICES_PER_PARTITION
    )
    return max(
        min(target_size, MAX_SLICE_ROWS), MIN_SLICE_ROWS, row_count // MAX_SPLIT_POINTS
    )


def _explode_slice_ids() -> Column:
    return F.explode(
        F.sequence(F.lit(0), _coalesce_to_zero(F.array_size("_cuts")))
    ).alias(SLICE_COLUMN)


def _coalesce_to_zero(slice_id: Column) -> Column:
    return F.coalesce(slice_id, F.lit(0))
