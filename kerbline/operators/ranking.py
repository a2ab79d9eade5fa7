"""Top-N selection per group and sequential row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import ColumnOrName
from kerbline.runtime.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies this limit on both sides of the shuffle (for ``n`` up to 1,000), so even the
    largest group shuffles at most ``n`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, never mixing values from different rows."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_sequential_ids(df: DataFrame, id_col: str, after: int = 0) -> DataFrame:
    """Add consecutive ids starting at ``after + 1``, in no particular order.

    Each partition numbers its own rows, and only the partition sizes are shuffled. The rows are
    materialized in between so that a task retry cannot change the ids.
    """
    indexed_df = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("_partition", F.shiftright("_place", _ROW_BITS))
    partition_sizes = indexed_df.groupBy("_partition").count()
    rows_before = F.sum("count").over(Window.orderBy("_partition")) - F.col("count")
    offsets = partition_sizes.select("_partition", rows_before.alias("_offset"))
    index_in_partition = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.join(F.broadcast(offsets), "_partition").select(
        *df.columns, (F.col("_offset") + index_in_partition + (after + 1)).alias(id_col)
    )
