"""Joins and set operations on named key columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.runtime.scratch import materialize_with_metrics

# Maximum number of key values worth inlining in an IN predicate.
MAX_PUSHDOWN_KEYS = 100


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


class KeyFilter:
    """A filter that restricts DataFrames to a set of key values, which may include null.

    Small sets become a predicate, which unlike a join is pushed down to the scan, so most of a
    table sorted by the key can be skipped.
    """

    def __init__(self, keys_df: DataFrame, key: str) -> None:
        self._key, self._listed = key, None
        self._values, (count,) = materialize_with_metrics(
            keys_df.select(key).distinct(), F.count("*")
        )
        if count <= MAX_PUSHDOWN_KEYS:
            self._listed = [value for (value,) in self._values.collect()]

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set."""
        if self._listed is None:
            return null_safe_join(df, self._values, [self._key], "left_semi")
        return self.prune(df)

    def prune(self, df: DataFrame) -> DataFrame:
        """Filter by key without a join, or return all rows if the set is too large to inline."""
        if self._listed is None:
            return df
        matches_key = F.col(self._key).isin(
            [value for value in self._listed if value is not None]
        )
        return df.filter(
            matches_key | F.isnull(self._key) if None in self._listed else matches_key
        )


def filter_new_rows(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in ``existing_df``.

    An anti join can only broadcast its right side, so on its own it would shuffle every existing
    key even for a tiny batch. Semi joining the existing keys to the batch's keys first lets Spark
    broadcast a small batch and scan the table without shuffling it.

    Args:
        among: A table that is cheaper to read than ``batch_df`` and contains all of its keys.
    """
    candidate_keys = (batch_df if among is None else among).select(*keys)
    existing_keys = existing_df.select(*keys).join(
        candidate_keys.distinct(), list(keys), "left_semi"
    )
    return batch_df.join(existing_keys, list(keys), "left_anti").select(
        *batch_df.columns
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes from ``old`` to ``new``, with a ``change_type`` of "insert" or "delete".

    Rows are compared null-safely on all columns of ``new``. Neither input may contain duplicates.
    """
    signed_df = new.withColumn("_sign", F.lit(1)).union(
        old.select(*new.columns, F.lit(-1))
    )
    net_change = F.col("_balance")
    return (
        signed_df.groupBy(*new.columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter(net_change != 0)
        .select(
            F.when(net_change > 0, "insert").otherwise("delete").alias("change_type"),
            *new.columns,
        )
    )
