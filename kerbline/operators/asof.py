"""As-of join: match each row to the nearest preceding or following row of another table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import union_all
from kerbline.operators.running import Frame, nearest, with_running_aggregates
from kerbline.operators.slices import Slices

_TIMELINE_ORDER = ("_time", "_turn", "_id")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str],
    left_on: tuple[str, str],
    right_on: tuple[str, str],
    forward: bool = False,
    strict: bool = False,
    slices: Slices | None = None,
) -> DataFrame:
    """Left join each row to the previous (or next) right row in time with the same keys.

    Both tables are unioned into one timeline per key, and right rows are forward- or back-filled
    along it. This costs one shuffle and sort, generates no candidate pairs, and slices skewed keys.
    Null keys and null timestamps never match.

    Args:
        left_on: The left table's time column, and a string id column for slicing equal timestamps.
        right_on: The same for the right table. Its id also breaks ties: a forward join picks the
            smallest, a backward join the largest.
        forward: Match the next right row rather than the previous one.
        strict: Exclude right rows with exactly the same timestamp.
        slices: Precomputed slice boundaries for the skewed keys, by time and id.
    """
    # At equal timestamps, the side that sorts first is visible only to a backward lookup.
    right_tiebreak = int(forward != strict)
    payload_cols = [name for name in right.columns if name not in keys]
    right_events = right.dropna(subset=[*keys, right_on[0]]).select(
        *keys,
        *_place(right_on, right_tiebreak),
        F.struct(*payload_cols).alias("_target"),
    )
    timeline = union_all(
        [left.select("*", *_place(left_on, 1 - right_tiebreak)), right_events]
    )

    if slices is None:
        slices = Slices.measure(timeline, keys, _TIMELINE_ORDER)
    else:
        slices = slices.ordered_by(
            *_TIMELINE_ORDER, fill={"_turn": F.lit(1 - right_tiebreak)}
        )
    nearest_right = nearest("_target", Frame.FROM if forward else Frame.UP_TO)
    match = F.when(F.isnotnull("_time"), F.col("_match"))
    return (
        with_running_aggregates(timeline, slices, _match=nearest_right)
        .filter(F.col("_turn") != right_tiebreak)
        .select(*left.columns, *(match[name].alias(name) for name in payload_cols))
    )


def _place(on: tuple[str, str], tiebreak: int) -> list[Column]:
    time_col, id_col = on
    return [
        F.col(time_col).alias("_time"),
        F.lit(tiebreak).alias("_turn"),
        F.col(id_col).alias("_id"),
    ]
