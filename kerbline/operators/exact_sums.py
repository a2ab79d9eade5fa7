"""Arbitrary-precision sums of rounded amounts, exact for every finite double."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import is_finite

# Bits per digit of a sum. This matches a double's significand, so one spans at most two digits.
_DIGIT_BITS = 53
_BASE = 2**_DIGIT_BITS
_WIDE_DECIMAL = "decimal(38, 0)"


def exact_sums(
    df: DataFrame, keys: Sequence[str], amount_col: str, scale: int
) -> DataFrame:
    """Sum ``amount_col * scale`` per group, rounding each value half away from zero.

    Null and non-finite amounts count as 0. Returns the keys, ``rows`` (the row count), ``total``
    (null if it overflows a long) and ``total_order`` (a sort key that preserves the order of the
    exact totals).
    """
    value = F.when(is_finite(amount_col), F.col(amount_col)).otherwise(0.0)
    position = F.greatest(
        F.floor((F.log2(F.abs(value)) + math.log2(scale)) / _DIGIT_BITS), F.lit(0)
    )
    scaled = value / F.pow(F.lit(2.0), position * _DIGIT_BITS) * scale
    high = F.when(position == 0, F.round(scaled).cast("long")).otherwise(
        F.floor(scaled)
    )
    low = F.when(position == 0, 0).otherwise(((scaled - high) * _BASE).cast("long"))
    sums = F.struct(
        F.sum(high.cast(_WIDE_DECIMAL)).alias("high"),
        F.sum(low.cast(_WIDE_DECIMAL)).alias("low"),
    )
    sums_by_position = F.map_from_entries(F.collect_list(F.struct("place", "sums")))
    totals = (
        df.groupBy(*keys, position.alias("place"))
        .agg(F.count("*").alias("rows"), sums.alias("sums"))
        .groupBy(*keys)
        .agg(F.sum("rows").alias("rows"), sums_by_position.alias("by_place"))
        .withColumn("digits", _propagate_carries(F.col("by_place")))
    )
    digits = F.col("digits")
    lengths = F.transform(
        digits, lambda digit, i: F.when(digit != 0, i + 1).otherwise(1)
    )
    num_digits = F.array_max(lengths)
    big_endian_digits = F.reverse(F.slice(digits, 1, num_digits))
    total = F.when(
        num_digits <= 2, digits[1].cast(_WIDE_DECIMAL) * _BASE + digits[0]
    ).try_cast("long")
    sort_key = F.struct(num_digits * F.signum(big_endian_digits[0]), big_endian_digits)
    return totals.select(
        *keys, "rows", total.alias("total"), sort_key.alias("total_order")
    )


def _propagate_carries(sums_by_position: Column) -> Column:
    """Return balanced (signed) digits, least significant first; the leading one gives the sign."""

    def add_digit(acc: Column, position: Column) -> Column:
        high = F.try_element_at(sums_by_position, position)["high"]
        low = F.try_element_at(sums_by_position, position + 1)["low"]
        value = acc["carry"] + F.zeroifnull(high) + F.zeroifnull(low)
        digit = F.pmod(value + _BASE // 2, F.lit(_BASE)).cast("long") - _BASE // 2
        return make_accumulator(
            F.array_append(acc["digits"], digit), (value - digit) / _BASE
        )

    def make_accumulator(digits: Column, carry: Column) -> Column:
        digits = digits.cast("array<long>")
        carry = carry.cast(_WIDE_DECIMAL)
        return F.struct(digits.alias("digits"), carry.alias("carry"))

    positions = F.sequence(F.lit(0), F.array_max(F.map_keys(sums_by_position)) + 2)
    return F.aggregate(positions, make_accumulator(F.array(), F.lit(0)), add_digit)[
        "digits"
    ]
