"""Numeric expressions for exact arithmetic and safe handling of null and non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division without casting to double."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); propagate nulls."""
    return F.abs(value) < float("inf")


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def float_text(value: Column) -> Column:
    """Format a double as Python does: ``0.0005``, ``12000000.0``, ``1e-05``, ``nan``, ``-inf``.

    Spark's string cast gives the same digits, but switches to scientific notation sooner and
    formats the exponent differently.
    """
    text, abs_val = value.cast("string"), F.abs(value)
    fixed_point = text.cast("decimal(38, 21)").cast("string")
    mantissa = F.regexp_replace(text, r"(\.0)?E.*", "")
    exponent = F.substring_index(text, "E", -1).cast("int")
    return (
        F.when(F.isnan(value), "nan")
        .when(~text.contains("E"), F.replace(text, F.lit("Infinity"), F.lit("inf")))
        .when(
            (abs_val >= 1e-4) & (abs_val < 1e16),
            F.regexp_replace(fixed_point, r"(?<=\d)0+$", ""),
        )
        .when(value.isNotNull(), F.format_string("%se%+03d", mantissa, exponent))
    )
