"""Numeric helpers shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, rint, try_divide, when

# Multiples of 1/_QUANTIZATION_SCALE between -1 and 1 sum exactly in double precision.
_QUANTIZATION_SCALE = float(2**26)


def double_sql(value: float | None) -> str:
    """Format a double as SQL without losing precision. Wide expressions are much faster to build as SQL strings."""
    return "double(NULL)" if value is None else f"double('{value}')"


def double_array_sql(values: Iterable[float]) -> str:
    return f"CAST(array({', '.join(map(double_sql, values))}) AS array<double>)"


def nan_to_null(column: str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return expr(f"nanvl(`{column}`, NULL)")


def is_finite(value: Column | str) -> Column:
    return F.abs(value) < float("inf")


def replace_zero_with_one(value: Column) -> Column:
    """Replace 0 with 1 so that a value such as a room count, deviation or scale is safe to divide by."""
    return when(value == 0, 1.0).otherwise(value)


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even, and scaling back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def deterministic_sum(column: str) -> Column:
    """Return a sum that is independent of the order in which partitions are aggregated.

    A floating-point sum can differ in its last bit between runs, which is enough to change a tree
    split. Each value is decomposed into an integer part and two 26-bit fractional parts, which are
    summed separately without rounding error.
    """
    frac_high = f"((`{column}` - rint(`{column}`)) * {_QUANTIZATION_SCALE}D)"
    frac_low = f"(({frac_high} - rint({frac_high})) * {_QUANTIZATION_SCALE}D)"
    frac_sum = f"(sum(rint({frac_high})) + sum(rint({frac_low})) / {_QUANTIZATION_SCALE}D) / {_QUANTIZATION_SCALE}D"
    return expr(f"sum(rint(`{column}`)) + nanvl({frac_sum}, 0D)")


def deterministic_mean(column: str) -> Column:
    return try_divide(deterministic_sum(column), count(column))
