"""Numeric parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional point, an
# optional exponent.  Words, comma decimals, NaN and Infinity do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

LAT_RANGE = (-90.0, 90.0)
LON_RANGE = (-180.0, 180.0)


def parse_decimal(col: Column) -> Column:
    """Text read as a finite double, null for anything else."""
    value = F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def in_range(value: Column, low: float, high: float) -> Column:
    """Inclusive range test that is false (never null) for a null value."""
    return F.coalesce(value.between(F.lit(low), F.lit(high)), F.lit(False))


def round_half_even(col: Column, decimals: int = 2) -> Column:
    """Round like NumPy: ``rint(x * 10^d) / 10^d`` in double arithmetic."""
    scale = float(10 ** decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
