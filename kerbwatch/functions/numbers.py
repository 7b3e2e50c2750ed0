"""Numeric helpers that apply the library's null-handling and rounding conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a double is finite. Spark sorts NaN above infinity, so one comparison suffices."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded HALF_UP to two decimals; null if ``total`` is 0."""
    return F.round(F.try_divide(part * 100.0, total), 2)


def round_to_hundredths(value: Column | str) -> Column:
    """Round a computed double to two decimals, with ties away from zero (HALF_UP).

    Floating-point error is removed first, so 0.024999999999999998 is treated as 0.025.
    """
    return F.round(F.round(value, 10), 2)
