"""Format line geometries as well-known text (WKT)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_DIGITS = 17


def format_plain_decimal(value: Column) -> Column:
    """Format a finite double as the shortest round-trip decimal string without an exponent."""
    magnitude = F.abs(value)
    return (
        F.when(
            (magnitude < 1e7) & (value == F.rint(value)),
            value.try_cast("int").cast("string"),
        )
        # Spark's string cast does not use scientific notation in this range.
        .when((magnitude < 1e7) & (magnitude >= 1e-3), value.cast("string")).otherwise(
            F.concat(
                F.when(value < 0, "-").otherwise(""),
                _format_extreme_magnitude(magnitude),
            )
        )
    )


def _format_extreme_magnitude(magnitude: Column) -> Column:
    """Format a very small or very large positive number without scientific notation."""
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(_DOUBLE_DIGITS - 1)),
        lambda precision: F.printf(F.format_string("%%.%de", precision), magnitude),
    )
    lossless = F.filter(candidates, lambda text: text.try_cast("double") == magnitude)
    return F.get(F.transform(lossless, _expand_scientific_notation), 0)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    point_index = F.substring_index(scientific, "e", -1).cast("int") + 1
    decimals = F.length(digits) - point_index
    zero = F.lit("0")
    return (
        F.when(
            point_index <= 0,
            F.concat(F.lit("0."), F.repeat(zero, -point_index), digits),
        )
        .when(decimals <= 0, F.concat(digits, F.repeat(zero, -decimals)))
        .otherwise(
            F.concat_ws(".", F.left(digits, point_index), F.right(digits, decimals))
        )
    )


def format_point(lon: Column, lat: Column) -> Column:
    """Format a vertex as space-separated longitude and latitude."""
    return F.concat_ws(" ", format_plain_decimal(lon), format_plain_decimal(lat))


def join_points(points: Column) -> Column:
    """Join an array of formatted vertices or vertex lists into one comma-separated string."""
    return F.array_join(points, ", ")


def line_string(points: Column) -> Column:
    """Format an array of vertices as ``LINESTRING (x y, x y)``."""
    return F.concat(F.lit("LINESTRING ("), join_points(points), F.lit(")"))
