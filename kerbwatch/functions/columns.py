"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, leaving an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so the optimizer does not inline it into downstream filters."""
    return F.explode(F.array(expr))


def nulls_last_key(col_name: str) -> tuple[Column, Column]:
    """Return two struct fields that sort a column nulls last; structs default to nulls first."""
    return F.isnull(col_name).alias(f"{col_name}_is_null"), F.col(col_name)
