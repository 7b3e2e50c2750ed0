"""Strict parsing of individual CSV lines and numeric fields.

Spark's CSV reader silently repairs malformed quoting and assumes one column order for all files.
Timetable packages need strict quote validation and a per-file column order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatch.functions.numbers import is_finite

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_WHOLE_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_FIELD_CONTENT = r'("?+)((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)\1,'

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip_carriage_return(line: str) -> Column:
    """Remove one trailing carriage return from the column named by ``line``."""
    return F.expr(
        rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields for :func:`field_at`; null if its quoting is malformed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 2)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WHOLE_LINE), fields
    )


def field_at(fields: Column | str, index: Column | str) -> Column:
    """Return the field at ``index`` with quotes unescaped; null if it is empty or missing."""
    return F.nullif(F.replace(F.get(fields, index), F.lit('""'), F.lit('"')), F.lit(""))


def read_integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer; null if invalid or out of range."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("int"))


def read_decimal(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation; null if invalid."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(_DECIMAL) & is_finite(value), value)
