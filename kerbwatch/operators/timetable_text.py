"""Turn the lines of GTFS timetable files into typed network tables.

Every file comes down to a few texts, at most one integer and at most one position. All lines are
read into those common slots in a single pass, and get their table's column names afterwards.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.columns import prevent_inlining
from kerbwatch.functions.csv_text import (
    field_at,
    read_decimal,
    read_integer,
    split_fields,
    strip_carriage_return,
)
from kerbwatch.operators.shapes import build_shape_lines
from kerbwatch.scale.joins import stage_lookup, join_null_safe
from kerbwatch.scale.sizes import is_small, repartition_if_small

_TEXT_SLOTS = ("id", "text1", "text2", "text3")
_NUMBER_SLOTS = {"whole": read_integer, "lat": read_decimal, "lon": read_decimal}
_SLOTS = (*_TEXT_SLOTS, *_NUMBER_SLOTS)

_FILE_KEYS = ["package_id", "file_name"]
_LINE_KEYS = [*_FILE_KEYS, "line_no"]


@dataclass(frozen=True)
class FileLayout:
    """The column that fills each slot in one kind of file.

    Every line must fill the ``required`` slots. The ``expected`` ones may be empty, but a file that
    lacks their columns altogether is of no use.
    """

    columns: Mapping[str, str]
    required: tuple[str, ...] = ("id",)
    expected: tuple[str, ...] = ()


LAYOUTS = {
    "stops": FileLayout(
        {"id": "stop_id", "text1": "stop_name", "lat": "stop_lat", "lon": "stop_lon"},
        expected=("lat", "lon"),
    ),
    "routes": FileLayout(
        {
            "id": "route_id",
            "text1": "route_short_name",
            "text2": "route_long_name",
            "whole": "route_type",
        }
    ),
    "trips": FileLayout(
        {
            "id": "trip_id",
            "text1": "route_id",
            "text2": "shape_id",
            "whole": "direction_id",
        },
        expected=("text1", "text2"),
    ),
    "stop_times": FileLayout(
        {
            "id": "trip_id",
            "text1": "arrival_time",
            "text2": "departure_time",
            "text3": "stop_id",
            "whole": "stop_sequence",
        },
        required=("id", "whole"),
        expected=("text3",),
    ),
    "shapes": FileLayout(
        {
            "id": "shape_id",
            "whole": "shape_pt_sequence",
            "lat": "shape_pt_lat",
            "lon": "shape_pt_lon",
        },
        required=("id", "whole", "lat", "lon"),
    ),
}
NETWORK_FILES = {f"{table}.txt": table for table in LAYOUTS}

# The columns that say where a parsed line goes: each file's are accepted or have one of 3 reasons.
LINE_PARTITION_COLS = ("file_name", "reason")
MAX_LINE_PARTITIONS = len(NETWORK_FILES) * 4


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per data line of the five network files: its slots, or the ``reason`` to reject it.

    Each line is matched to its own file's header by a join, so column order may differ between
    packages and one large file is still parsed by many tasks. Only rejected lines keep their text.
    """
    ours = lines.filter(F.col("file_name").isin(*NETWORK_FILES))
    # Unless they are staged, the few headers are taken to be as large as their files.
    headers = (
        _parse_headers(ours) if is_small(lines) else stage_lookup(_parse_headers(ours))
    )
    records = repartition_if_small(
        ours.filter(r"line_no > 1 AND line_text NOT IN ('', '\r')"), "line_no"
    )
    texts = F.struct(
        F.expr("coalesce(array_size(fields) = field_count, false) AS fits_header"),
        *(field_at("fields", f"{slot}_index").alias(slot) for slot in _SLOTS),
    )
    numbers = F.struct(
        *(
            read(F.col(f"texts.{slot}")).alias(slot)
            for slot, read in _NUMBER_SLOTS.items()
        )
    )
    return (
        join_null_safe(records, headers, _FILE_KEYS, "left")
        .withColumn(
            "fields", prevent_inlining(split_fields(strip_carriage_return("line_text")))
        )
        .withColumn("texts", prevent_inlining(texts))
        .withColumn("numbers", prevent_inlining(numbers))
        .withColumn("reason", _rejection_reason())
        .select(
            *_LINE_KEYS,
            "reason",
            F.expr("IF(reason IS NULL, NULL, line_text) AS line_text"),
            *(f"texts.{slot}" for slot in _TEXT_SLOTS),
            "numbers.*",
        )
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The lines that cannot be loaded."""
    return parsed.filter("reason IS NOT NULL").select(
        *_LINE_KEYS, "reason", "line_text"
    )


def get_accepted_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The readable lines of one kind of file, under its own column names."""
    columns = (F.col(slot).alias(name) for slot, name in LAYOUTS[table].columns.items())
    accepted = parsed.filter(
        F.isnull("reason") & (F.col("file_name") == _get_file_name(table))
    )
    return accepted.select(*columns)


def build_network_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """The five network tables by name. Shape points are assembled into lines."""
    tables = {table: get_accepted_rows(parsed, table) for table in LAYOUTS}
    return tables | {"shapes": build_shape_lines(tables["shapes"]).drop("point_count")}


def get_file_statuses(lines: DataFrame) -> DataFrame:
    """The ``status`` of each network file of each package: ok, missing or bad_header."""
    has_its_columns = " OR ".join(
        " AND ".join(
            [f"file_name = '{_get_file_name(table)}'"]
            + [f"{slot}_index >= 0" for slot in layout.required + layout.expected]
        )
        for table, layout in LAYOUTS.items()
    )
    ours = F.col("file_name").isin(*NETWORK_FILES)
    status = f"""CASE WHEN NOT array_contains(present, file_name) THEN 'missing'
                      WHEN {has_its_columns} THEN 'ok' ELSE 'bad_header' END AS status"""
    return (
        lines.groupBy("package_id")
        .agg(F.collect_set(F.when(ours, F.col("file_name"))).alias("present"))
        .withColumn("file_name", F.explode(F.lit(list(NETWORK_FILES))))
        .join(_parse_headers(lines.filter(ours)), _FILE_KEYS, "left")
        .selectExpr(*_FILE_KEYS, status)
    )


def _get_file_name(table: str) -> str:
    return f"{table}.txt"


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Per file, its ``field_count`` and the index of the field that fills each slot."""
    header = F.regexp_replace(strip_carriage_return("line_text"), r"\A\x{FEFF}", "")

    def index(slot: str) -> Column:
        names = (
            F.when(F.col("file_name") == _get_file_name(table), layout.columns[slot])
            for table, layout in LAYOUTS.items()
            if slot in layout.columns
        )
        position = F.array_position("names", F.coalesce(*names))
        return (position.cast("int") - 1).alias(f"{slot}_index")

    return (
        lines.filter((F.col("line_no") == 1) & (header != ""))
        .withColumn("names", split_fields(header))
        .select(
            *_FILE_KEYS, F.array_size("names").alias("field_count"), *map(index, _SLOTS)
        )
    )


def _rejection_reason() -> Column:
    def is_filled(slot: str) -> Column:
        text = F.col(f"texts.{slot}")
        return text.isNotNull() & (
            (F.trim(text) if slot in _NUMBER_SLOTS else text) != ""
        )

    def is_required(slot: str) -> Column:
        files = [
            _get_file_name(table)
            for table, layout in LAYOUTS.items()
            if slot in layout.required
        ]
        return F.col("file_name").isin(files)

    unreadable = (
        is_filled(slot) & F.isnull(f"numbers.{slot}") for slot in _NUMBER_SLOTS
    )
    missing = (~is_filled(slot) & is_required(slot) for slot in _SLOTS)
    return (
        F.when(~F.col("texts.fits_header"), "bad_fields")
        .when(reduce(or_, unreadable), "bad_number")
        .when(reduce(or_, missing), "missing_value")
    )
