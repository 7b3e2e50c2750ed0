"""Tests for WKT line geometry and line simplification."""

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kerbwatch.functions.geo import METRES_PER_DEGREE
from kerbwatch.functions.wkt import format_plain_decimal
from kerbwatch.reports import network
from tests.support.rows import offset_to_lat_lon, shape


def parse_wkt_points(wkt: str) -> list[tuple[float, float]]:
    vertices = wkt.removeprefix("LINESTRING (").removesuffix(")").split(", ")
    return [tuple(map(float, vertex.split())) for vertex in vertices]


def project_to_metres(points: list[tuple[float, float]]) -> list[complex]:
    lon_scale = math.cos(math.radians(points[0][1]))
    return [complex(lon * lon_scale, lat) * METRES_PER_DEGREE for lon, lat in points]


def offset(point: complex, start: complex, end: complex) -> float:
    segment_fraction = (
        min(1, max(0, ((point - start) / (end - start)).real)) if end != start else 0
    )
    return abs(point - start - segment_fraction * (end - start))


def count_douglas_peucker_points(line: list[complex]) -> int:
    """Count the points retained by recursive Douglas-Peucker with a 10-metre tolerance."""
    max_distance, index = max(
        (offset(p, line[0], line[-1]), i) for i, p in enumerate(line)
    )
    if max_distance <= 10:
        return 2
    return (
        count_douglas_peucker_points(line[: index + 1])
        + count_douglas_peucker_points(line[index:])
        - 1
    )


def test_lines_are_ordered_by_sequence_and_require_two_valid_points(spark, data):
    points = shape("line", [(37.3, -121.8), (math.nan, 1.0), (37.0, -121.9)])[::-1]
    points += shape("dot", [(37.3, -121.8), (1.0, math.inf)])
    lines_df = network.shape_lines(spark, data(shape_points=points))
    assert lines_df.collect() == [("line", 2, "LINESTRING (-121.8 37.3, -121.9 37)")]


def test_long_line_preserves_all_points_in_order(spark, data):
    positions = [offset_to_lat_lon(east) for east in range(10_000)]
    (line,) = network.shape_lines(
        spark, data(shape_points=shape("P", positions)[::-1])
    ).collect()
    assert parse_wkt_points(line.geometry_wkt) == [(lon, lat) for lat, lon in positions]


def test_format_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = np.random.default_rng(1)
    degrees = rng.uniform(-180, 180, 5000)
    mixed_magnitudes = rng.normal(size=500) * 10.0 ** rng.integers(-30, 30, 500)
    edge_cases = [
        0.0,
        -0.0,
        1e-3,
        9.99e-4,
        -1.2e-4,
        1e7,
        9999999.5,
        2e23,
        5e-324,
        1.7e308,
    ]
    numbers = np.concatenate(
        [degrees, degrees.round(6), degrees.astype("f4"), mixed_magnitudes, edge_cases]
    )
    formatted_df = spark.createDataFrame(pa.table({"x": numbers})).select(
        "x", format_plain_decimal(F.col("x"))
    )
    for number, text in formatted_df.collect():
        assert text == np.format_float_positional(number + 0.0, trim="-")


def test_simplified_lines_match_douglas_peucker_tolerance_and_point_count(
    any_spark, data
):
    random_walk = np.random.default_rng(2).normal((25, 0), 6, (60, 2)).cumsum(axis=0)
    lines = {
        "walk": [offset_to_lat_lon(*step) for step in random_walk],
        "loop": [
            offset_to_lat_lon(80 * math.cos(n / 3), 80 * math.sin(n / 3))
            for n in [*range(19), 0]
        ],
        "there and back": [
            offset_to_lat_lon(east) for east in (0, 500, 1000, 500, 100)
        ],
        "standing": [offset_to_lat_lon(0)] * 15,
    }
    points = [
        point for shape_id, line in lines.items() for point in shape(shape_id, line)
    ]
    data_dir = data(shape_points=points + shape("dot", [(1, 1)]))

    result_df = network.simplified_shapes(any_spark, data_dir)

    rows_by_shape = {row.shape_id: row for row in result_df.collect()}
    assert rows_by_shape.keys() == lines.keys()
    for shape_id, row in rows_by_shape.items():
        original, simplified = [
            (lon, lat) for lat, lon in lines[shape_id]
        ], parse_wkt_points(row.geometry_wkt)
        assert (row.point_count, row.kept_points) == (len(original), len(simplified))
        assert (simplified[0], simplified[-1]) == (original[0], original[-1])
        indexes = accumulate(
            simplified[1:-1],
            lambda prev_index, point: original.index(point, prev_index + 1),
            initial=0,
        )
        projected = project_to_metres(original)
        for start, end in pairwise([*indexes, len(original) - 1]):
            assert (
                max(
                    offset(p, projected[start], projected[end])
                    for p in projected[start:end]
                )
                <= 10
            )
        assert len(simplified) == count_douglas_peucker_points(projected)


def test_simplification_breaks_ties_consistently_when_line_is_split(
    spark, cramped_spark, data
):
    zigzag = [(37 + n % 2 / 8192, -122 + n / 4096) for n in range(25)]
    data_dir = data(shape_points=shape("P", zigzag))
    unsplit_rows, split_rows = (
        network.simplified_shapes(session, data_dir).collect()
        for session in (spark, cramped_spark)
    )
    assert unsplit_rows == split_rows and 2 < unsplit_rows[0].kept_points < 25
