"""Tests comparing spatial searches and graph algorithms with brute-force implementations."""

import math
from collections.abc import Iterator
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbwatch.operators import hotspots, travel_times
from kerbwatch.reports import traffic, vehicles
from kerbwatch.reports.sql import statement
from tests.support.compare import assert_same_rows, collect_by_key, run_sql, values
from tests.support.rows import after, make_ping, offset_to_lat_lon, shape, stop, trip


def test_off_route_distances_for_long_and_malformed_shapes(spark, data):
    rng = np.random.default_rng(3)
    lines = {
        "winding": [
            offset_to_lat_lon(*step)
            for step in rng.normal(0, 60, (2500, 2)).cumsum(axis=0)
        ],
        "scattered": rng.uniform((30, -130), (45, -110), (200, 2)).tolist(),
        "via null island": [offset_to_lat_lon(0), (0.0, 0.0), offset_to_lat_lon(500)],
        "off the earth": [offset_to_lat_lon(0), (-121.9, 37.3)],
        "one spot": [offset_to_lat_lon(0), offset_to_lat_lon(0)],
    }
    pings = [
        make_ping(after(n), offset_to_lat_lon(*offset), trip_id=name)
        for name in lines
        for n, offset in enumerate(
            rng.normal(0, 1, (60, 2)) * rng.choice([80, 3000], (60, 1))
        )
    ]
    folder = data(
        pings=[*pings, make_ping(at=(90.0, 180.0), trip_id="winding")],
        trips=[trip(name, shape_id=name) for name in lines],
        shape_points=[
            point for name, line in lines.items() for point in shape(name, line)
        ],
    )
    actual = vehicles.off_route_pings(spark, folder).toArrow()
    assert_same_rows(actual, run_sql(folder, statement("off_route_pings")))
    assert 50 < actual.num_rows < len(pings) - 50


def test_finds_nearest_stop_across_antimeridian_and_at_pole(spark, data):
    rng = Random(4)

    def generate_points(count: int) -> Iterator[tuple[float, float]]:
        for _ in range(count):
            yield offset_to_lat_lon(rng.uniform(0, 900), rng.uniform(0, 900))
            yield rng.uniform(-16.805, -16.8), rng.choice((-1, 1)) * rng.uniform(
                179.998, 180
            )
            yield rng.uniform(89.997, 90), rng.uniform(-180, 180)

    folder = data(
        pings=[
            make_ping(at=point, speed=rng.uniform(0, 9))
            for point in generate_points(300)
        ],
        stops=[stop(f"S{n}", point) for n, point in enumerate(generate_points(12))],
    )
    actual = traffic.stop_zone_congestion(spark, folder).toArrow()
    assert_same_rows(actual, run_sql(folder, statement("stop_zone_congestion")))


def test_connected_zones_merge_across_tile_boundaries(spark):
    rng = Random(5)
    tile_corner_cells = product(range(2460, 2500), range(844, 884))
    cells = {cell for cell in tile_corner_cells if rng.random() < 0.35}
    cells |= {(-n, n - 3000) for n in range(9000)}
    cells |= {(0, -36_000), (0, 36_000), (18_000, 0), (-18_000, 0)}
    rows = [
        {"cell_row": row, "cell_col": col, "bottleneck_pings": 2} for row, col in cells
    ]

    result = hotspots.label_connected_zones(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    )

    expected = []
    while cells:
        zone = [cells.pop()]
        for row, col in zone:
            adjacent_cells = cells & set(
                product(range(row - 1, row + 2), range(col - 1, col + 2))
            )
            cells -= adjacent_cells
            zone += adjacent_cells
        zone_summary = (*min(zone), len(zone), 2 * len(zone))
        expected += [(*cell, *zone_summary) for cell in zone]
    assert sorted(result.collect()) == sorted(expected)


def test_travel_times_use_shortest_path_with_unlimited_transfers(any_spark):
    rng = Random(6)
    edges = [(f"chain{n // 3}", f"c{n}", f"c{n + 1}", 1.5) for n in range(24)]
    edges += [("web", *rng.sample("abcdefgh", 2), rng.uniform(1, 9)) for _ in range(18)]
    edges += [
        ("bridge", "c24", "a", 0.5),
        ("island", "x", "y", 1.0),
        ("in", "z", "c0", 1.0),
    ]
    columns = ["route_id", "from_stop_id", "to_stop_id", "median_run_minutes"]
    min_times = dict.fromkeys(["c0", "h", "lonely"], 0.0)
    hubs = any_spark.createDataFrame([(hub,) for hub in min_times], "stop_id string")

    result = travel_times.compute_hub_travel_times(
        hubs, any_spark.createDataFrame(edges, columns)
    )

    for _, src, dst, minutes in edges * len(edges):
        if src in min_times:
            min_times[dst] = min(min_times.get(dst, math.inf), min_times[src] + minutes)
    assert collect_by_key(result, "stop_id", "minutes_from_hub") == pytest.approx(
        min_times
    )
    assert values(result.filter("is_hub"), "stop_id") == ["c0", "h", "lonely"]
