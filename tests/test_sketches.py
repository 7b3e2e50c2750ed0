"""Tests that approximate aggregations stay within their error bounds."""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pytest

from kerbwatch.reports import delays, traffic, vehicles
from kerbwatch.reports.sql import statement
from tests.support.compare import run_sql
from tests.support.rows import after, make_ping, trip


def assert_near_rank(
    estimate: float, samples: Sequence[float], quantile: float
) -> None:
    """Assert that the estimate is within 1% rank error of the target quantile."""
    sorted_samples = sorted(samples)
    size = len(samples)
    min_rank = math.floor((quantile - 0.01) * size)
    max_rank = math.ceil((quantile + 0.01) * size) + 1
    assert (
        sorted_samples[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_samples[min(max_rank, size) - 1]
    )


def test_approx_corridor_speeds_cover_full_ping_history(spark, data):
    speeds = np.random.default_rng(7).gamma(4, 2, 20_000).tolist()
    pings = [make_ping(after(-n), speed=speed) for n, speed in enumerate(speeds)]
    excluded_pings = [
        make_ping(speed=math.nan),
        make_ping(current_stop_sequence=1),
        make_ping(trip_id="unknown"),
    ]
    data_dir = data(pings=pings + excluded_pings, trips=[trip(direction_id=None)] * 2)

    (corridor,) = traffic.approx_corridor_speeds(spark, data_dir).collect()

    assert corridor[:4] == ("R", "P", None, len(speeds))
    assert_near_rank(corridor.worst_case_speed_mps, speeds, 0.15)
    assert_near_rank(corridor.median_speed_mps, speeds, 0.5)


def test_approx_stop_delay_quartiles_are_within_rank_error(spark, awkward_data):
    arrivals_sql = statement("arrival_performance", tracked_pings="all_tracked_pings")
    delays_by_stop = defaultdict(list)
    for row in run_sql(
        awkward_data, f"FROM ({arrivals_sql}) WHERE stop_id IS NOT NULL"
    ).to_pylist():
        delays_by_stop[row["stop_id"]].append(row["delay_minutes"])

    stops = delays.approx_stop_delay_quartiles(spark, awkward_data).collect()

    assert {row.stop_id for row in stops} == delays_by_stop.keys()
    for stop_id, arrival_count, *quartiles, iqr in stops:
        assert (arrival_count, iqr) == (
            len(delays_by_stop[stop_id]),
            quartiles[2] - quartiles[0],
        )
        for quartile_number, estimate in enumerate(quartiles, 1):
            assert_near_rank(estimate, delays_by_stop[stop_id], quartile_number / 4)


def test_approx_active_vehicles_at_every_rollup_level(spark, data):
    samples = np.random.default_rng(8).integers(0, (4, 2, 12_000), (40_000, 3)).tolist()
    pings = [
        make_ping(after(hours=5 * step), route_id="R" * route, vehicle_id=f"V{vehicle}")
        for step, route, vehicle in samples
    ]
    vehicle_ids_by_group = defaultdict(list)
    for row in pings:
        route, hour, day = (
            row["route_id"],
            row["fetch_time"],
            row["fetch_time"].replace(hour=0),
        )
        for group_key in (
            ("route_hour", route, hour),
            ("route_day", route, day),
            ("network_day", None, day),
            ("network", None, None),
        ):
            vehicle_ids_by_group[group_key].append(row["vehicle_id"])

    data_dir = data(pings=[*pings, make_ping(vehicle_id=""), make_ping(latitude=0.0)])
    rows = vehicles.approx_active_vehicles(spark, data_dir).collect()

    assert {row[:3]: row.ping_count for row in rows} == {
        key: len(ids) for key, ids in vehicle_ids_by_group.items()
    }
    for row in rows:
        assert row.active_vehicles == pytest.approx(
            len(set(vehicle_ids_by_group[row[:3]])), rel=0.03
        )
