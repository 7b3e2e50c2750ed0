"""Tests for ping filtering and ingestion health. Expected values are calculated by hand."""

import math

import pytest

from kerbwatch.reports import ingestion, marts, vehicles
from tests.support.compare import collect_by_key, values
from tests.support.rows import after, make_ping, offset_to_lat_lon


def test_ping_filters_drop_only_expected_rows(spark, data):
    accepted_pings = [
        make_ping(after(hours=-48), vehicle_id="on the cutoff"),
        make_ping(after(-1), vehicle_id="", route_id="", trip_id=" "),
        make_ping(after(-1), vehicle_id="off the earth", latitude=95.0, speed=-1.0),
        make_ping(after(-1), vehicle_id="unmeasured", speed=math.inf),
    ]
    rejected_pings = [
        make_ping(after(hours=-48, microseconds=-1), trip_id=""),
        *(
            make_ping(longitude=invalid_lon, trip_id="")
            for invalid_lon in (None, 0.0, math.nan)
        ),
        make_ping(trip_id="", current_stop_sequence=None),
        make_ping(current_stop_sequence=None),
    ]
    data_dir = data(pings=accepted_pings + rejected_pings)

    speeds = collect_by_key(
        ingestion.tracked_pings(spark, data_dir), "vehicle_id", "vehicle_speed_mps"
    )
    assert speeds == {
        "on the cutoff": 10,
        "": 10,
        "off the earth": -1,
        "unmeasured": None,
    }
    funnel_df = ingestion.ping_funnel(spark, data_dir).filter("route_id = 'R'")
    assert collect_by_key(funnel_df, "outcome", "ping_count") == {
        "expired": 1,
        "bad_position": 3,
        "no_trip": 1,
        "no_stop_sequence": 1,
        "tracked": 3,
    }


def test_ingestion_health_counts_vehicles_and_gaps_per_minute(spark, data):
    pings = [
        make_ping(after(0, seconds=n), vehicle_id=v)
        for n, v in enumerate(["V", "V", "v", ""])
    ]
    data_dir = data(pings=[*pings, make_ping(after(1)), make_ping(after(5))])

    assert sorted(marts.ingestion_health(spark, data_dir).collect()) == [
        (after(0), 4, 3, after(0, seconds=3), None, False),
        (after(1), 1, 1, after(1), 60, False),
        (after(5), 1, 1, after(5), 240, True),
    ]
    assert ingestion.ingest_outages(spark, data_dir).collect() == [
        (after(2), after(5), 3, 1, 1)
    ]


def test_gps_outlier_produces_two_jumps_and_is_excluded_from_distance(spark, data):
    positions = [
        offset_to_lat_lon(0, 0),
        offset_to_lat_lon(0, 600),
        offset_to_lat_lon(0, 50_000),
        offset_to_lat_lon(0, 1800),
        offset_to_lat_lon(0, 2400),
    ]
    data_dir = data(
        pings=[
            make_ping(after(minute), position)
            for minute, position in enumerate(positions)
        ]
        * 2
    )

    assert values(vehicles.gps_jumps(spark, data_dir), "to_time") == [
        after(2),
        after(3),
    ]
    (daily_totals,) = vehicles.vehicle_daily_distance(spark, data_dir).collect()
    assert (daily_totals.step_count, daily_totals.distance_km) == (
        2,
        pytest.approx(1.2, rel=1e-5),
    )
