"""Test arrival scoring against the timetable. Expected values are calculated by hand."""

from datetime import date, datetime

import pytest

from kerbwatch.plans.views import MartViews
from kerbwatch.reports import delays, marts, vehicles
from kerbwatch.rules import Rules
from tests.support.compare import collect_by_key, values
from tests.support.rows import (
    BASE_TIME,
    after,
    make_stop_time,
    format_gtfs_time,
    make_ping,
    make_calendar_date,
    trip,
)


def make_single_stop_tables(*delay_minutes: float) -> dict[str, list[dict]]:
    """Build tables with one trip per delay, all scheduled at the same stop at 08:00."""
    return {
        "pings": [
            make_ping(after(delay), trip_id=f"T{n}")
            for n, delay in enumerate(delay_minutes)
        ],
        "stop_times": [
            make_stop_time(trip_id=f"T{n}") for n in range(len(delay_minutes))
        ],
    }


def make_single_trip_tables(**minutes_by_stop: float) -> dict[str, list[dict]]:
    """Build tables for a trip serving stops a-e ten minutes apart, with pings at the given stops."""
    stop_index = "abcde".index
    return {
        "pings": [
            make_ping(after(minutes), current_stop_sequence=stop_index(s))
            for s, minutes in minutes_by_stop.items()
        ],
        "stop_times": [
            make_stop_time(format_gtfs_time(10 * n), stop_id=s, stop_sequence=n)
            for n, s in enumerate("abcde")
        ],
    }


def test_on_time_and_valid_delay_bounds_are_inclusive(spark, data):
    data_dir = data(
        **make_single_stop_tables(-30.01, -30, -1.01, -1, 5, 5.01, 120, 120.01)
    )

    (row,) = delays.stop_level_otp(spark, data_dir).collect()
    assert (row.early_arrivals, row.on_time_arrivals, row.late_arrivals) == (2, 2, 2)
    rejected = collect_by_key(
        delays.rejected_arrivals(spark, data_dir), "reason", "delay_minutes"
    )
    assert rejected == {"too_early": -30.01, "too_late": 120.01}


def test_computes_headways_and_delay_iqr(spark, data):
    scored = delays.arrival_performance(
        spark, data(**make_single_stop_tables(10, 1, 2))
    )
    assert values(
        scored, "delay_minutes", "actual_headway_minutes", "stop_delay_iqr"
    ) == [
        (1, None, 4.5),
        (2, 1, 4.5),
        (10, 8, 4.5),
    ]


@pytest.mark.parametrize(("last_second", "anomalies"), [(40, 0), (40.000001, 1)])
def test_anomaly_must_exceed_upper_iqr_fence(spark, data, last_second, anomalies):
    # Q1 and Q3 are 5 and 19 seconds, so the upper IQR fence is 19 + 1.5 * 14 = 40.
    data_dir = data(
        **make_single_stop_tables(
            *(second / 60 for second in (1, 5, 7, 19, last_second))
        )
    )
    assert delays.anomalous_delays(spark, data_dir).count() == anomalies


def test_hourly_metrics_round_half_away_from_zero(spark, data):
    (row,) = marts.otp_hourly(
        spark, data(**make_single_stop_tables(0, *[10.075] * 31))
    ).collect()
    assert row == (BASE_TIME, date(2024, 11, 4), "R", None, 32, 1, 0, 10.08, 3.13, 0.0)


def test_duplicate_stop_times_duplicate_arrivals_but_not_visits(spark, data):
    stop_times = [
        make_stop_time("8:01:00"),
        make_stop_time("8:00:00", stop_id=None),
        make_stop_time("8:00:00", stop_id="Z"),
    ]
    data_dir = data(
        pings=[make_ping(after(2)), make_ping(after(3))], stop_times=stop_times
    )
    assert values(delays.arrival_performance(spark, data_dir), "delay_minutes") == [
        1,
        2,
        2,
    ]
    assert values(
        delays.trip_timeline(spark, data_dir), "stop_id", "delay_minutes"
    ) == [("Z", 2)]


def test_overnight_arrival_is_rejected_then_recovered(spark, data):
    data_dir = data(
        pings=[make_ping(datetime(2024, 1, 2, 8, 7))],
        stop_times=[make_stop_time("24:05:00")],
    )
    rejected = values(
        delays.rejected_arrivals(spark, data_dir), "reason", "delay_minutes"
    )
    recovered = values(
        delays.overnight_arrivals(spark, data_dir), "operating_date", "delay_minutes"
    )
    assert (rejected, recovered) == ([("too_early", -1438)], [(date(2024, 1, 1), 2)])


def test_interpolates_skipped_stops_and_extrapolates_remaining_stops(spark, data):
    data_dir = data(**make_single_trip_tables(a=1, d=37))
    interpolated = delays.interpolated_arrivals(spark, data_dir)
    extrapolated = delays.live_arrival_estimates(spark, data_dir)
    assert collect_by_key(interpolated, "stop_id", "estimated_delay_minutes") == {
        "b": 3,
        "c": 5,
    }
    assert collect_by_key(extrapolated, "stop_id", "estimated_arrival_timestamp") == {
        "e": after(47)
    }


def test_trip_is_delivered_if_any_ping_is_within_valid_time_window(spark, data):
    tables = make_single_stop_tables(-30, 120, 120.01, -30.01)
    data_dir = data(
        **tables,
        trips=[trip(row["trip_id"]) for row in tables["stop_times"]],
        calendar_dates=[make_calendar_date(BASE_TIME.date())],
    )
    assert vehicles.missed_trips(spark, data_dir).collect() == [
        ("R", BASE_TIME.date(), 4, 2, 50.0)
    ]


def test_custom_rules_override_time_zone_and_on_time_window(spark, data):
    data_dir = data(
        pings=[make_ping(after(3))], stop_times=[make_stop_time("17:00:00")]
    )
    rules = Rules(zone="Europe/Berlin", on_time_minutes=(0.0, 2.0))
    (row,) = MartViews.of_folder(spark, data_dir, rules).otp_hourly().collect()
    assert (row.median_delay_minutes, row.on_time_arrivals) == (3, 0)
