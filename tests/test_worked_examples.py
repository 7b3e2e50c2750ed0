"""Tests for reports on small datasets with hand-calculated expected values."""

import math
from datetime import date, datetime

from pytest import approx

from kerbwatch.reports import delays, ingestion, live, marts, network, traffic, vehicles
from tests.support.compare import collect_by_key, values
from tests.support.rows import (
    ORIGIN_LAT,
    ORIGIN_LON,
    BASE_TIME,
    after,
    make_stop_time,
    format_gtfs_time,
    frame,
    make_ping,
    shape,
    stop,
    make_schedule_lines,
    trip,
)

TODAY = date(2024, 11, 4)
YESTERDAY = date(2024, 11, 3)
PREVIOUS_DAY_OFFSET_MINUTES = -24 * 60
LINE_SHAPE = shape("P", [(1, 2), (3, 4)])
ROUTE = {
    "route_id": "R",
    "route_short_name": "22",
    "route_long_name": "Hill",
    "route_type": 3,
}


def make_congestion_pings(
    timestamp: datetime = BASE_TIME, flowing: int = 5, stuck: int = 1, **overrides
) -> list[dict]:
    """Build pings for one segment. With five free-flowing pings, a single stationary ping has a z-score of -2.04."""
    return [
        make_ping(timestamp, speed=speed, **overrides)
        for speed in [10.0] * flowing + [0.0] * stuck
    ]


def arrivals(*visits: tuple, **overrides) -> dict[str, list[dict]]:
    """Build pings and stop_times from (trip_id, stop_sequence, stop_id, minutes after 08:00, delay) tuples."""
    return {
        "pings": [
            make_ping(
                after(minutes), trip_id=trip_id, current_stop_sequence=seq, **overrides
            )
            for trip_id, seq, _, minutes, _ in visits
        ],
        "stop_times": [
            make_stop_time(
                format_gtfs_time(minutes % (24 * 60) - delay),
                trip_id=trip_id,
                stop_sequence=seq,
                stop_id=stop_id,
            )
            for trip_id, seq, stop_id, minutes, delay in visits
        ],
    }


def test_hourly_congestion_rate_rounds_half_up_in_report_and_mart(spark, data):
    pings = [
        *make_congestion_pings(flowing=30),
        make_ping(speed=None),
        make_ping(after(60)),
        *make_congestion_pings(route_id=""),
    ]
    data_dir = data(pings=pings, stop_times=[make_stop_time()])
    assert sorted(traffic.congestion_hourly(spark, data_dir).collect()) == [
        (BASE_TIME, "", 6, 1, 16.67),
        (BASE_TIME, "R", 32, 1, 3.13),
        (after(60), "R", 1, 0, 0),
    ]
    rates = collect_by_key(
        marts.otp_hourly(spark, data_dir), "route_id", "congestion_rate"
    )
    assert rates == {"": 16.67, "R": 3.13}


def test_enriches_pings_with_names_of_known_routes_only(spark, data):
    data_dir = data(
        routes=[ROUTE, ROUTE | {"route_id": ""}, {"route_id": "007", "route_type": 0}],
        trips=[trip()],
        pings=[
            make_ping(),
            make_ping(route_id="", trip_id="?"),
            make_ping(route_id="r"),
        ],
    )
    valid_routes = sorted(network.named_routes(spark, data_dir).collect())
    assert valid_routes == [("007", None, None, 0), ("R", "22", "Hill", 3)]
    enriched_df = traffic.routed_pings(spark, data_dir)
    assert values(
        enriched_df, "route_id", "shape_id", "route_short_name", "route_long_name"
    ) == [
        ("", None, None, None),
        ("R", "P", "22", "Hill"),
        ("r", "P", None, None),
    ]


def test_daily_trend_merges_repeated_dst_hour_and_breaks_peak_ties_by_earliest_hour(
    spark, data
):
    pings = [
        row
        for utc_hour in (8, 9, 10)
        for row in make_congestion_pings(datetime(2024, 11, 3, utc_hour, 30))
    ]
    assert sorted(
        traffic.daily_congestion_trend(spark, data(pings=pings)).collect()
    ) == [
        (YESTERDAY, 1, 12, 2, 16.67, 10, True),
        (YESTERDAY, 2, 6, 1, 16.67, 10, False),
    ]


def test_worst_corridors_keeps_top_twenty_and_excludes_small_samples(spark, data):
    pings = [
        row
        for n in range(20)
        for row in make_congestion_pings(flowing=29 + n, route_id=f"R{n}")
    ]
    pings += make_congestion_pings(
        flowing=58, stuck=2, route_id="tied"
    ) + make_congestion_pings(flowing=28, route_id="thin")
    ranked_df = traffic.worst_corridors(
        spark, data(pings=pings, trips=[trip()], shape_points=LINE_SHAPE)
    )
    expected = ["tied", *(f"R{n}" for n in range(19))]
    assert values(ranked_df, "corridor_rank", "route_id") == list(
        enumerate(expected, 1)
    )


def test_persistent_bottleneck_requires_two_local_dates(spark, data):
    # 15:30 and 16:30 fall on the same local date but on different UTC dates.
    pings = make_congestion_pings(after(450), route_id="once") + make_congestion_pings(
        after(510), route_id="once"
    )
    pings += (
        make_congestion_pings(at=(1.0, 9.0))
        + make_congestion_pings(after(60), at=(2.0, 4.0))
        + make_congestion_pings(after(-1380), at=(7.0, 5.0))
    )
    bottlenecks_df = traffic.persistent_bottlenecks(spark, data(pings=pings))
    assert bottlenecks_df.collect() == [("R", None, 2, 18, 3, 2, 3, 9, 2, 5)]


def test_heatmap_floors_cell_indices_and_counts_non_empty_route_ids(spark, data):
    corner = (0.0051, -0.0001)
    pings = (
        make_congestion_pings(at=corner)
        + make_congestion_pings(at=corner, route_id="")
        + make_congestion_pings(at=corner, current_stop_sequence=1)
    )
    pings += [make_ping(at=(1.0, 1.0)), *make_congestion_pings(at=(91.0, 1.0))]
    cells_df = traffic.bottleneck_heatmap(spark, data(pings=pings))
    assert cells_df.collect() == [(1, -1, 12, 2, 16.67, 1)]


def test_otp_rollup_computes_percentiles_per_level(spark, data):
    tables = arrivals(
        ("A", 1, "S", 0, -1),
        ("B", 1, "S", 0, 5),
        ("C", 1, "S", PREVIOUS_DAY_OFFSET_MINUTES, 10),
    )
    rollup_df = delays.otp_rollup(spark, data(**tables))
    assert values(rollup_df, *rollup_df.columns) == [
        ("day", None, YESTERDAY, 1, 0, 0, 10, 10),
        ("day", None, TODAY, 2, 2, 100, 2, approx(4.4)),
        ("network", None, None, 3, 2, 66.67, 5, approx(9)),
        ("route", "R", None, 3, 2, 66.67, 5, approx(9)),
        ("route_day", "R", YESTERDAY, 1, 0, 0, 10, 10),
        ("route_day", "R", TODAY, 2, 2, 100, 2, approx(4.4)),
    ]


def test_otp_trend_uses_three_hour_lookback_window(spark, data):
    hourly_delays = [(0, 0), (0, 9), (1, 0), (1, 9), (2, 0), (5, 9), (9, 0)]
    tables = arrivals(
        *(
            (f"T{n}", 1, "S", 60 * hour, delay)
            for n, (hour, delay) in enumerate(hourly_delays)
        )
    )
    trend = sorted(delays.route_otp_trend(spark, data(**tables)).collect())
    assert [row[3:] for row in trend] == [
        (50, None, None),
        (50, 50, "steady"),
        (100, 50, "improving"),
        (0, 100, "worsening"),
        (100, None, None),
    ]


def test_irregular_headways_increase_expected_wait(spark, data):
    times_by_stop = {"uneven": (0, 5, 20), "together": (0, 0, 0), "too few": (0, 9)}
    visits = (
        (f"{stop_id}{n}", 1, stop_id, t, 0)
        for stop_id, times in times_by_stop.items()
        for n, t in enumerate(times)
    )
    assert sorted(
        delays.headway_regularity(spark, data(**arrivals(*visits))).collect()
    ) == [
        ("R", "together", 2, 0, 0, None, None),
        ("R", "uneven", 2, 10, 15, 0.5, 6.25),
    ]


def test_two_minute_bunching_threshold_is_inclusive(spark, data):
    tables = arrivals(
        ("A", 1, "S", 0, 0), ("B", 1, "S", 2, 9), ("C", 1, "S", 4 + 1 / 60, 0)
    )
    bunching_df = delays.bus_bunching(spark, data(**tables))
    assert bunching_df.collect() == [("R", "S", TODAY, "B", 1, "A", after(2), 2, -7)]


def test_run_times_group_by_direction_and_exclude_zero_durations(spark, data):
    tables = arrivals(
        *[
            ("A", 1, "X", 0, 0),
            ("A", 2, "Y", 2, 1),
            ("A", 3, "X", 3, 0),
            ("A", 4, "Z", 3, 0),
        ],
        *[("B", 1, "X", 10, 0), ("B", 7, "Y", 22, 4)],
    )
    assert sorted(delays.stop_to_stop_run_times(spark, data(**tables)).collect()) == [
        ("R", "X", "Y", 2, 7, approx(11), 2.5),
        ("R", "Y", "X", 1, 1, 1, -1),
    ]


def test_delay_carryover_requires_layover_of_zero_to_sixty_minutes(spark, data):
    runs = {
        "A": (0, 10),
        "B": (10, 20),
        "C": (80, 90),
        "D": (151, 160),
        "E": (159, 170),
    }
    visits = (
        (trip_id, seq, "S", minutes, 2 * run_index + seq)
        for run_index, (trip_id, arrival_times) in enumerate(runs.items())
        for seq, minutes in enumerate(arrival_times)
    )
    assert sorted(
        delays.delay_carryover(spark, data(**arrivals(*visits))).collect()
    ) == [
        ("V", "B", "R", TODAY, "A", 0, 1, 2, 3),
        ("V", "C", "R", TODAY, "B", 60, 3, 4, 5),
    ]


def test_system_kpis_and_fleet_status_use_inclusive_five_minute_active_window(
    spark, data
):
    tables = arrivals(("A", 1, "S", 0, 0), ("B", 1, "S", 1, 0), ("C", 1, "S", 60, 9))
    tables["pings"] += [
        make_ping(after(65), (39.3, -123.9), vehicle_id=""),
        *make_congestion_pings(after(59.99), vehicle_id="W", route_id="?"),
    ]
    data_dir = data(routes=[ROUTE], **tables)
    kpis = vehicles.system_kpis(spark, data_dir).collect()
    assert kpis == [(after(65), 10, 1, approx(38.3), approx(-122.9), 1, 3, 0, 66.67)]
    assert sorted(vehicles.fleet_status(spark, data_dir).collect()) == [
        ("V", after(60), "C", "R", "22", 1, ORIGIN_LAT, ORIGIN_LON, True, 9),
        ("W", after(59.99), "T", "?", None, 2, ORIGIN_LAT, ORIGIN_LON, False, None),
    ]


def test_feed_latency_deduplicates_frames_and_counts_reports_over_two_minutes_as_stale(
    spark, data
):
    reports = [
        make_ping(measured_at=after(seconds=-age)) for age in (-10, 120, 130)
    ] + [make_ping()]
    frames = [frame(1, BASE_TIME, reports)] * 2 + [frame(2, after(1), [])]
    frames += [
        frame(3, after(2), reports, status_code=503),
        frame(4, after(60), [make_ping()]),
    ]
    assert sorted(
        ingestion.feed_latency(spark, data(feed_frames=frames)).collect()
    ) == [
        ("F", BASE_TIME, 3, 1, 1, 4, 120, approx(129), 1),
        ("F", after(60), 1, 0, 0, 1, None, None, 0),
    ]


def test_schedule_changes_excludes_unchanged_trips(spark, data):
    old_stop_times = [
        make_stop_time(trip_id=trip_id) for trip_id in ("same", "same", "later", "gone")
    ]
    new_csv_rows = "same,2,S,08:00:00", "later,2,S,8:01:00", "new,1,S,", "new,2,S,"
    lines = make_schedule_lines(
        "stop_times.txt", "trip_id,stop_sequence,stop_id,arrival_time", *new_csv_rows
    )
    changes_df = network.schedule_changes(
        spark, data(stop_times=old_stop_times, schedule_lines=lines)
    )
    assert sorted(changes_df.collect()) == [
        ("gone", "removed", 1, 0),
        ("later", "changed", 1, 1),
        ("new", "added", 0, 2),
    ]


def test_network_integrity_detects_all_nine_violation_types(spark, data):
    data_dir = data(
        routes=[ROUTE],
        stops=[stop("S", (1, 2))],
        shape_points=LINE_SHAPE + shape("dot", [(1, 2)]),
        trips=[trip(shape_id=None), *[trip("U", route_id="r", shape_id="dot")] * 2],
        stop_times=[
            make_stop_time(),
            make_stop_time(stop_id=None),
            make_stop_time(trip_id="t", stop_id="s"),
        ],
        pings=[
            make_ping(),
            make_ping(trip_id="", route_id=""),
            make_ping(trip_id="?", route_id="??"),
        ],
    )
    assert sorted(network.network_integrity(spark, data_dir).collect()) == [
        ("ping_unknown_route", "??", 1),
        ("ping_unknown_trip", "?", 1),
        ("time_repeated", "T", 2),
        ("time_unknown_stop", "s", 1),
        ("time_unknown_trip", "t", 1),
        ("trip_repeated", "U", 2),
        ("trip_unknown_route", "r", 2),
        ("trip_unknown_shape", "dot", 2),
        ("trip_without_times", "U", 2),
    ]


def test_vehicle_position_uses_latest_ping_with_valid_coordinates(spark, data):
    pings = [make_ping(speed=speed, trip_id="") for speed in (None, math.nan, 3.0)]
    pings += [
        make_ping(speed=1.0),
        make_ping(after(-1)),
        make_ping(after(1), (0.0, 1.0)),
        make_ping(vehicle_id=""),
    ]
    positions_df = live.stream_vehicle_positions(spark, data(pings=pings))
    assert positions_df.collect() == [
        ("V", BASE_TIME, "", "R", ORIGIN_LAT, ORIGIN_LON, 3)
    ]


def test_bottleneck_alert_requires_low_speed_and_z_score_below_threshold(spark, data):
    # Historical speeds have a mean of 5 and a standard deviation of 2. The z-score threshold is -1.5.
    history = [make_ping(speed=speed) for speed in (3.0, 5.0, 7.0)]
    reports = [make_ping(speed=speed) for speed in (1.0, 1.0, 2.0)] + [
        make_ping(speed=0.0, route_id="new")
    ]
    data_dir = data(
        pings=history, trips=[trip()], feed_frames=[frame(1, after(1), reports)]
    )
    alerts_df = live.stream_bottleneck_alerts(spark, data_dir)
    assert alerts_df.collect() == [(after(1), "V", "T", "R", 0, 2, 1, -2)]
