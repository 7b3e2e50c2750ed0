"""Tests for speed z-scores, bottlenecks and data quality checks, with hand-computed results."""

from kerbwatch.operators import quality
from kerbwatch.reports import marts, traffic
from kerbwatch.reports.sql import statement
from tests.support.compare import assert_same_rows, collect_by_key, run_sql, values
from tests.support.rows import BASE_TIME, after, make_ping, shape, trip


def make_segment_pings(route_id: str, *speeds: float | None) -> list[dict]:
    return [
        make_ping(after(n), route_id=route_id, speed=speed)
        for n, speed in enumerate(speeds)
    ]


def test_z_score_and_bottleneck_flag_of_first_ping_per_segment(spark, data):
    pings = [
        *make_segment_pings("alone", 1.0),
        *make_segment_pings("all equal", *[0.1] * 7),
        *make_segment_pings("no speed, no spread", None, 5.0),
        *make_segment_pings("no speed", None, 5.0, 9.0),
        *make_segment_pings("on the z limit", 2.2, 10.0, 10.0, 10.0),
        *make_segment_pings("on the speed limit", 2.2, 10.0, 10.0, 10.0, 10.0),
        *make_segment_pings("just too fast", 2.21, 10.0, 10.0, 10.0, 10.0),
    ]
    scored = traffic.congestion_analysis(spark, data(pings=pings)).collect()
    first_scores = {
        row.route_id: row[-2:]
        for row in scored
        if row.local_ping_timestamp == BASE_TIME
    }
    assert first_scores == {
        "alone": (0, False),
        "all equal": (0, False),
        "no speed, no spread": (0, False),
        "no speed": (None, False),
        "on the z limit": (-1.5, False),
        "on the speed limit": (-1.788854382, True),
        "just too fast": (-1.788854382, False),
    }


def test_speed_stats_count_trip_once_per_shape_and_group_unknown_trips(spark, data):
    folder = data(
        pings=[
            make_ping(speed=4.0),
            make_ping(trip_id="U"),
            make_ping(trip_id="shapeless"),
            make_ping(trip_id="?"),
        ],
        trips=[
            trip(),
            trip(),
            trip(shape_id="Q"),
            trip("U"),
            trip("shapeless", shape_id=None),
        ],
    )
    stats = traffic.segment_speed_stats(spark, folder)
    assert values(stats, "direction_id", "ping_count", "avg_speed_mps") == [
        (0, 3, 6),
        (None, 2, 10),
    ]


def test_duplicate_routes_fan_out_pings(spark, data):
    route_rows = [
        ("R", "1"),
        ("R", "1"),
        ("R", "1X"),
        ("alone", "2"),
        ("alone", "2"),
        ("once", "3"),
    ]
    folder = data(
        pings=[
            *make_segment_pings("R", 1.0, 9.0, 10.0, None),
            *make_segment_pings("alone", 1),
            *make_segment_pings("once", 1, 4),
        ],
        routes=[
            {"route_id": route_id, "route_short_name": name}
            for route_id, name in route_rows
        ],
    )
    scored = traffic.congestion_analysis(spark, folder).toArrow()
    assert_same_rows(scored, run_sql(folder, statement("congestion_analysis")))


def test_corridor_requires_linestring_and_excludes_first_stop(spark, data):
    first_stop_ping = make_ping(speed=0.0, current_stop_sequence=1)
    folder = data(
        pings=[
            *make_segment_pings("R", 0.0, 10.0, 10.0, 10.0, 10.0, None),
            first_stop_ping,
            make_ping(trip_id="U"),
        ],
        trips=[trip(), trip("U", shape_id="dot", direction_id=1)],
        shape_points=shape("P", [(1, 2), (3, 4)]) + shape("dot", [(1, 2)]),
    )
    (corridor,) = marts.corridor_performance(spark, folder).collect()
    assert corridor == (
        "R",
        None,
        None,
        "P",
        0,
        6,
        1,
        16.67,
        10.0,
        6.0,
        "LINESTRING (2 1, 4 3)",
    )


def test_episode_ends_at_non_bottleneck_ping_or_long_gap(spark, data):
    free_flow_pings = [make_ping(vehicle_id="other")] * 40
    slow_pings = [make_ping(after(minute), speed=0.0) for minute in (0, 1, 3, 8, 13.5)]
    folder = data(
        pings=[*free_flow_pings, *slow_pings, make_ping(after(1)), make_ping(after(2))]
    )
    episodes = traffic.bottleneck_episodes(spark, folder)
    assert collect_by_key(episodes, "started_at", "ended_at") == {
        after(0): after(1),
        after(3): after(8),
    }


def test_quality_checks_report_failure_counts(spark):
    rows = [
        ("a", 0.0),
        ("a", 100.0),
        ("a", -0.1),
        ("", 100.1),
        (None, None),
        (None, 5.0),
    ]
    checks = [
        quality.not_null("name"),
        quality.UniqueCheck("name"),
        quality.accepted_values("name", "''"),
        quality.in_range("rate", 0, 100),
        quality.in_range("rate", -1, 101),
    ]
    df = spark.createDataFrame(rows, "name string, rate double")
    report = quality.run_checks({"rates": df}, {"rates": checks})
    assert values(report, "check_name", "rows_checked", "failures", "passed") == [
        ("accepted_values", 6, 3, False),
        ("not_null", 6, 2, False),
        ("range_-1_101", 6, 0, True),
        ("range_0_100", 6, 2, False),
        ("unique", 6, 1, False),
    ]
