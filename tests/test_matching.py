"""Tests for matching GPS traces to shapes and trips, checked against known ground truth."""

import math
from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pyarrow.dataset as ds
import pytest
from hypothesis import given
from hypothesis.strategies import integers, lists, tuples
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kerbwatch.functions.clock import seconds_between
from kerbwatch.operators import driving_order, trip_matching
from kerbwatch.reports import delays, vehicles
from kerbwatch.scale.sizes import GROUP_LIMIT_SETTING
from kerbwatch.sources.inputs import DataFolder
from tests.support.compare import collect_by_key, values
from tests.support.rows import (
    BASE_TIME,
    after,
    make_stop_time,
    format_gtfs_time,
    make_ping,
    offset_to_lat_lon,
    make_calendar_date,
    shape,
    stop,
    trip,
)

SPEED_M_PER_MINUTE = 300


def out_and_back(along_m: float) -> tuple[float, float]:
    """Return the position at `along_m` on a route that runs 3 km east and returns 8 m further north."""
    return (
        offset_to_lat_lon(along_m, 0)
        if along_m <= 3000
        else offset_to_lat_lon(6000 - along_m, 8)
    )


def make_line_tables(**departures: float) -> dict[str, list[dict]]:
    """Build GTFS tables for the out-and-back route, with a stop every 500 m.

    `departures` maps each trip ID to its departure time in minutes after BASE_TIME.
    """
    stop_distances = list(enumerate(range(250, 6000, 500)))
    return {
        "shape_points": shape("P", map(out_and_back, range(0, 6001, 100))),
        "stops": [
            stop(f"S{n}", out_and_back(along_m)) for n, along_m in stop_distances
        ],
        "trips": [trip(trip_id) for trip_id in departures],
        "calendar_dates": [make_calendar_date(BASE_TIME.date())],
        "stop_times": [
            make_stop_time(
                format_gtfs_time(start_minute + along_m / SPEED_M_PER_MINUTE),
                trip_id=trip_id,
            )
            | {"stop_id": f"S{n}", "stop_sequence": n}
            for trip_id, start_minute in departures.items()
            for n, along_m in stop_distances
        ],
    }


def make_trip_pings(start_minute: float, **overrides: str) -> list[dict]:
    """Build one ping per minute along the out-and-back route."""
    return [
        make_ping(
            after(start_minute + along_m / SPEED_M_PER_MINUTE),
            out_and_back(along_m),
            **overrides,
        )
        | {"current_stop_sequence": max(0, (along_m - 250) // 500)}
        for along_m in range(0, 6001, SPEED_M_PER_MINUTE)
    ]


@given(lists(tuples(integers(1, 6), integers(1, 6)), max_size=8, unique=True))
def test_max_weight_subsequence_matches_brute_force(entries):
    def compute_weight(subsequence: Sequence[tuple[int, int]]) -> int:
        is_non_decreasing = all(
            prev[0] <= curr[0] for prev, curr in pairwise(subsequence)
        )
        return sum(entry[1] for entry in subsequence) if is_non_decreasing else -1

    positions = [entry[0] for entry in entries]
    weights = [entry[1] for entry in entries]
    selected = [
        entries[index]
        for index in driving_order.find_max_weight_subsequence(positions, weights)
    ]
    subsequences = (
        seq for size in range(len(entries) + 1) for seq in combinations(entries, size)
    )
    assert compute_weight(selected) == max(map(compute_weight, subsequences))


def test_map_matched_arrival_times_are_correct_in_both_directions(any_spark, data):
    pings = make_trip_pings(2) + make_trip_pings(952, trip_id="across midnight")
    pings[4] |= {"latitude": 38.0}
    pings[7] |= {"longitude": math.nan}
    pings[14] |= {name: pings[13][name] for name in ("latitude", "longitude")}
    folder = data(
        pings=pings * 2, **make_line_tables(**{"T": 0, "across midnight": 950})
    )

    arrivals = vehicles.map_matched_arrivals(any_spark, folder).collect()

    assert Counter(row.stop_sequence for row in arrivals) == dict.fromkeys(range(12), 2)
    assert [row.delay_minutes for row in arrivals] == pytest.approx([2] * 24, abs=0.1)
    assert {row.service_date for row in arrivals} == {BASE_TIME.date()}


def test_heavily_duplicated_pings_yield_one_arrival_per_stop(any_spark, data):
    pings = (
        make_trip_pings(2) + make_trip_pings(12, vehicle_id="W", trip_id="??")
    ) * 500
    folder = data(pings=pings, **make_line_tables(T=0, B=10))
    for report in (vehicles.map_matched_arrivals, vehicles.recovered_arrivals):
        rows = values(report(any_spark, folder), "stop_sequence", "delay_minutes")
        assert rows == [(n, pytest.approx(2, abs=0.51)) for n in range(12)]


def test_large_trace_is_not_split_and_covers_every_stop(any_spark, data):
    distances = [step / 2 for step in range(12_001)]
    pings = [
        make_ping(after(along_m / SPEED_M_PER_MINUTE), out_and_back(along_m))
        for along_m in distances
    ]
    tables = make_line_tables(T=0)
    for row in tables["stop_times"]:
        row["stop_sequence"] *= 7000
    arrivals = vehicles.map_matched_arrivals(any_spark, data(pings=pings, **tables))
    assert values(arrivals, "trace_start", "stop_sequence", "delay_minutes") == [
        (BASE_TIME, 7000 * n, pytest.approx(-0.05, abs=0.001)) for n in range(12)
    ]


def test_arrivals_are_not_extrapolated_beyond_trace(spark, data):
    folder = data(pings=make_trip_pings(0)[12:17], **make_line_tables(T=0))
    assert values(vehicles.map_matched_arrivals(spark, folder), "stop_sequence") == [
        7,
        8,
        9,
    ]


def test_map_matched_arrivals_shortly_precede_reported_arrivals(spark, medium_sample):
    matched = vehicles.map_matched_arrivals(spark, medium_sample)
    reported = delays.trip_timeline(spark, medium_sample).filter("stop_order > 1")
    lead_seconds = seconds_between("passed_at", "actual_arrival_timestamp")
    joined = reported.join(
        matched, ["trip_id", "service_date", "stop_sequence"], "left"
    )
    total_count, matched_count, in_tolerance_count = joined.agg(
        F.count("*"), F.count("passed_at"), F.count_if(lead_seconds.between(-15, 120))
    ).first()
    assert matched_count > 0.8 * total_count
    assert in_tolerance_count > 0.95 * matched_count


def test_mislabelled_vehicles_match_unreported_runs(any_spark, data):
    pings = [
        *make_trip_pings(1, vehicle_id="honest", trip_id="A"),
        *make_trip_pings(12, vehicle_id="unknown", trip_id="??"),
        *make_trip_pings(21, vehicle_id="wrong", trip_id="evening"),
        *(
            make_ping(
                after(n),
                offset_to_lat_lon(0, 9000 + n),
                vehicle_id="depot",
                trip_id="??",
            )
            for n in range(9)
        ),
    ]
    folder = data(pings=pings, **make_line_tables(A=0, B=10, C=20, D=30, evening=600))

    matches = vehicles.unknown_trip_matching(any_spark, folder)

    assert values(matches, "vehicle_id", "problem", "matched_trip_id") == [
        ("depot", "unknown_trip", None),
        ("unknown", "unknown_trip", "B"),
        ("wrong", "wrong_trip", "C"),
    ]


def test_run_across_dst_transition_is_on_time_and_not_suspect(spark, data):
    # Scheduled for 25:50 on Saturday, ten minutes before daylight saving time ends.
    start_minute = (datetime(2024, 11, 3, 8, 50) - BASE_TIME) / timedelta(minutes=1)
    folder = data(
        pings=make_trip_pings(start_minute), **make_line_tables(T=17 * 60 + 50)
    )
    arrivals = vehicles.map_matched_arrivals(spark, folder)
    assert values(arrivals, "delay_minutes") == pytest.approx([0] * 12, abs=0.1)
    assert vehicles.unknown_trip_matching(spark, folder).isEmpty()


@pytest.mark.parametrize(
    ("departure", "delay", "reported_trip"),
    [(10, 2, "??"), (950, 2, "??"), (10, 8, "??"), (10, 2, "")],
    ids=[
        "other numbering",
        "across midnight",
        "late among twin stops",
        "empty trip id",
    ],
)
def test_recovered_arrivals_use_stop_and_service_date_of_matched_run(
    spark, data, departure, delay, reported_trip
):
    pings = make_trip_pings(departure + delay, trip_id=reported_trip, route_id="")
    renumbered = [
        row | {"current_stop_sequence": 10 + n} for n, row in enumerate(pings)
    ]
    folder = data(pings=renumbered, **make_line_tables(B=departure))
    recovered = vehicles.recovered_arrivals(spark, folder)
    assert values(recovered, *recovered.columns[:4], "stop_id", "delay_minutes") == [
        ("B", "R", n, BASE_TIME.date(), f"S{n}", pytest.approx(delay, abs=0.51))
        for n in range(12)
    ]


def test_trace_falls_back_to_next_candidate_when_best_run_is_assigned(spark, data):
    pings = [
        row
        for n in (1, 3, 5)
        for row in make_trip_pings(10 + n, vehicle_id=f"V{n}", trip_id="?")
    ]
    matches = vehicles.unknown_trip_matching(
        spark, data(pings=pings, **make_line_tables(A=0, B=10))
    )
    assert collect_by_key(matches, "vehicle_id", "matched_trip_id") == {
        "V1": "B",
        "V3": "A",
        "V5": None,
    }


@pytest.fixture
def busy_line(data) -> str:
    """Write data for 20 runs at three-minute headways, each reported with an unknown trip ID."""
    pings = [
        row
        for n in range(20)
        for row in make_trip_pings(3 * n, vehicle_id=f"V{n}", trip_id="?")
    ]
    return data(pings=pings, **make_line_tables(**{f"T{n}": 3 * n for n in range(20)}))


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    """Record the row count of every Parquet write."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        counts.append(ds.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return counts


def test_high_frequency_route_matches_in_tiles_without_materializing_pairs(
    spark, busy_line, stored_rows
):
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "2000")
    matches = vehicles.unknown_trip_matching(session, busy_line)
    assert collect_by_key(matches, "vehicle_id", "matched_trip_id") == {
        f"V{n}": f"T{n}" for n in range(20)
    }
    # A GPS fix can be within the match radius of two stops, one in each direction.
    assert max(stored_rows) <= 2 * 20 * len(make_trip_pings(0))


def test_high_frequency_route_recovers_arrivals_without_materializing_pairs(
    spark, busy_line, stored_rows
):
    recovered = vehicles.recovered_arrivals(spark, busy_line)
    expected = sorted((f"T{run}", n) for run in range(20) for n in range(12))
    assert values(recovered, "trip_id", "stop_sequence") == expected
    assert max(stored_rows) <= 2 * 20 * len(make_trip_pings(0))


def test_masked_trip_ids_are_recovered(spark, medium_sample):
    read = DataFolder(spark, medium_sample).read
    scheduled_trips = (
        read("stop_times").select("trip_id").intersect(read("trips").select("trip_id"))
    )
    is_masked = F.col("trip_id").isin(values(scheduled_trips, "trip_id")[::10])
    masked_trip_id = F.when(is_masked, F.concat(F.lit("?"), "trip_id")).otherwise(
        F.col("trip_id")
    )
    network = map(read, ("stops", "trips", "stop_times", "calendar_dates"))

    matches = trip_matching.match_suspect_traces(
        read("pings").withColumn("trip_id", masked_trip_id), *network
    ).traces

    traces = matches.filter("reported_trip_id LIKE '?%' AND fix_count >= 10").collect()
    matched = [row for row in traces if row.matched_trip_id]
    correct = [
        row for row in matched if row.reported_trip_id == f"?{row.matched_trip_id}"
    ]
    assert len(matched) > 0.85 * len(traces) > 50
    assert len(correct) > 0.95 * len(matched)


def test_run_assignment_does_not_stage_candidates_every_iteration(spark, monkeypatch):
    size = 9
    staged_dfs = []
    original_stage = trip_matching.stage

    def stage_spy(df, *layout):
        staged_dfs.append(original_stage(df, *layout))
        return staged_dfs[-1]

    # All traces rank the runs identically, so each iteration assigns only one run.
    candidates = spark.range(0, size * size, 1, 1).selectExpr(
        f"string(id DIV {size}) AS vehicle_id",
        "'' AS trip_id",
        "TIMESTAMP_NTZ '2024-11-04 16:00:00' AS trace_start",
        f"string(id % {size}) AS matched_trip_id",
        "'line' AS matched_route_id",
        "DATE '2024-11-04' AS service_date",
        *(f"1 AS {name}" for name in trip_matching._EVIDENCE_COLS),
        "double(id) AS cost",
    )
    monkeypatch.setattr(trip_matching, "stage", stage_spy)
    matches = trip_matching._assign_runs(original_stage(candidates)).select(
        "vehicle_id", "matched_trip_id"
    )
    assert sorted(matches.collect()) == [(str(n), str(n)) for n in range(size)]
    assert sum(df.count() for df in staged_dfs) <= size * size + size
