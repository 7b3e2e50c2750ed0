"""Tests that jobs can be interrupted at any point and rerun without losing or duplicating rows."""

from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.feed_wire import read_reports
from kerbwatch.plans import dashboard, jobs
from kerbwatch.plans.views import MartViews
from kerbwatch.reports import ingestion, marts, network
from kerbwatch.reports.sql import statement
from kerbwatch.rules import Rules
from kerbwatch.sources.partitioning import hour_partition_name
from kerbwatch.sources.warehouse import Warehouse
from tests.support.compare import collect_by_key, values
from tests.support.faults import stopping_after, stopping_when
from tests.support.rows import (
    BASE_TIME,
    after,
    make_stop_time,
    make_feed_payload,
    frame,
    input_table,
    make_ping,
    make_schedule_lines,
)
from tests.support.wire import encode_feed_message

EXISTING_PINGS = [
    make_ping(after(-1, hours=-48), vehicle_id="expired"),
    make_ping(after(hours=-48), latitude=0.0),
]
FRAMES = [
    frame(1, BASE_TIME, [make_ping(vehicle_id="new")] * 2 + [make_ping(latitude=None)])
] * 2


def make_timetable_package(arrival_time: str) -> list[dict]:
    """Build a timetable with one stop time for trip T, which runs both directions on one shape."""
    shape_columns = "shape_id,shape_pt_sequence,shape_pt_lat,shape_pt_lon"
    return [
        *make_schedule_lines(
            "trips.txt", "trip_id,shape_id,direction_id", "T,P,0", "T,P,1", "T,P,north"
        ),
        *make_schedule_lines("shapes.txt", shape_columns, "P,1,1,2", "P,2,3,4"),
        *make_schedule_lines(
            "stop_times.txt",
            "trip_id,stop_sequence,arrival_time",
            f"T,2,{arrival_time}",
        ),
    ]


@pytest.fixture
def table(spark) -> Callable[[str, list[dict]], DataFrame]:
    return partial(input_table, spark)


@pytest.mark.parametrize("commits", range(4))
def test_realtime_cycle_recovers_from_interruption_after_any_commit(
    table, warehouse, commits
):
    jobs.load_network(
        warehouse, table("schedule_lines", make_timetable_package("7:58:00"))
    )
    jobs.import_log(warehouse, table("pings", EXISTING_PINGS))
    with stopping_after(commits), pytest.raises(InterruptedError):
        jobs.realtime_cycle(warehouse, table("feed_frames", FRAMES))

    jobs.realtime_cycle(warehouse, table("feed_frames", FRAMES))

    assert values(warehouse.ping_log().pings(), "vehicle_id") == ["V", "new", "new"]
    assert values(warehouse.marts().read("otp_hourly"), "median_delay_minutes") == [2]
    assert values(warehouse.marts().read("ingestion_health"), "records_ingested") == [2]


def test_frames_without_valid_reports_leave_log_unchanged(table, warehouse):
    jobs.import_log(warehouse, table("pings", [*EXISTING_PINGS, make_ping()]))
    initial_commit = warehouse.ping_log().commit
    frames = [frame(1, BASE_TIME, []), frame(2, BASE_TIME, [make_ping(longitude=0.0)])]
    jobs.ingest_frames(warehouse, table("feed_frames", frames))
    jobs.import_log(warehouse, table("pings", EXISTING_PINGS))
    assert warehouse.ping_log().commit == initial_commit


def test_purge_is_idempotent_and_does_not_rewrite_partitions(table, warehouse):
    log = warehouse.ping_log()
    log.add(
        table(
            "pings", [make_ping(after(minutes)) for minutes in (-70, 29, 30, 90, 150)]
        )
    )
    for _ in range(2):
        log.purge(timedelta(hours=2))
    for df in (log.pings(), warehouse.readers()["ping_log"]()):
        assert values(df, "fetch_time") == [after(30), after(90), after(150)]
    assert (log.commit.version, log.changed_since(1)) == (
        2,
        [hour_partition_name(after(-70))],
    )


def test_repeated_ingestion_compacts_past_hours_and_vacuums_only_own_files(
    spark, table, warehouse
):
    jobs.import_log(
        warehouse, table("pings", [make_ping(after(-1), vehicle_id="earlier run")])
    )
    vacuuming_warehouse = Warehouse(spark, warehouse.path, True)
    rules = Rules(window=timedelta(hours=2))
    for minutes in range(0, 240, 20):
        frames = [frame(minutes, after(minutes), [make_ping(), make_ping()])]
        jobs.ingest_frames(vacuuming_warehouse, table("feed_frames", frames), rules)
    log = warehouse.ping_log()
    assert [len(log.commit.parts[hour]) for hour in log.partitions] == [1, 1, 3]
    assert values(log.pings(), "fetch_time") == sorted(
        [*map(after, range(100, 240, 20))] * 2
    )
    expected_on_disk = [
        after(-1),
        *map(after, range(60, 240, 20)),
        *map(after, range(60, 240, 20)),
    ]
    assert values(log.rows_on_disk(), "fetch_time") == sorted(expected_on_disk)


def test_repeated_compaction_preserves_duplicate_count(table, warehouse):
    log = warehouse.ping_log()
    for _ in range(2):
        log.add(
            table(
                "pings", [make_ping(latitude=0.0, trip_id="A"), make_ping(trip_id="B")]
            )
        )
        log.compact()
    assert values(log.pings("copies"), "trip_id", "copies") == [("B", 4)]
    assert [len(folders) for folders in log.commit.parts.values()] == [1]


def test_backfill_is_idempotent_and_adds_only_missing_pings(table, warehouse):
    message = encode_feed_message(
        [
            make_ping(),
            make_ping(vehicle_id=""),
            make_ping(vehicle_id=""),
            make_ping(latitude=0.0),
        ]
    )
    # The third payload is synthetic and deliberately corrupt.
    payloads = [
        make_feed_payload(1, BASE_TIME, message),
        make_feed_payload(2, BASE_TIME, None),
        make_feed_payload(3, BASE_TIME, b"oops"),
    ]
    jobs.import_log(
        warehouse, table("pings", [make_ping(), make_ping(), make_ping(after(days=-9))])
    )
    for _ in range(2):
        jobs.backfill_log(warehouse, table("feed_payloads", payloads))
    logged_pings = values(
        warehouse.ping_log().pings("backfilled"), "vehicle_id", "backfilled"
    )
    assert logged_pings == [("", True)] * 2 + [("V", False)] * 3
    assert values(jobs.get_payload_quarantine_table(warehouse).read(), "fetch_id") == [
        2,
        3,
    ]


def test_sample_backfill_matches_brute_force(spark, small_sample):
    logged_pings = pq.read_table(f"{small_sample}/pings.parquet").to_pylist()
    expected = Counter(
        (row["fetch_time"], row["vehicle_id"], False) for row in logged_pings
    )
    archive = pq.read_table(f"{small_sample}/feed_payloads.parquet").to_pylist()
    for row in {
        row["fetch_id"]: row for row in archive if row["status_code"] == 200
    }.values():
        for report in read_reports(row["payload"]) or []:
            key = (row["fetch_time"], report.get("vehicle_id", ""))
            has_position = all(
                abs(report.get(axis, 0)) > 0 for axis in ("latitude", "longitude")
            )
            if has_position and (*key, False) not in expected:
                expected[(*key, True)] += 1

    log = ingestion.archive_backfill(spark, small_sample)
    assert Counter(values(log, "fetch_time", "vehicle_id", "backfilled")) == expected


def test_weekly_refresh_uses_new_network_and_only_warns_on_failed_checks(
    table, warehouse, caplog
):
    jobs.import_log(warehouse, table("pings", [make_ping()]))
    for arrival_time in ("7:58:00", "7:55:00"):
        jobs.run_weekly_refresh(
            warehouse, table("schedule_lines", make_timetable_package(arrival_time))
        )
    assert values(warehouse.marts().read("otp_hourly"), "median_delay_minutes") == [5]
    assert values(warehouse.quarantine().read("rejected_lines"), "line_text") == [
        "T,P,north"
    ]
    assert (
        "Check unique on corridor_performance.geometry_wkt has 1 failures."
        in caplog.messages
    )


def test_failed_load_keeps_previous_network_and_aborts_rebuild(table, warehouse):
    jobs.load_network(
        warehouse, table("schedule_lines", make_timetable_package("7:58:00"))
    )
    failing_col = F.raise_error("lost").cast("string")
    with (
        patch("kerbwatch.operators.shapes.line_string", return_value=failing_col),
        pytest.raises(Exception, match="lost"),
    ):
        jobs.run_weekly_refresh(
            warehouse, table("schedule_lines", make_timetable_package("7:55:00"))
        )
    assert values(warehouse.network().read("stop_times"), "arrival_time") == ["7:58:00"]
    assert warehouse.marts().is_new


def test_failed_quarantine_write_keeps_previous_network(table, warehouse):
    jobs.load_network(
        warehouse, table("schedule_lines", make_timetable_package("7:58:00"))
    )
    with stopping_when(lambda s: s.path.endswith("/quarantine")), pytest.raises(
        InterruptedError
    ):
        jobs.load_network(
            warehouse, table("schedule_lines", make_timetable_package("7:55:00"))
        )
    assert values(warehouse.network().read("stop_times"), "arrival_time") == ["7:58:00"]


def test_rejects_entire_batch_if_any_package_is_incomplete(
    spark, data, table, warehouse
):
    complete_package = [
        *make_schedule_lines("routes.txt", "route_id", "A", "B", "too,many"),
        *make_schedule_lines("stops.txt", "stop_id,stop_lat,stop_lon"),
        *make_schedule_lines("trips.txt", "trip_id,route_id,shape_id"),
        *make_schedule_lines("stop_times.txt", "trip_id,stop_sequence,stop_id"),
        *make_schedule_lines(
            "shapes.txt", "shape_id,shape_pt_sequence,shape_pt_lat,shape_pt_lon"
        ),
    ]
    incomplete_package = make_schedule_lines(
        "stops.txt", "stop_id,stop_lat", package_id=2
    )
    accepted, rejected = (
        sorted(network.package_admission(spark, folder).collect())
        for lines in (complete_package, complete_package + incomplete_package)
        for folder in [data(schedule_lines=lines, routes=[{"route_id": "R"}])]
    )
    assert accepted[0] == (1, "routes.txt", "ok", 1, True, 1, 2)
    assert rejected[0] == (1, "routes.txt", "ok", 1, False, 1, 1)
    assert Counter(row.status for row in rejected) == {
        "ok": 5,
        "missing": 4,
        "bad_header": 1,
    }
    assert not jobs.validate_and_load_network(
        warehouse, table("schedule_lines", [])
    ).published


def test_audit_reports_invalid_table_without_modifying_it(table, warehouse):
    jobs.import_log(warehouse, table("pings", [make_ping(), make_ping(after(1))]))
    jobs.run_weekly_refresh(
        warehouse, table("schedule_lines", make_timetable_package("7:58:00"))
    )
    mart_store = warehouse.marts()
    mart_store.publish(
        otp_hourly=mart_store.read("otp_hourly").withColumn(
            "otp_percentage", F.lit(101.0)
        )
    )

    rows = dashboard.audit(warehouse, jobs.load_stored_views(warehouse)).collect()

    audit = {row.table_name: row for row in rows}
    assert len(audit) == 10 and warehouse.marts().commit == mart_store.commit
    assert audit["otp_hourly"][3:] == (BASE_TIME, 5, 1, 1)
    assert audit["pings"][3:] == (after(1), 0, 0, 0) and audit["pings"].stored_bytes > 0
    assert audit["congestion_analysis"][1:] == (4, None, None, 2, 0, 0)


def test_audit_includes_empty_tables(spark, empty_data):
    assert values(marts.warehouse_audit(spark, empty_data), "row_count") == [0] * 10


def test_history_and_sketches_persist_beyond_retention_window(spark, data, warehouse):
    first_day = [make_ping(after(1)), make_ping(after(40), vehicle_id="W")]
    two_days_later = [first_day[1], make_ping(after(3, days=2))]
    for pings in (first_day, two_days_later, two_days_later):
        views = MartViews.of_folder(
            spark, data(pings=pings, stop_times=[make_stop_time()])
        )
        jobs.upsert_otp_history(warehouse, views)
        jobs.upsert_vehicle_sketches(warehouse, views.log)
    history = collect_by_key(
        jobs.otp_history(warehouse).read(), "performance_hour", "median_delay_minutes"
    )
    ping_counts = collect_by_key(
        jobs.get_vehicle_sketches_table(warehouse).read(), "hour", "ping_count"
    )
    assert history == {BASE_TIME: 1, after(days=2): 3}
    assert ping_counts == {BASE_TIME: 2, after(days=2): 1}
