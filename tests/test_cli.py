"""End-to-end CLI tests, from ingesting downloaded files to running dashboard queries."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from kerbwatch.cli import main
from kerbwatch.plans import sql_views
from tests.support.compare import collect_by_key, values
from tests.support.rows import (
    BASE_TIME,
    after,
    make_stop_time,
    make_feed_payload,
    frame,
    make_ping,
    make_schedule_lines,
)
from tests.support.wire import encode_feed_message


def run(*args) -> None:
    main([str(arg) for arg in args])


def write_feed_file(feed_dir: Path, fetch_time: datetime, *pings: dict) -> Path:
    feed_dir.mkdir(exist_ok=True)
    path = feed_dir / f"{fetch_time:%Y%m%dT%H%M%S}.pb"
    path.write_bytes(encode_feed_message(pings))
    return path


def test_daily_workflow_end_to_end(spark, warehouse, tmp_path, capsys):
    (tmp_path / "gtfs").mkdir()
    (tmp_path / "gtfs/routes.txt").write_text(
        "route_id,route_short_name\nR,22\n", "utf-8-sig"
    )
    (tmp_path / "gtfs/stop_times.txt").write_text(
        "trip_id,stop_sequence,arrival_time\nT,2,8:00:00"
    )

    with pytest.raises(SystemExit, match="lacks files or columns"):
        run("weekly", warehouse.path, "--packages", tmp_path / "gtfs")
    run("weekly", warehouse.path, "--packages", tmp_path / "gtfs", "--allow-incomplete")
    run(
        "realtime",
        warehouse.path,
        "--responses",
        write_feed_file(tmp_path / "F", after(4), make_ping()),
    )
    kpi_query = (
        "SELECT active_vehicles, total_arrivals, otp_percentage FROM system_kpis"
    )
    run("sql", warehouse.path, kpi_query, "--output", tmp_path / "headline")
    assert spark.read.parquet(str(tmp_path / "headline")).collect() == [(1, 1, 100)]
    run(
        "backfill",
        warehouse.path,
        "--responses",
        write_feed_file(tmp_path / "F", after(3), make_ping()),
    )
    for command in "compact purge marts history train unused dashboard audit".split():
        run(command, warehouse.path)
    query = "SELECT route_short_name, median_delay_minutes FROM otp_hourly"
    run("sql", warehouse.path, query, "--output", tmp_path / "answer")

    assert spark.read.parquet(str(tmp_path / "answer")).collect() == [("22", 3)]
    assert "/tables/ping_log/data/" in capsys.readouterr().out
    sql_views.register_views(warehouse, sql_views.VIEWS)
    views = ("congestion_analysis", "arrival_performance", "bottleneck_outlook")
    assert [spark.table(name).count() for name in views] == [2, 1, 24]
    row_counts = collect_by_key(spark.table("table_sizes"), "table_name", "row_count")
    assert [row_counts[name] for name in ("ping_log", "otp_history", "stops")] == [
        2,
        1,
        0,
    ]


def test_ingesting_copied_archive_adds_no_duplicates(warehouse, tmp_path):
    write_feed_file(tmp_path / "F", BASE_TIME, make_ping())
    (tmp_path / "F/positions-1730736060.pb").write_bytes(
        encode_feed_message([make_ping()])
    )
    shutil.copytree(tmp_path / "F", tmp_path / "copy/F", copy_function=shutil.copy)
    for archive in ("F", "copy/F"):
        run("ingest", warehouse.path, "--responses", tmp_path / archive)
    assert values(warehouse.ping_log().pings(), "fetch_time") == [BASE_TIME, after(1)]

    (tmp_path / "F/latest.pb").write_bytes(encode_feed_message([make_ping()]))
    with pytest.raises(Exception, match="No fetch time in the file name"):
        run("ingest", warehouse.path, "--responses", tmp_path / "F")


def test_individual_commands_accept_parquet_input(data, warehouse):
    data_dir = data(
        pings=[make_ping(after(days=-3)), make_ping(after(-1))],
        feed_frames=[frame(1, BASE_TIME, [make_ping()])],
        feed_payloads=[
            make_feed_payload(1, after(1), encode_feed_message([make_ping()]))
        ],
        schedule_lines=make_schedule_lines("stops.txt", "stop_id", "007"),
    )
    run("import-log", warehouse.path, "--pings", f"{data_dir}/pings.parquet")
    run("ingest", warehouse.path, "--frames", f"{data_dir}/feed_frames.parquet")
    run("ingest", warehouse.path, "--payloads", f"{data_dir}/feed_payloads.parquet")
    lines_path = f"{data_dir}/schedule_lines.parquet"
    run("network", warehouse.path, "--lines", lines_path, "--allow-incomplete")
    assert values(warehouse.ping_log().pings(), "fetch_time") == [
        after(-1),
        after(0),
        after(1),
    ]
    assert values(warehouse.network().read("stops"), "stop_id") == ["007"]


def test_stream_stops_after_processing_available_input(data, warehouse):
    run(
        "stream",
        warehouse.path,
        "first_arrivals",
        data(pings=[make_ping()]),
        "--zone",
        "Asia/Tokyo",
    )
    arrivals = warehouse.readers()["first_arrivals"]()
    assert values(arrivals, "service_date") == [date(2024, 11, 5)]


def test_report_prints_to_stdout(data, capsys):
    run("report", "scheduled_stop_times", data(stop_times=[make_stop_time("25:10:00")]))
    assert "90600" in capsys.readouterr().out


def test_ingest_requires_input_argument(capsys):
    with pytest.raises(SystemExit):
        run("ingest", "somewhere")
    assert "--frames" in capsys.readouterr().err


def test_mart_rebuild_before_network_load_reports_missing_table(warehouse):
    with pytest.raises(SystemExit, match="network holds no 'trips' yet"):
        run("marts", warehouse.path)
