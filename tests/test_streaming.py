"""Tests that streams match batch results across orderings, batch boundaries, restarts and replays."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from kerbwatch.plans import jobs
from kerbwatch.reports.sql import statement
from kerbwatch.rules import DEFAULT_RULES
from kerbwatch.sources.inputs import DataFolder
from kerbwatch.sources.partitioning import hour_partition, hour_partition_name
from kerbwatch.sources.store import Progress
from kerbwatch.sources.warehouse import Warehouse
from kerbwatch.streaming.batches import StreamJob
from kerbwatch.streaming.catalog import STREAM_JOBS
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_by_key, values
from tests.support.faults import stopping_when
from tests.support.rows import (
    after,
    make_stop_time,
    frame,
    input_table,
    append_table_file,
    make_ping,
    make_schedule_lines,
    write_tables,
)

FRAME_JOBS = ("ping_ingest", "delay_alerts", "bottleneck_alerts")


def wired(name: str, folder: Path, warehouse: Warehouse) -> StreamJob:
    inputs = DataFolder(warehouse.spark, str(folder), files_per_batch=1)
    return STREAM_JOBS[name](inputs, warehouse, DEFAULT_RULES)


def split_into_out_of_order_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into three time-ordered batches, assigning about a third to a random batch."""
    rng, batches = Random(9), [[], [], []]
    for n, row in enumerate(sorted(rows, key=lambda row: row["fetch_time"])):
        in_order_batch = batches[n * len(batches) // len(rows)]
        (rng.choice(batches) if rng.random() < 1 / 3 else in_order_batch).append(row)
    return batches


def run_roughly(spark: SparkSession, name: str, folder: Path, tables: dict) -> pa.Table:
    """Restart a job for each input batch, injecting a failure so the second batch is replayed."""
    source_table = "feed_frames" if name in FRAME_JOBS else "pings"
    first_batch, second_batch, third_batch = split_into_out_of_order_batches(
        tables[source_table]
    )
    make_job = partial(wired, name, folder, Warehouse(spark, str(folder / "warehouse")))

    def process_then_fail(batch_df: DataFrame, progress: Progress) -> None:
        make_job().handle(batch_df, progress)
        raise InterruptedError("stopped by the test")

    write_tables(folder, **tables | {source_table: first_batch})
    make_job().drain()
    append_table_file(folder, source_table, second_batch)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(make_job(), handle=process_then_fail).drain()
    append_table_file(folder, source_table, third_batch)
    return make_job().drain().toArrow()


@pytest.fixture(scope="module")
def rough_runs(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected jobs concurrently with restarts and replays, returning a future per job."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "rough_runs" in test.fixturenames
    ]
    tables = generate_edge_case_tables()
    make_temp_dir = tmp_path_factory.mktemp
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_roughly, spark, name, make_temp_dir(name), tables)
            for name in job_names
        }


@pytest.mark.parametrize("job", ["minute_health", "vehicle_positions"])
def test_job_starts_with_empty_source_directory(warehouse, tmp_path, job):
    (tmp_path / "pings.parquet").mkdir()
    assert wired(job, tmp_path, warehouse).drain().count() == 0
    append_table_file(tmp_path, "pings", [make_ping()])
    assert wired(job, tmp_path, warehouse).drain().count() == 1


def test_running_job_processes_new_files(warehouse, tmp_path):
    write_tables(tmp_path, pings=[make_ping()])
    job = wired("ping_dedup", tmp_path, warehouse)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_table_file(tmp_path, "pings", [make_ping(), make_ping(after(1))])
        # Wait twice: the first call can return on a listing that started before the file was written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "fetch_time") == [after(0), after(1)]


def test_late_ping_merges_two_sessions(warehouse, tmp_path):
    midnight = 8 * 60
    write_tables(
        tmp_path,
        pings=[make_ping(after(midnight - 9)), make_ping(after(midnight + 11))],
    )
    assert wired("vehicle_sessions", tmp_path, warehouse).drain().count() == 2
    append_table_file(tmp_path, "pings", [make_ping(after(midnight + 1), trip_id="U")])
    (session,) = wired("vehicle_sessions", tmp_path, warehouse).drain().collect()
    assert session == ("V", after(midnight - 9), after(midnight + 11), 3, 2)


def test_late_ping_updates_arrival_despite_failure_between_table_commits(
    warehouse, tmp_path
):
    make_job = partial(wired, "hourly_delays", tmp_path, warehouse)
    write_tables(tmp_path, pings=[make_ping(after(70))], stop_times=[make_stop_time()])
    assert make_job().drain().collect() == [(after(60), "R", 1, 0, 70)]
    append_table_file(tmp_path, "pings", [make_ping(after(4))])
    with (
        stopping_when(lambda store: store.path.endswith("/hourly_delays")),
        pytest.raises(StreamingQueryException),
    ):
        make_job().drain()
    assert make_job().drain().collect() == [(after(0), "R", 1, 1, 4)]


def test_late_ping_updates_headway_of_next_arrival(warehouse, tmp_path):
    pings = [make_ping(after(-20), trip_id="A"), make_ping(after(100), trip_id="C")]
    write_tables(
        tmp_path,
        pings=pings,
        stop_times=[make_stop_time(trip_id=trip_id) for trip_id in "ABC"],
    )
    wired("headways", tmp_path, warehouse).drain()
    append_table_file(tmp_path, "pings", [make_ping(after(30), trip_id="B")])
    append_table_file(tmp_path, "pings", [make_ping(latitude=None)])
    headways_df = wired("headways", tmp_path, warehouse).drain()
    assert collect_by_key(headways_df, "trip_id", "headway_minutes") == {
        "A": None,
        "B": 50,
        "C": 70,
    }


def test_late_frame_retracts_alert(warehouse, tmp_path):
    write_tables(
        tmp_path,
        pings=[make_ping(after(1, days=-1), trip_id=trip_id) for trip_id in "ABCDE"],
        stop_times=[make_stop_time(trip_id=trip_id) for trip_id in "ABCDE"],
        feed_frames=[
            frame(1, after(20), [make_ping(trip_id="A"), make_ping(trip_id="B")])
        ],
    )
    assert values(wired("delay_alerts", tmp_path, warehouse).drain(), "trip_id") == [
        "A",
        "B",
    ]
    append_table_file(
        tmp_path, "feed_frames", [frame(2, after(5), [make_ping(trip_id="A")])]
    )
    assert values(wired("delay_alerts", tmp_path, warehouse).drain(), "trip_id") == [
        "B"
    ]


def test_ping_three_days_late_is_aggregated_and_rewrites_only_its_partition(
    warehouse, tmp_path
):
    old_fetch_time = after(30, days=-3)
    write_tables(
        tmp_path,
        pings=[make_ping(old_fetch_time, speed=1.0), make_ping(after(30), speed=9.0)],
    )
    wired("route_speeds", tmp_path, warehouse).drain()
    append_table_file(tmp_path, "pings", [make_ping(old_fetch_time, speed=4.0)])
    windows_df = wired("route_speeds", tmp_path, warehouse).drain()
    assert (
        values(windows_df, "avg_speed_mps", "slow_pings")
        == [(2.5, 1)] * 3 + [(9, 0)] * 3
    )
    sums_table = warehouse.table("route_speed_sums", hour_partition("window_start"))
    assert sums_table.changed_since(1) == [hour_partition_name(old_fetch_time)]
    assert not Path(warehouse.stream_checkpoint("route_speeds"), "state").exists()


def test_mismatched_checkpoint_raises_instead_of_skipping_batches(
    warehouse, tmp_path, monkeypatch
):
    write_tables(tmp_path, pings=[make_ping()])
    wired("minute_health", tmp_path, warehouse).drain()
    monkeypatch.setattr(
        warehouse, "stream_checkpoint", lambda name: f"{tmp_path}/new/{name}"
    )
    with pytest.raises(
        StreamingQueryException, match="not the checkpoint that built the tables"
    ):
        wired("minute_health", tmp_path, warehouse).drain()


def test_realtime_cycle_stream_deduplicates_redelivered_frame(
    spark, warehouse, tmp_path
):
    lines = make_schedule_lines(
        "stop_times.txt", "trip_id,stop_sequence,arrival_time", "T,2,8:00:00"
    )
    jobs.load_network(warehouse, input_table(spark, "schedule_lines", lines))
    for _ in range(2):
        append_table_file(tmp_path, "feed_frames", [frame(1, after(3), [make_ping()])])
    hourly_df = wired("realtime_cycle", tmp_path, warehouse).drain()
    assert values(hourly_df, "median_delay_minutes") == [3]
    assert warehouse.ping_log().pings().count() == 1
