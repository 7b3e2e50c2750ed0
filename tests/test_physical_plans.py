"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kerbwatch.operators import punctuality
from kerbwatch.plans.views import Views
from kerbwatch.reports import delays, ingestion, marts, network, traffic
from kerbwatch.scale.sizes import GROUP_LIMIT_SETTING
from tests.support.rows import after, append_table_file, make_ping, trip, write_tables


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def session(spark) -> SparkSession:
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return verbose_session


@pytest.fixture
def writes(session, monkeypatch) -> list[str]:
    """Record each Parquet write's plan, lowering the group limit so the sample counts as large."""
    session.conf.set(GROUP_LIMIT_SETTING, "1000")
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_scan_uses_time_filter_pushdown_and_column_pruning(session, small_sample):
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)",
        get_executed_plan(delays.first_arrivals(session, small_sample)),
    ).groups()
    assert "GreaterThanOrEqual(fetch_time" in pushed_filters
    assert not re.search("vehicle_id|speed|bearing", read_schema)


def test_unused_frame_fields_are_pruned(session, small_sample):
    plan = get_executed_plan(ingestion.late_frames(session, small_sample))
    (read_schema,) = re.findall("ReadSchema: .*", plan)
    assert "status_code" not in read_schema


def test_bottleneck_speed_filter_is_pushed_below_join(session, small_sample):
    bottlenecks_df = Views.of_folder(session, small_sample).flagged_pings.filter(
        "is_congestion_bottleneck"
    )
    assert re.search(
        r"DataFilters: .*<= 2\.2.*Format", get_executed_plan(bottlenecks_df)
    )


def test_trip_timeline_shuffles_once(session, small_sample):
    assert (
        get_executed_plan(delays.trip_timeline(session, small_sample)).count("Exchange")
        == 1
    )


def test_all_ping_joins_use_skew_join_optimization(session, tmp_path):
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    write_tables(tmp_path, trips=[trip()], routes=[{"route_id": "R", "route_type": 3}])
    for _ in range(4):
        append_table_file(
            tmp_path, "pings", [make_ping(after(n), speed=n / 50) for n in range(500)]
        )

    plan = get_executed_plan(traffic.congestion_analysis(session, str(tmp_path)))

    assert plan.count("SortMergeJoin") == plan.count("SortMergeJoin(skew=true)") == 3


@pytest.mark.parametrize("report", [marts.marts_refresh, marts.quality_report])
def test_large_ping_log_is_scanned_once_per_output_table(
    session, small_sample, writes, report
):
    plans = get_executed_plan(report(session, small_sample)) + "".join(writes)
    assert (plans.count("/pings.parquet"), plans.count("/trips.parquet")) == (3, 1)
    assert "hashpartitioning(geometry_wkt" not in plans


def test_hourly_performance_uses_single_aggregation(session, small_sample):
    views = Views.of_folder(session, small_sample)
    congestion_df = traffic.congestion_hourly(session, small_sample)
    hourly_df = punctuality.compute_hourly_performance(
        views.scored_arrivals, congestion_df, views.network("routes")
    )
    exchange_pattern = r"Exchange hashpartitioning\(performance_hour#\d+, service_date"
    assert len(re.findall(exchange_pattern, get_executed_plan(hourly_df))) == 1


def test_large_schedule_files_are_not_shuffled(session, small_sample, writes):
    network.schedule_file_rejects(session, small_sample)
    assert "BroadcastHashJoin" in writes[-1] and "hashpartitioning" not in writes[-1]
