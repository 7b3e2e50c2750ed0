"""Tests that large-table plans minimize shuffles and sorts without changing the results."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from kerbwatch.models import delay_forecast
from kerbwatch.operators import arrivals, congestion
from kerbwatch.plans import forecasting
from kerbwatch.plans.views import MartViews, Views
from kerbwatch.reports import ingestion, vehicles
from kerbwatch.scale.colocation import colocate
from kerbwatch.scale.sizes import DEFAULT_GROUP_LIMIT, GROUP_LIMIT_SETTING
from kerbwatch.sources.store import PartitionedTable
from tests.support.compare import assert_same_rows


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the partitioning keys of each hash shuffle in the physical plan."""
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\), [A-Z]", plan)


@pytest.fixture(scope="module")
def large(spark) -> SparkSession:
    """Return a session that treats the sample as large, but no trip or stop as skewed."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def views(large, spark, small_sample) -> list[Views]:
    """Return views of the sample in the large-table session and the default session."""
    return [Views.of_folder(session, small_sample) for session in (large, spark)]


def test_colocate_scales_task_count_with_row_count(spark):
    df = spark.range(40 * DEFAULT_GROUP_LIMIT)
    assert colocate(df, "id").tasks >= 40


def test_served_examples_shuffle_each_table_once(views):
    actual, expected = (
        delay_forecast.build_served_examples(
            view.scored_arrivals, view.network("stop_times")
        )
        for view in views
    )
    assert get_shuffle_keys(actual) == ["trip_id"] * 2
    assert_same_rows(actual.toArrow(), expected.toArrow())


@pytest.fixture
def written_shuffles(monkeypatch) -> list[str]:
    """Record the shuffle keys of every DataFrame written to Parquet."""
    keys, original_write = [], DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        keys.extend(get_shuffle_keys(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return keys


def test_fixes_join_stop_times_without_extra_shuffle(
    large, small_sample, written_shuffles
):
    assert vehicles.unknown_trip_matching(large, small_sample).count() > 0
    assert "trip_id" in written_shuffles
    # Only the timetable aggregation shuffles by (trip_id, stop_sequence).
    assert written_shuffles.count("trip_id, stop_sequence") == 1


def test_recovered_arrivals_reuse_trip_partitioning(
    large, spark, small_sample, written_shuffles
):
    actual = vehicles.recovered_arrivals(large, small_sample)
    assert written_shuffles.count("trip_id, stop_sequence") == 1
    assert_same_rows(
        actual.toArrow(), vehicles.recovered_arrivals(spark, small_sample).toArrow()
    )


def test_forecast_examples_shuffle_once(views):
    actual, expected = (
        delay_forecast.build_forecast_examples(view.scored_arrivals) for view in views
    )
    assert get_shuffle_keys(actual) == ["trip_id"]
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_delay_examples_reuse_arrival_scoring_partitioning(views, written_shuffles):
    actual = forecasting.build_delay_examples(views[0].copy())
    # One shuffle for the pings and one for the timetable.
    assert written_shuffles == ["trip_id", "_their_trip_id"]
    assert_same_rows(
        actual.toArrow(), forecasting.build_delay_examples(views[1]).toArrow()
    )


def test_map_matched_fixes_stay_partitioned_by_trip(large, spark, small_sample):
    actual, expected = (
        vehicles.map_matched_arrivals(s, small_sample) for s in (large, spark)
    )
    assert {keys for keys in get_shuffle_keys(actual) if "trip_id" in keys} == {
        "trip_id"
    }
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_free_flow_pings_skip_shuffle_when_baselines_are_not_broadcast(views):
    actual, expected = (
        congestion.flag_pings(view.directed_pings, view.baselines) for view in views
    )
    assert not any("current_stop_sequence" in keys for keys in get_shuffle_keys(actual))
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_daily_thresholds_shuffle_arrivals_once(views):
    actual, expected = (
        arrivals.with_thresholds(view.scored_arrivals) for view in views
    )
    assert get_shuffle_keys(actual) == ["stop_id"]
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_thresholds_still_use_window_when_one_stop_is_skewed(large, spark):
    def make_skewed_arrivals(session: SparkSession) -> DataFrame:
        return session.range(6000).selectExpr(
            "CASE WHEN id < 1200 THEN 'hub' WHEN id >= 2400 THEN string(id % 50) END AS stop_id",
            "date_add(DATE '2024-11-02', int(id % 3)) AS service_date",
            "id * id % 97 / 4 AS delay_minutes",
        )

    actual, expected = (
        arrivals.with_thresholds(make_skewed_arrivals(session))
        for session in (large, spark)
    )
    assert "Window" in actual._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_otp_hourly_prunes_unused_arrival_columns_before_staging(
    large, spark, small_sample, monkeypatch
):
    expected = MartViews.of_folder(spark, small_sample).marts()["otp_hourly"].toArrow()
    written_cols = set()
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        written_cols.update(writer._df.columns)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert_same_rows(
        MartViews.of_folder(large, small_sample).otp_hourly().toArrow(), expected
    )
    assert "delay_minutes" in written_cols and written_cols.isdisjoint(
        ["trip_id", arrivals.SCHEDULED_ARRIVAL_COL]
    )


@pytest.mark.parametrize(
    "report",
    [
        ingestion.archive_backfill,
        ingestion.ping_log_upkeep,
        ingestion.realtime_ingest,
        ingestion.retention_purge,
    ],
)
def test_large_log_write_uses_small_input_splits_and_concurrent_writers(
    large, small_sample, monkeypatch, report
):
    conf_keys = (
        "spark.sql.maxConcurrentOutputFileWriters",
        "spark.sql.files.maxPartitionBytes",
    )
    writes = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        writes.append((get_shuffle_keys(writer._df), *map(large.conf.get, conf_keys)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert report(large, small_sample).count() > 0
    assert writes[0] == ([], "62", "32m")
    assert [large.conf.get(key, None) for key in conf_keys] == [None, None]


@pytest.fixture
def stored_in_parts(large, tmp_path, monkeypatch):
    """Return a function that writes rows round-robin across table partitions.

    The function returns the write's shuffle keys and its concurrent file writer limit.
    """
    writes = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        max_writers = int(large.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        writes.append((get_shuffle_keys(writer._df), max_writers))
        original_write(writer, path)

    def write_partitions(
        num_partitions: int, is_ordered: bool
    ) -> tuple[list[str], int]:
        df = large.range(0, 5000, 1, 2)
        table = PartitionedTable(
            large, str(tmp_path), (F.col("id") % num_partitions).cast("string")
        )
        table.replace((), df, is_ordered=is_ordered)
        assert len(table.partitions) == num_partitions
        assert_same_rows(table.read().toArrow(), df.toArrow())
        return writes[-1]

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return write_partitions


def test_ordered_write_of_72_partitions_avoids_shuffle_and_sort(stored_in_parts):
    shuffle_keys, max_writers = stored_in_parts(72, is_ordered=True)
    assert not shuffle_keys and max_writers > 72


def test_large_append_avoids_sort_after_shuffle(stored_in_parts):
    shuffle_keys, max_writers = stored_in_parts(5, is_ordered=False)
    assert shuffle_keys == ["part"] and max_writers > 5


def test_write_repartitions_when_partition_count_exceeds_writer_limit(stored_in_parts):
    shuffle_keys, max_writers = stored_in_parts(6 * 24, is_ordered=True)
    assert shuffle_keys == ["part"] and max_writers > 1
