"""Tests that writes to stored tables are atomic."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from kerbwatch.sources.partitioning import hour_partition, hour_partition_name
from kerbwatch.sources.store import PartitionedTable
from tests.support.compare import collect_by_key, values
from tests.support.faults import fail_first_attempt
from tests.support.rows import BASE_TIME, after


def make_failing_df(spark: SparkSession) -> DataFrame:
    return spark.range(4).selectExpr("IF(id = 3, raise_error('lost'), id) AS id")


def make_readings(spark: SparkSession, *rows: tuple[datetime, str, int]) -> DataFrame:
    return spark.createDataFrame(
        list(rows), "time timestamp_ntz, key string, value int"
    )


@pytest.fixture
def table(warehouse) -> Callable[[], PartitionedTable]:
    return partial(warehouse.table, "readings", hour_partition("time"))


def test_failed_publish_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.marts().publish(a=spark.range(1), b=spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        warehouse.marts().publish(a=spark.range(9), b=make_failing_df(spark))
    assert [warehouse.marts().read(name).count() for name in "ab"] == [1, 2]


def test_task_retry_does_not_duplicate_rows(spark, warehouse):
    warehouse.marts().publish(a=fail_first_attempt(spark.range(0, 50_000, 1, 2)))
    assert warehouse.marts().read("a").count() == 50_000


def test_reader_has_snapshot_isolation(spark, warehouse):
    warehouse.marts().publish(a=spark.range(1))
    reader = warehouse.marts()
    warehouse.marts().publish(a=spark.range(5))
    assert (reader.read("a").count(), warehouse.marts().read("a").count()) == (1, 5)
    (unused_dir,) = warehouse.unused_folders()
    assert unused_dir in reader.read("a").inputFiles()[0]


def test_conflicting_write_fails_without_overwriting_first_commit(spark, table):
    first_writer, second_writer = table(), table()
    first_writer.append(make_readings(spark, (BASE_TIME, "first", 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(make_readings(spark, (BASE_TIME, "second", 1)))
    assert values(table().read(), "key") == ["first"]


def test_append_skips_already_committed_batches(spark, table):
    for progress in [("a", 0), ("a", 0), ("a", 1), ("a", 0), ("b", 0)]:
        table().append(make_readings(spark, (BASE_TIME, *progress)), progress)
    assert values(table().read(), "key", "value") == [("a", 0), ("a", 1), ("b", 0)]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table().append(
        make_readings(
            spark, (after(0), "a", 1), (after(60), None, 2), (after(60), "b", 3)
        )
    )
    table().upsert(
        make_readings(spark, (after(60), None, 4), (after(120), "c", 5)),
        ["time", "key"],
    )
    assert collect_by_key(table().read(), "key", "value") == {
        "a": 1,
        None: 4,
        "b": 3,
        "c": 5,
    }
    assert table().changed_since(1) == [
        hour_partition_name(after(60)),
        hour_partition_name(after(120)),
    ]


def test_latest_commit_is_found_across_commit_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr("kerbwatch.sources.store._COMMITS_PER_FOLDER", 2)
    for row_count in range(1, 6):
        warehouse.marts().publish(a=spark.range(row_count))
    assert warehouse.marts().read("a").count() == 5
