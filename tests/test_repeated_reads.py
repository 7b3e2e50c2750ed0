"""Tests that jobs avoid redundant scans and recomputation without changing their results."""

import re
from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kerbwatch.operators.arrivals import SCHEDULED_ARRIVAL_COL, with_thresholds
from kerbwatch.plans import dashboard, jobs
from kerbwatch.reports import marts
from kerbwatch.reports.sql import statement
from kerbwatch.scale.colocation import colocate
from kerbwatch.scale.crowding import count_and_detect_skew
from kerbwatch.scale.sizes import GROUP_LIMIT_SETTING
from tests.support.compare import run_sql, values
from tests.support.rows import input_table, make_schedule_lines


class Action(NamedTuple):
    method: str
    columns: list[str]
    plan: str


@pytest.fixture(scope="module")
def large(spark) -> SparkSession:
    """Return a session in which the edge-case tables count as large but no trip counts as skewed."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return session


@pytest.fixture
def actions(spark, monkeypatch) -> list[Action]:
    """Record every Parquet write and every ``collect``, ``count`` and ``toArrow`` action."""
    recorded_actions = []

    def spy_on(cls: type, method_name: str, get_df: Callable[..., DataFrame]) -> None:
        original_method = getattr(cls, method_name)

        def record_and_call(self, *args):
            df = get_df(self)
            plan = df._jdf.queryExecution().sparkPlan().toString()
            recorded_actions.append(Action(method_name, df.columns, plan))
            return original_method(self, *args)

        monkeypatch.setattr(cls, method_name, record_and_call)

    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    for method_name in ("collect", "count", "toArrow"):
        spy_on(type(spark.range(0)), method_name, lambda df: df)
    return recorded_actions


def count_writes(actions: list[Action], column: str) -> int:
    return sum(
        action.method == "parquet" and column in action.columns for action in actions
    )


def test_audit_reuses_baselines_and_counts_null_and_duplicate_rows(
    large, awkward_data, actions
):
    audit = {
        row.table_name: row
        for row in marts.warehouse_audit(large, awkward_data).collect()
    }
    (ping_stats,) = run_sql(
        awkward_data, "SELECT count(*), max(fetch_time) FROM pings"
    ).to_pylist()
    expected_view = run_sql(awkward_data, statement("congestion_analysis"))
    assert [audit["pings"].row_count, audit["pings"].newest_time] == list(
        ping_stats.values()
    )
    assert audit["congestion_analysis"].row_count == expected_view.num_rows
    assert count_writes(actions, "stddev_speed") == 1
    # Expect one scan for the ping log's row count and freshness, and one for the view.
    assert sum("/ping_log/" in line for line in actions[-1].plan.splitlines()) == 2


def test_audit_includes_uninitialised_ping_log(spark, warehouse):
    jobs.run_weekly_refresh(warehouse, input_table(spark, "schedule_lines", []))
    rows = dashboard.audit(warehouse, jobs.load_stored_views(warehouse)).collect()
    assert len(rows) == 10 and ("pings", 0, None, None, 0, 0, 0) in rows
    assert warehouse.table_sizes().columns == [
        "table_name",
        "row_count",
        "files",
        "bytes",
    ]


def test_network_tables_read_parsed_lines_with_partition_pruning(
    spark, warehouse, actions
):
    # The last three lines are synthetic and deliberately malformed.
    lines = make_schedule_lines(
        "routes.txt", "route_id,route_type", "A,", "A,", None, ",3", "B,bus", "C"
    )
    jobs.load_network(warehouse, input_table(spark, "schedule_lines", lines))
    _, rejects_plan, *table_plans = (
        action.plan for action in actions if "field_count" not in action.columns
    )
    assert "PartitionFilters: [isnotnull(reason" in rejects_plan
    assert [
        bool(re.search(r"PartitionFilters: \[[^]]*file_name", plan))
        for plan in table_plans
    ] == [True] * 5
    assert (
        values(warehouse.network().read("routes"), "route_id", "route_type")
        == [("A", None)] * 2
    )
    assert warehouse.network().read("stops").isEmpty()
    reasons = values(warehouse.quarantine().read("rejected_lines"), "reason")
    assert reasons == ["bad_fields", "bad_number", "missing_value"]


def test_shared_shuffle_is_planned_with_single_action(large, actions):
    scored_df = large.range(5000).selectExpr(
        "string(id % 50) AS stop_id",
        "DATE '2024-11-04' AS service_date",
        "id / 7 AS delay_minutes",
    )
    assert colocate(scored_df, "stop_id").tasks and len(actions) == 1
    with_thresholds(scored_df)
    assert len(actions) == 2


def test_skew_detection_counts_all_rows_and_detects_null_key_skew(spark):
    df = spark.range(3_000_000).selectExpr("IF(id % 3 = 0, NULL, id % 1000) AS key")
    assert count_and_detect_skew(df, "key") == (3_000_000, True)
    assert count_and_detect_skew(df.dropna(), "key") == (2_000_000, False)
    assert count_and_detect_skew(df.filter("key < 0"), "key") == (0, False)
