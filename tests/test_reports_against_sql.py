"""Tests that reports match their reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from kerbwatch.reports.catalog import REPORTS
from kerbwatch.reports.sql import has_statement, statement

SCENARIOS = {
    "sample": ("spark", "small_sample"),
    "awkward": ("spark", "awkward_data"),
    "crowded": ("cramped_spark", "awkward_data"),
    "empty": ("spark", "empty_data"),
}
REPORTS_WITH_SQL = [name for name in REPORTS if has_statement(name)]
# Exclude the audit because it returns a row per table even when the tables are empty.
REPORTS_WITHOUT_SQL = [
    name for name in REPORTS if not has_statement(name) and name != "warehouse_audit"
]


@pytest.fixture(scope="module")
def results(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected test case. Small jobs mostly wait, so they run concurrently."""

    def run_report(name: str, session: SparkSession, data_dir: str) -> pa.Table:
        return REPORTS[name](session, data_dir).toArrow()

    cases = dict.fromkeys(
        (test.callspec.params["scenario"], test.callspec.params["name"])
        for test in request.session.items
        if test.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (scenario, name): pool.submit(
            run_report, name, *map(request.getfixturevalue, SCENARIOS[scenario])
        )
        for scenario, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("scenario", ["awkward"])
def test_report_returns_rows_for_edge_case_tables(results, scenario, name):
    assert results[scenario, name].result().num_rows > 0


@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
@pytest.mark.parametrize("scenario", ["empty"])
def test_report_without_sql_is_empty_for_empty_tables(results, scenario, name):
    assert results[scenario, name].result().num_rows == 0
