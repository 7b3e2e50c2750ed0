"""Read-only queries for the dashboard panels and the warehouse audit."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.operators import congestion, fleet, punctuality, quality
from kerbwatch.operators.timetable_text import LAYOUTS
from kerbwatch.plans.views import MartViews, Views
from kerbwatch.scale.concurrent import run_concurrently
from kerbwatch.sources.warehouse import Warehouse

_MARTS = ("otp_hourly", "corridor_performance", "ingestion_health")
# The timestamp column used to measure each table's freshness.
_TIMESTAMP_COLS = {
    "ping_log": "fetch_time",
    "otp_hourly": "performance_hour",
    "ingestion_health": "latest_ping_in_minute",
}


def system_kpis(views: Views) -> DataFrame:
    kpi_inputs = views.prepared().flagged_pings, views.scored_arrivals
    return fleet.compute_system_kpis(
        views.tracked, *kpi_inputs, views.as_of, views.rules
    )


def fleet_status(views: Views) -> DataFrame:
    network_tables = map(views.network, ("stop_times", "routes"))
    return fleet.compute_fleet_status(
        views.tracked, *network_tables, views.as_of, views.rules
    )


def stop_level_otp(views: Views) -> DataFrame:
    return punctuality.compute_stop_punctuality(
        views.scored_arrivals, views.network("stops"), views.rules
    )


def daily_congestion_trend(views: Views) -> DataFrame:
    return congestion.compute_daily_trend(views.flagged_pings, views.rules)


PANELS = {
    panel.__name__: panel
    for panel in (system_kpis, fleet_status, stop_level_otp, daily_congestion_trend)
}


def build_all_panels(views: Views) -> DataFrame:
    """Union every ``panel`` from one snapshot of the log. Columns a panel lacks are null."""
    builders = (partial(panel, views.prepared()) for panel in PANELS.values())
    panels = zip(
        PANELS, run_concurrently(views.log.sparkSession, *builders), strict=True
    )
    return _union_by_name(
        df.select(F.lit(name).alias("panel"), "*") for name, df in panels
    )


def audit(warehouse: Warehouse, views: MartViews) -> DataFrame:
    """Report size, freshness and failed quality checks for the stored log, network and marts."""
    marts = warehouse.marts()
    tables_to_check = {name: marts.read(name) for name in _MARTS}
    tables_to_check["congestion_analysis"] = views.congestion_analysis()
    sizes = (
        warehouse.table_sizes(**_TIMESTAMP_COLS)
        .replace("ping_log", "pings", "table_name")
        .filter(F.col("table_name").isin("pings", *LAYOUTS, *_MARTS))
    )
    # Include the ping log even if it has never been initialized.
    log_placeholder = warehouse.spark.sql("SELECT 'pings' AS table_name")
    checks = quality.run_checks(tables_to_check).withColumnsRenamed(
        {"model": "table_name", "rows_checked": "row_count"}
    )
    return (
        _union_by_name([sizes, log_placeholder, checks])
        .groupBy("table_name")
        .agg(
            F.zeroifnull(F.max("row_count")).alias("row_count"),
            F.max("bytes").alias("stored_bytes"),
            F.max("newest_time").alias("newest_time"),
            F.count("passed").alias("checks_run"),
            F.count_if(~F.col("passed")).alias("failed_checks"),
            F.zeroifnull(F.sum("failures")).alias("failures"),
        )
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
