"""Reports on the three marts, their data quality checks and the jobs that publish them."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.operators import quality
from kerbwatch.plans import dashboard, jobs
from kerbwatch.plans.views import MartViews, make_network_reader
from kerbwatch.scale.scratch import stage_if_large
from kerbwatch.sources.inputs import DataFolder
from kerbwatch.sources.warehouse import Warehouse

# The column that measures input volume for each mart.
_VOLUME_COLS = {
    "otp_hourly": "total_arrivals",
    "corridor_performance": "total_tracked_pings",
    "ingestion_health": "records_ingested",
}


def otp_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly on-time performance and congestion for each route.

    This is the main dashboard table, with one row per route and UTC hour that has scored arrivals.
    It is published and validated before it is returned.
    """
    mart_df = MartViews.of_folder(spark, data_dir).otp_hourly()
    return jobs.publish_mart(Warehouse.fresh(spark), "otp_hourly", mart_df)


def corridor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic metrics per route, shape and direction for display on a map.

    Each row holds the share of bottleneck pings, the median and 15th percentile speed, and the line
    geometry. The table is published and validated before it is returned.
    """
    mart_df = MartViews.of_folder(spark, data_dir).corridor_performance()
    return jobs.publish_mart(Warehouse.fresh(spark), "corridor_performance", mart_df)


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ping count, vehicle count and preceding gap for each minute of the window.

    A drop or gap means that the other marts are based on less data. The table is published and
    validated before it is returned.
    """
    mart_df = MartViews.of_folder(spark, data_dir).ingestion_health()
    return jobs.publish_mart(Warehouse.fresh(spark), "ingestion_health", mart_df)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data quality check, with counts of rows checked and failures.

    Covers the congestion view and the three marts without publishing any tables.
    """
    views = MartViews.of_folder(spark, data_dir)
    marts = views.marts()
    # The uniqueness check scans this table a second time.
    marts["corridor_performance"] = stage_if_large(marts["corridor_performance"])
    return quality.run_checks(marts | views.tested_views())


def marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three marts together, run their data quality checks and return a summary.

    All three use the same window, so dashboards see a consistent snapshot. The summary has one row
    per mart with its size and number of failed checks.
    """
    warehouse = Warehouse.fresh(spark)
    jobs.refresh_marts(warehouse, MartViews.of_folder(spark, data_dir))
    marts = warehouse.marts()
    summary_dfs = (
        marts.read(name).agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(volume_col)).alias("total"),
        )
        for name, volume_col in _VOLUME_COLS.items()
    )
    failures_df = (
        marts.read("quality_report")
        .groupBy(F.col("model").alias("mart"))
        .agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    )
    return reduce(DataFrame.unionByName, summary_dfs).join(failures_df, "mart")


def realtime_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-minute cycle once on the folder's pings and frames; return the new hourly mart.

    Appends new frames to the ping log, purges expired rows and rebuilds the marts from the
    retained rows.
    """
    folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark, pings=folder.read("pings"))
    jobs.realtime_cycle(
        warehouse, folder.read("feed_frames"), make_network_reader(folder)
    )
    return warehouse.marts().read("otp_hourly")


def full_weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming timetable, rebuild the marts and return the new corridor mart.

    The folder's existing network tables are ignored. If the load fails, the run aborts before
    anything is rebuilt.
    """
    folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    jobs.run_weekly_refresh(
        warehouse, folder.read("schedule_lines"), folder.read("pings")
    )
    return warehouse.marts().read("corridor_performance")


def otp_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily upsert for two consecutive days and return the hourly history table.

    Unlike the marts, the history retains rows that fall outside the window. Each row records which
    run last wrote it.
    """
    warehouse = Warehouse.fresh(spark)
    views = MartViews.of_folder(spark, data_dir)
    if views.as_of is not None:
        jobs.upsert_otp_history(warehouse, views.at(views.as_of - timedelta(days=1)))
    jobs.upsert_otp_history(warehouse, views)
    return jobs.otp_history(warehouse).read()


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-minute cycle once and build the four dashboard panels from the stored tables.

    All panels use the same snapshot of the ping log. ``panel`` identifies each row's panel.
    """
    folder = DataFolder(spark, data_dir)
    warehouse = _copy_to_warehouse(folder)
    views = jobs.realtime_cycle(warehouse, folder.read("feed_frames"), keep_views=True)
    return dashboard.build_all_panels(views)


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ping log, network and marts, then report their size, freshness and failed checks.

    The audit itself is read-only, so stale or corrupt tables are reported without being repaired.
    """
    warehouse = _copy_to_warehouse(DataFolder(spark, data_dir))
    views = jobs.load_stored_views(warehouse)
    jobs.refresh_marts(warehouse, views, keep_views=True)
    return dashboard.audit(warehouse, views)


def _copy_to_warehouse(folder: DataFolder) -> Warehouse:
    warehouse = Warehouse.fresh(folder.spark, pings=folder.read("pings"))
    jobs.import_network(warehouse, make_network_reader(folder))
    return warehouse
