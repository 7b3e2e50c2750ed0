"""Reports on the vehicle feed and ping log, including those that run the ingestion jobs."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.functions.clock import timestamp_literal, truncate_utc
from kerbwatch.operators import feed, health, pings
from kerbwatch.plans import jobs
from kerbwatch.plans.views import Views
from kerbwatch.rules import DEFAULT_RULES
from kerbwatch.scale.scratch import stage
from kerbwatch.sources.inputs import DataFolder
from kerbwatch.sources.warehouse import Warehouse


def flatten_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successfully fetched frames into one ping row per vehicle report.

    Redelivered frames are deduplicated. Coordinates are not validated at this stage.
    """
    return feed.flatten_frames(DataFolder(spark, data_dir).read("feed_frames"))


def decode_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived GTFS-Realtime payloads into one ping row per vehicle report.

    Truncated or corrupt payloads produce no rows and are quarantined for inspection.
    """
    payloads_df = DataFolder(spark, data_dir).read("feed_payloads")
    return jobs.decode_archive(Warehouse.fresh(spark), payloads_df)


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly reliability and freshness metrics for each operator's feed.

    Counts failed and empty fetches, and measures the latency from the vehicle's timestamp to the
    fetch time.
    """
    return feed.compute_feed_latency(DataFolder(spark, data_dir).read("feed_frames"))


def late_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frames that arrived out of order within their feed, with their lateness.

    Shows how long a consumer must wait before treating an hour as complete.
    """
    return feed.find_late_frames(DataFolder(spark, data_dir).read("feed_frames"))


def clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pings in the log that have valid coordinates."""
    return pings.filter_valid_coordinates(DataFolder(spark, data_dir).read("pings"))


def recent_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized pings in the window that have valid coordinates, with or without a trip."""
    return pings.normalize_pings(
        pings.filter_valid_coordinates(Views.of_folder(spark, data_dir).recent)
    )


def tracked_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings in the window that identify a vehicle's trip and its position along it.

    All delay and congestion metrics are derived from these rows.
    """
    return Views.of_folder(spark, data_dir).tracked


def ping_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each route's pings by outcome: tracked, or the first filter that dropped them.

    Use this to diagnose why a route has little data in the marts.
    """
    views = Views.of_folder(spark, data_dir)
    return pings.compute_filter_funnel(views.log, views.as_of)


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of whole minutes in the ping log, with the fleet size before and after each.

    These are the periods to backfill from the archive.
    """
    return health.find_outages(DataFolder(spark, data_dir).read("pings"))


def realtime_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the folder's frames to its pings, purge expired rows and return the stored log.

    Vehicle reports without a position and previously ingested frames are skipped.
    """
    folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark, pings=folder.read("pings"))
    jobs.ingest_frames(warehouse, folder.read("feed_frames"))
    return warehouse.ping_log().pings()


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ping log from the archive and return it with new rows marked ``backfilled``.

    A vehicle report is inserted only if the log has no row for its vehicle and fetch time.
    """
    folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark, pings=folder.read("pings"))
    jobs.backfill_log(warehouse, folder.read("feed_payloads"))
    return warehouse.ping_log().pings("backfilled")


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge expired rows from the ping log and count deleted and retained rows per UTC date.

    Retained rows are counted from storage to confirm that the purge took effect.
    """
    warehouse = Warehouse.fresh(spark, pings=DataFolder(spark, data_dir).read("pings"))
    ping_log = warehouse.ping_log()
    pre_purge_df = ping_log.pings()
    ping_log.purge(DEFAULT_RULES.window)
    report_df = stage(pings.build_purge_report(pre_purge_df, ping_log.pings()))
    warehouse.free_superseded()
    return report_df


def ping_log_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest frames in hourly batches and count received, retained and on-disk rows per log hour.

    Each cycle reclaims storage for purged or merged data, so only the hour containing the retention
    cutoff may use more space than its retained rows require.
    """
    pings_df, frames_df = map(
        DataFolder(spark, data_dir).read, ("pings", "feed_frames")
    )
    warehouse = Warehouse.fresh(spark, pings=pings_df)
    received_time = F.col("received_time")
    for (hour,) in sorted(
        frames_df.select(truncate_utc("hour", received_time)).distinct().collect()
    ):
        in_hour = (received_time >= timestamp_literal(hour)) & (
            received_time < timestamp_literal(hour + timedelta(hours=1))
        )
        jobs.ingest_frames(warehouse, frames_df.filter(in_hour))
    ping_log = warehouse.ping_log()
    appended_df = pings.filter_valid_coordinates(feed.flatten_frames(frames_df))
    dfs_by_metric = {
        "rows_received": pings_df.select("fetch_time").union(
            appended_df.select("fetch_time")
        ),
        "rows_kept": ping_log.pings(),
        "rows_on_disk": ping_log.rows_on_disk(),
    }
    log_hour = truncate_utc("hour", "fetch_time").alias("log_hour")
    tagged_dfs = (
        df.select(log_hour, F.lit(metric).alias("kind"))
        for metric, df in dfs_by_metric.items()
    )
    count_exprs = (
        F.count_if(F.col("kind") == metric).alias(metric) for metric in dfs_by_metric
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy("log_hour").agg(*count_exprs)


def ping_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ping log to one row per vehicle and fetch, and return it.

    ``copies`` counts the original rows behind each retained row, so totals can be reconciled.
    """
    ping_log = Warehouse.fresh(
        spark, pings=DataFolder(spark, data_dir).read("pings")
    ).ping_log()
    ping_log.compact()
    return ping_log.pings("copies")
