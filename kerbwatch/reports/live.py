"""Reports that run a streaming job on a folder's available data, each in a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.rules import DEFAULT_RULES
from kerbwatch.sources.inputs import DataFolder
from kerbwatch.sources.warehouse import Warehouse
from kerbwatch.streaming.catalog import STREAM_JOBS


def _run_stream_job(job: str, spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    return STREAM_JOBS[job](folder, Warehouse.fresh(spark), DEFAULT_RULES).drain()


def stream_ping_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ping log from a stream of frames.

    Each frame is ingested exactly once, regardless of duplicate or late delivery.
    """
    return _run_stream_job("ping_ingest", spark, data_dir)


def stream_ping_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ping stream and store the result.

    Duplicate frames would otherwise be double-counted downstream.
    """
    return _run_stream_job("ping_dedup", spark, data_dir)


def stream_minute_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute counts of pings and distinct vehicles from the stream."""
    return _run_stream_job("minute_health", spark, data_dir)


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three marts from a stream of pings and return the hourly mart.

    Each micro-batch appends to the ping log, purges expired rows and rebuilds the marts.
    """
    return _run_stream_job("mart_refresh", spark, data_dir)


def stream_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain first arrivals from the stream. Late-arriving pings can move an arrival earlier."""
    return _run_stream_job("first_arrivals", spark, data_dir)


def stream_hourly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain arrival counts, on-time counts and median delay per route and hour."""
    return _run_stream_job("hourly_delays", spark, data_dir)


def stream_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each arrival's headway. An out-of-order arrival corrects the next one's headway."""
    return _run_stream_job("headways", spark, data_dir)


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for incoming arrivals that are both delayed and outliers for their stop.

    Thresholds come from the ping log. An alert is retracted if a late frame invalidates it.
    """
    return _run_stream_job("delay_alerts", spark, data_dir)


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest position of each vehicle for a live map."""
    return _run_stream_job("vehicle_positions", spark, data_dir)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's pings, splitting on gaps of more than ten minutes.

    Many short sessions suggest a failing transponder.
    """
    return _run_stream_job("vehicle_sessions", spark, data_dir)


def stream_route_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed and slow ping count per route in 15-minute windows with a 5-minute slide."""
    return _run_stream_job("route_speeds", spark, data_dir)


def stream_bottleneck_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for incoming low-speed pings on normally free-flowing segments.

    Baselines come from the ping log and are static, so alerts never change.
    """
    return _run_stream_job("bottleneck_alerts", spark, data_dir)
