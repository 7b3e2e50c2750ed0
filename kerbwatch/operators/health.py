"""Ingestion health metrics: volume per minute, gaps and outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.functions.clock import minutes_between, seconds_between, truncate_utc
from kerbwatch.rules import DEFAULT_RULES, Rules

_MINUTE_COL = "ingestion_minute"


def minute_volume(tracked: DataFrame) -> DataFrame:
    """Compute the ping count, exact distinct vehicle count and latest ping time per minute."""
    return tracked.groupBy(
        truncate_utc("minute", "ping_timestamp").alias(_MINUTE_COL)
    ).agg(
        F.count("*").alias("records_ingested"),
        F.count_distinct("vehicle_id").alias("active_reporting_vehicles"),
        F.max("ping_timestamp").alias("latest_ping_in_minute"),
    )


def _lag_by_minute(column: str) -> Column:
    """Return ``column`` from the previous row, ordered by minute.

    The unpartitioned window is safe: there are at most 1,440 rows a day, regardless of fleet size.
    """
    return F.lag(column).over(Window.orderBy(_MINUTE_COL))


def ingestion_health(tracked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute per-minute volume and ingestion gaps, and flag the minutes when a rebuild is due.

    The table stores the latest ping's timestamp rather than its age, which would go stale.
    """
    gap_seconds = seconds_between(_lag_by_minute(_MINUTE_COL), _MINUTE_COL)
    return (
        minute_volume(tracked)
        .withColumn("seconds_since_last_ingest", gap_seconds.try_cast("int"))
        .withColumn("dbt_run_expected", F.minute(_MINUTE_COL) == rules.refresh_minute)
    )


def find_outages(pings: DataFrame) -> DataFrame:
    """Find runs of whole minutes without pings, with the vehicle counts before and after each."""
    active_minutes = pings.groupBy(
        truncate_utc("minute", "fetch_time").alias(_MINUTE_COL)
    ).agg(F.expr("count(DISTINCT nullif(vehicle_id, '')) AS vehicles"))
    outage_start = _lag_by_minute(_MINUTE_COL) + timedelta(minutes=1)
    return active_minutes.select(
        outage_start.alias("outage_start"),
        F.col(_MINUTE_COL).alias("resumed_at"),
        minutes_between(outage_start, _MINUTE_COL)
        .cast("long")
        .alias("missing_minutes"),
        _lag_by_minute("vehicles").alias("vehicles_before"),
        F.col("vehicles").alias("vehicles_after"),
    ).filter("missing_minutes > 0")
