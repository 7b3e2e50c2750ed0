"""Sessionize the ping log into traces: one vehicle's continuous reporting under one trip id."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import gtfs_timestamp, local_date, minutes_between
from kerbwatch.functions.columns import nulls_last_key
from kerbwatch.functions.geo import has_position, is_valid_coordinate
from kerbwatch.operators.arrivals import NO_COLOCATION, SCHEDULED_ARRIVAL_COL
from kerbwatch.operators.pings import filter_valid_coordinates
from kerbwatch.operators.timetable import parse_stop_times
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.colocation import Colocation
from kerbwatch.scale.sequences import SequenceFactory, in_order

TRACE_KEYS = ("vehicle_id", "trip_id", "trace_start")

# Without a trip id, only a reporting gap separates one trip from the next.
_MAX_GAP_WITHOUT_TRIP = timedelta(minutes=10)


def build_trace_fixes(
    pings: DataFrame,
    max_gap: timedelta = timedelta(hours=1),
    arrange: SequenceFactory = in_order,
) -> DataFrame:
    """Return each trace's deduplicated fixes: ``fetch_time``, ``lat``, ``lon``, ``stop_sequence``.

    A trace ends only at a reporting gap, and its fixes have consecutive ``fix_number`` values.
    Consecutive duplicate positions, caused by a frozen receiver or a stationary vehicle, are
    dropped, as are additional positions with the same fetch time.
    """
    partition_cols = ["vehicle_id", "trip_id"]
    fix_cols = ["fetch_time", "lat", "lon", "stop_sequence"]
    fixes = (
        filter_valid_coordinates(pings.filter("vehicle_id != ''"))
        .select(
            *partition_cols,
            "fetch_time",
            "latitude",
            "longitude",
            "current_stop_sequence"
        )
        .toDF(*partition_cols, *fix_cols)
        .filter(is_valid_coordinate("lat", "lon"))
    )
    gap_threshold = F.when(F.col("trip_id") == "", _MAX_GAP_WITHOUT_TRIP).otherwise(
        max_gap
    )
    is_trace_start = F.isnull("last_time") | (
        F.col("fetch_time") > F.col("last_time") + gap_threshold
    )
    is_new_fix = is_trace_start | F.expr(
        "fetch_time > last_time AND (lat != last_lat OR lon != last_lon)"
    )
    return (
        arrange(fixes, partition_cols, fix_cols, copies_matter=False)
        .previous(last_time="fetch_time", last_lat="lat", last_lon="lon")
        .running_sum("fix_number", is_new_fix.cast("int"))
        .running_max("trace_start", F.when(is_trace_start, F.col("fetch_time")))
        .rows.filter(is_new_fix)
        .select(*TRACE_KEYS, "fix_number", *fix_cols)
    )


def get_located_stop_times(
    stop_times: DataFrame, stops: DataFrame, trip_colocation: Colocation = NO_COLOCATION
) -> DataFrame:
    """Return one row per trip and stop sequence, with its time, if any, and stop coordinates."""
    located_stops = stops.filter(
        has_position("stop_lat", "stop_lon")
        & is_valid_coordinate("stop_lat", "stop_lon")
    )
    stop_time = F.struct(
        *nulls_last_key("arrival_seconds"), "stop_id", "stop_lat", "stop_lon"
    )
    return (
        trip_colocation.dealt(
            parse_stop_times(stop_times).join(located_stops, "stop_id")
        )
        .groupBy("trip_id", "stop_sequence")
        .agg(F.min(stop_time).alias("call"))
        .select("trip_id", "stop_sequence", "call.*")
        .drop("arrival_seconds_is_null")
    )


def with_nearest_schedule(
    df: DataFrame, time_col: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score ``time_col`` against ``arrival_seconds`` on the service date that brings them closest.

    Adds ``service_date``, the scheduled time and ``delay_minutes``. Unlike standard scoring, this
    handles trips that cross midnight or a daylight saving time transition.
    """
    service_noon = F.timestamp_add(
        "SECOND", F.expr("12 * 3600 - arrival_seconds"), time_col
    )
    return (
        df.withColumn(
            "service_date",
            local_date(F.coalesce(service_noon, F.col(time_col)), rules.zone),
        )
        .withColumn(
            SCHEDULED_ARRIVAL_COL,
            gtfs_timestamp("service_date", "arrival_seconds", rules.zone),
        )
        .withColumn("delay_minutes", minutes_between(SCHEDULED_ARRIVAL_COL, time_col))
    )
