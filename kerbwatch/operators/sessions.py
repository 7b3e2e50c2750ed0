"""Sessionize vehicle pings using an inactivity gap.

A span is a time interval with a vehicle, a trip and a ping count. Merged spans can be merged
again, so sessions can be updated incrementally without reprocessing old pings.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import time_bucket
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.sequences import in_order

SESSION_GAP = timedelta(minutes=10)

_SPAN_ORDER = ("session_start", "session_end", "trip_id")


def build_ping_spans(pings: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate pings into spans no longer than ``gap``, so no span can cross a session boundary."""
    return (
        pings.filter("vehicle_id != ''")
        .groupBy("vehicle_id", "trip_id", time_bucket("fetch_time", gap).alias("slot"))
        .agg(
            F.min("fetch_time").alias("session_start"),
            F.max("fetch_time").alias("session_end"),
            F.count("*").alias("ping_count"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge spans into one per session and trip, each with the start and end of the whole session."""
    total_pings = F.sum("ping_count").alias("ping_count")
    distinct_spans = spans.groupBy("vehicle_id", *_SPAN_ORDER).agg(total_pings)
    continues_session = F.col("session_start") <= F.col("reach_before") + gap
    trip_spans = (
        in_order(distinct_spans, ["vehicle_id"], _SPAN_ORDER)
        .running_max("reach", F.col("session_end"))
        .previous(reach_before="reach")
        .running_max(
            "opened", F.when(continues_session, None).otherwise(F.col("session_start"))
        )
        .rows.groupBy("vehicle_id", "trip_id", F.col("opened").alias("session_start"))
        .agg(F.max("session_end").alias("trip_end"), total_pings)
    )
    session_keys = ["vehicle_id", "session_start"]
    session_ends = trip_spans.groupBy(*session_keys).agg(
        F.max("trip_end").alias("session_end")
    )
    return join_null_safe(trip_spans, session_ends, session_keys).select(*spans.columns)


def sessions(merged: DataFrame) -> DataFrame:
    """Count pings and distinct trips per session in the output of :func:`merge_spans`."""
    return merged.groupBy("vehicle_id", "session_start", "session_end").agg(
        F.sum("ping_count").alias("ping_count"),
        F.expr("count_if(trip_id != '') AS trip_count"),
    )
