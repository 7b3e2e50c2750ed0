"""Compare planned runs from the service calendar with runs observed in the feed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import (
    timestamp_literal,
    local_date,
    scheduled_timestamp,
    time_bucket,
)
from kerbwatch.functions.numbers import percentage
from kerbwatch.operators.runs import RUN_KEYS
from kerbwatch.operators.timetable import get_service_dates, parse_stop_times
from kerbwatch.rules import DEFAULT_RULES, Rules

# Upper bound on a stop time's offset from the start of its service date, given a two-digit hour field.
_MAX_SERVICE_DAY_OFFSET = timedelta(hours=101)


def get_runs_between(
    trips: DataFrame,
    parsed_stop_times: DataFrame,
    calendar_dates: DataFrame,
    start: Column,
    end: Column,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return planned runs that overlap a time range, with their ``starts_at`` and ``ends_at``."""
    start_date, end_date = (
        local_date(t, rules.zone) for t in (start - _MAX_SERVICE_DAY_OFFSET, end)
    )
    service_dates = get_service_dates(calendar_dates).filter(
        F.col("service_date").between(start_date, end_date)
    )
    trip_bounds = parsed_stop_times.groupBy("trip_id").agg(
        F.min("arrival_seconds").alias("first"), F.max("arrival_seconds").alias("last")
    )
    return (
        trips.join(service_dates, "service_id")
        .select(*RUN_KEYS)
        .distinct()
        .join(trip_bounds, "trip_id")
        .select(
            *RUN_KEYS,
            scheduled_timestamp("service_date", "first", rules.zone).alias("starts_at"),
            scheduled_timestamp("service_date", "last", rules.zone).alias("ends_at"),
        )
        .filter((F.col("ends_at") >= start) & (F.col("starts_at") <= end))
    )


def get_planned_runs(
    trips: DataFrame,
    stop_times: DataFrame,
    calendar_dates: DataFrame,
    as_of: datetime | None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return planned runs fully contained in the window, with their ``starts_at`` and ``ends_at``."""
    start = timestamp_literal(as_of) - rules.window
    end = timestamp_literal(as_of)
    runs = get_runs_between(
        trips, parse_stop_times(stop_times), calendar_dates, start, end, rules
    )
    return runs.filter((F.col("starts_at") >= start) & (F.col("ends_at") <= end))


def compute_missed_trips(
    planned_runs: DataFrame, pings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count planned runs with no matching ping within the plausible delay range, per route and date.

    Pings are pre-aggregated to the first and last fetch time per trip and time bucket. A bucket
    is shorter than any run's search range, so it contains a ping in that range if and only if one
    of those two timestamps is in the range.
    """
    min_delay, max_delay = rules.plausible_delays
    bucket_size = (max_delay - min_delay) / 2
    ping_bounds = pings.groupBy(
        "trip_id", time_bucket("fetch_time", bucket_size).alias("slot")
    ).agg(
        F.min("fetch_time").alias("first_seen"), F.max("fetch_time").alias("last_seen")
    )
    search_range = F.col("starts_at") + min_delay, F.col("ends_at") + max_delay
    buckets = F.sequence(*(time_bucket(bound, bucket_size) for bound in search_range))
    is_observed = F.col("first_seen").between(*search_range) | F.col(
        "last_seen"
    ).between(*search_range)
    return (
        planned_runs.withColumn("slot", F.explode(buckets))
        .join(ping_bounds, ["trip_id", "slot"], "left")
        .groupBy(*RUN_KEYS)
        .agg((F.count_if(is_observed) > 0).alias("ran"))
        .groupBy("route_id", "service_date")
        .agg(
            F.count("*").alias("planned_runs"),
            F.count_if(~F.col("ran")).alias("missed_runs"),
            percentage(F.count_if("ran"), F.count("*")).alias("delivered_percentage"),
        )
    )
