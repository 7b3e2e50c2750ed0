"""Current fleet status and KPIs for the dashboard."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import epoch_micros, timestamp_literal, local_date
from kerbwatch.functions.columns import nulls_last_key
from kerbwatch.functions.geo import is_valid_coordinate
from kerbwatch.operators.arrivals import (
    ARRIVAL_KEYS,
    find_anomalous_delays,
    get_first_arrivals_for_pings,
    score_arrivals,
)
from kerbwatch.operators.punctuality import arrival_count_aggs, on_time_rate
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.scratch import stage

ACTIVE_WITHIN = timedelta(minutes=5)


def get_latest_per_vehicle(
    pings: DataFrame, time_col: str, *value_cols: str
) -> DataFrame:
    """Return the latest row for each vehicle. Supports streaming DataFrames.

    Ties are broken by ``value_cols`` in ascending order, with nulls last.
    """
    sort_key = F.struct(
        (-epoch_micros(time_col)).alias("age"),
        *(field for name in value_cols for field in nulls_last_key(name)),
        time_col,
    )
    return (
        pings.filter("vehicle_id != ''")
        .groupBy("vehicle_id")
        .agg(F.min(sort_key).alias("latest"))
        .select("vehicle_id", *(f"latest.{name}" for name in (time_col, *value_cols)))
    )


def _is_recent(as_of: datetime | None) -> Column:
    return F.col("ping_timestamp") >= timestamp_literal(as_of) - ACTIVE_WITHIN


def compute_fleet_status(
    tracked_pings: DataFrame,
    stop_times: DataFrame,
    routes: DataFrame,
    as_of: datetime | None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each vehicle's last known position, its delay there and whether it is active."""
    location_cols = (
        "trip_id",
        "route_id",
        "current_stop_sequence",
        "vehicle_lat",
        "vehicle_lon",
    )
    latest_pings = stage(
        get_latest_per_vehicle(tracked_pings, "ping_timestamp", *location_cols)
    )
    delays = (
        score_arrivals(
            get_first_arrivals_for_pings(latest_pings, tracked_pings, rules),
            stop_times,
            rules,
        )
        .groupBy(*ARRIVAL_KEYS)
        .agg(F.min("delay_minutes").alias("delay_minutes"))
    )
    return (
        latest_pings.withColumn("stop_sequence", F.col("current_stop_sequence"))
        .withColumn("service_date", local_date("ping_timestamp", rules.zone))
        .join(delays, list(ARRIVAL_KEYS), "left")
        .join(routes, "route_id", "left")
        .select(
            "vehicle_id",
            "ping_timestamp",
            "trip_id",
            "route_id",
            "route_short_name",
            "current_stop_sequence",
            "vehicle_lat",
            "vehicle_lon",
            _is_recent(as_of).alias("is_active"),
            "delay_minutes",
        )
    )


def compute_system_kpis(
    tracked_pings: DataFrame,
    scored_pings: DataFrame,
    scored_arrivals: DataFrame,
    as_of: datetime | None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row of KPIs: fleet size and centroid, ping volume, bottlenecks and punctuality."""
    is_recent = _is_recent(as_of)
    has_recent_position = is_recent & is_valid_coordinate("vehicle_lat", "vehicle_lon")
    summaries = [
        tracked_pings.agg(
            F.count("*").alias("ping_count"),
            F.count_distinct(F.when(is_recent, F.expr("nullif(vehicle_id, '')"))).alias(
                "active_vehicles"
            ),
            F.avg(F.when(has_recent_position, F.col("vehicle_lat"))).alias("mean_lat"),
            F.avg(F.when(has_recent_position, F.col("vehicle_lon"))).alias("mean_lon"),
        ),
        scored_pings.filter("is_congestion_bottleneck").selectExpr(
            "count(*) AS bottleneck_pings"
        ),
        scored_arrivals.agg(*arrival_count_aggs(rules)),
        find_anomalous_delays(scored_arrivals, rules).selectExpr(
            "count(*) AS anomalous_delay_count"
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return (
        combined.agg(*(F.max(name).alias(name) for name in combined.columns))
        .select(timestamp_literal(as_of).alias("as_of"), "*", on_time_rate())
        .drop("on_time_arrivals")
    )
