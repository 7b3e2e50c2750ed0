"""Approximate aggregations using fixed-size sketches, for histories too large to retain or sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import truncate_utc
from kerbwatch.operators.congestion import PAST_FIRST_STOP_FILTER

# Limits a percentile's rank error to 0.1% of the rows in its group.
_PERCENTILE_ACCURACY = 1000
# 2^14 registers give distinct counts with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_corridor_speeds(pings_with_direction: DataFrame) -> DataFrame:
    """Estimate the 15th and 50th speed percentiles per route, shape and direction."""
    corridor_keys = ["route_id", "shape_id", "direction_id"]
    speed_percentiles = F.percentile_approx(
        "vehicle_speed_mps", [0.15, 0.5], _PERCENTILE_ACCURACY
    )
    return (
        pings_with_direction.filter(
            f"{PAST_FIRST_STOP_FILTER} AND shape_id IS NOT NULL AND vehicle_speed_mps IS NOT NULL"
        )
        .groupBy(*corridor_keys)
        .agg(F.count("*").alias("speed_count"), speed_percentiles.alias("speeds"))
        .selectExpr(
            *corridor_keys,
            "speed_count",
            "speeds[0] AS worst_case_speed_mps",
            "speeds[1] AS median_speed_mps",
        )
    )


def estimate_stop_delay_quartiles(scored_arrivals: DataFrame) -> DataFrame:
    """Estimate delay quartiles per stop."""
    quartiles = F.percentile_approx(
        "delay_minutes", [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY
    )
    return (
        scored_arrivals.filter("stop_id IS NOT NULL")
        .groupBy("stop_id")
        .agg(F.count("*").alias("arrivals"), quartiles.alias("quartiles"))
        .selectExpr(
            "stop_id",
            "arrivals",
            "quartiles[0] AS p25_delay_minutes",
            "quartiles[1] AS median_delay_minutes",
            "quartiles[2] AS p75_delay_minutes",
            "quartiles[2] - quartiles[0] AS delay_iqr",
        )
    )


def build_hourly_vehicle_sketches(tracked_pings: DataFrame) -> DataFrame:
    """Count pings and build a HyperLogLog sketch of vehicle ids per route and UTC hour."""
    return (
        tracked_pings.filter("vehicle_id != ''")
        .groupBy("route_id", truncate_utc("hour", "ping_timestamp").alias("hour"))
        .agg(
            F.count("*").alias("ping_count"),
            F.hll_sketch_agg("vehicle_id", _HLL_LG_CONFIG_K).alias("vehicles"),
        )
    )


def active_vehicles(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct vehicle counts per route and for the network."""
    return (
        hourly_sketches.withColumn("day", truncate_utc("day", "hour"))
        .selectExpr(
            """stack(4,
                'route_hour',  route_id, hour,
                'route_day',   route_id, day,
                'network_day', NULL,     day,
                'network',     NULL,     NULL
            ) AS (rollup_level, route_id, period_start)""",
            "ping_count",
            "vehicles",
        )
        .groupBy("rollup_level", "route_id", "period_start")
        .agg(
            F.sum("ping_count").alias("ping_count"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("active_vehicles"),
        )
    )
