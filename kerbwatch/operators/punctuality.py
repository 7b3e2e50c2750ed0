"""On-time performance and headway regularity metrics, aggregated from scored arrivals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.functions.clock import time_bucket, truncate_utc
from kerbwatch.functions.numbers import percentage, round_to_hundredths
from kerbwatch.operators.arrivals import (
    ACTUAL_ARRIVAL_COL,
    exceeds_threshold,
    is_on_time,
    with_headways,
    with_thresholds,
)
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.percentiles import summarise
from kerbwatch.scale.scratch import COMPACT_WRITE_OPTIONS, stage_if_large

_MEDIAN_DELAY = ("delay_minutes", 0.5)


def arrival_count_aggs(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return the aggregate expressions for ``total_arrivals`` and ``on_time_arrivals``."""
    return [
        F.count("*").alias("total_arrivals"),
        F.count_if(is_on_time(rules)).alias("on_time_arrivals"),
    ]


def on_time_rate() -> Column:
    """Compute ``otp_percentage`` from the columns produced by :func:`arrival_count_aggs`."""
    return percentage(F.col("on_time_arrivals"), F.col("total_arrivals")).alias(
        "otp_percentage"
    )


def _with_hour(scored_arrivals: DataFrame) -> DataFrame:
    return scored_arrivals.withColumn(
        "performance_hour", truncate_utc("hour", ACTUAL_ARRIVAL_COL)
    )


def select_hourly_inputs(scored_arrivals: DataFrame) -> DataFrame:
    """Select the columns :func:`compute_hourly_performance` needs, truncating times to the hour."""
    arrival_hour = truncate_utc("hour", ACTUAL_ARRIVAL_COL).alias(ACTUAL_ARRIVAL_COL)
    return scored_arrivals.select(
        "route_id", "service_date", arrival_hour, "stop_id", "delay_minutes"
    )


def compute_hourly_performance(
    scored_arrivals: DataFrame,
    congestion: DataFrame,
    routes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute on-time performance per route and UTC hour, joined to the hourly ``congestion`` rate."""
    group_keys = ["performance_hour", "service_date", "route_id"]
    flagged_arrivals = _with_hour(with_thresholds(scored_arrivals, rules)).select(
        *group_keys, "delay_minutes", exceeds_threshold().alias("is_anomalous")
    )
    count_aggs = *arrival_count_aggs(rules), F.count_if("is_anomalous").alias(
        "anomalous_delay_count"
    )
    hourly_stats = summarise(
        stage_if_large(flagged_arrivals, COMPACT_WRITE_OPTIONS),
        group_keys,
        *count_aggs,
        median_delay=_MEDIAN_DELAY,
    )
    # Keep one name per route so that duplicate routes cannot fan out the join.
    route_names = routes.groupBy("route_id").agg(
        F.min("route_short_name").alias("route_short_name")
    )
    congestion_rates = congestion.withColumnRenamed(
        "congestion_hour", "performance_hour"
    )
    return (
        hourly_stats.join(congestion_rates, ["performance_hour", "route_id"], "left")
        .join(route_names, "route_id", "left")
        .select(
            *group_keys,
            "route_short_name",
            "total_arrivals",
            "on_time_arrivals",
            "anomalous_delay_count",
            round_to_hundredths("median_delay").alias("median_delay_minutes"),
            on_time_rate(),
            "congestion_rate",
        )
    )


def hourly_delays(
    scored_arrivals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute arrival counts and median delay per route and UTC hour. Each hour is independent."""
    return summarise(
        _with_hour(scored_arrivals),
        ["performance_hour", "route_id"],
        *arrival_count_aggs(rules),
        median_delay_minutes=_MEDIAN_DELAY,
    )


def compute_stop_punctuality(
    scored_arrivals: DataFrame, stops: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count early, on-time and late arrivals per route and stop, adding stop names and coordinates."""
    early_threshold, late_threshold = rules.on_time_minutes
    stop_stats = summarise(
        scored_arrivals.filter("stop_id IS NOT NULL"),
        ["route_id", "stop_id"],
        *arrival_count_aggs(rules),
        F.count_if(F.col("delay_minutes") < early_threshold).alias("early_arrivals"),
        F.count_if(F.col("delay_minutes") > late_threshold).alias("late_arrivals"),
        median_delay_minutes=_MEDIAN_DELAY,
    )
    return stop_stats.join(stops, "stop_id", "left").select(
        "route_id",
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "total_arrivals",
        "early_arrivals",
        "on_time_arrivals",
        "late_arrivals",
        on_time_rate(),
        "median_delay_minutes",
    )


def compute_punctuality_rollup(
    scored_arrivals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up punctuality and delay percentiles to the route-day, route, day and network levels."""
    arrivals_by_level = scored_arrivals.selectExpr(
        """stack(4,
            'route_day', route_id, service_date,
            'route',     route_id, NULL,
            'day',       NULL,     service_date,
            'network',   NULL,     NULL
        ) AS (rollup_level, route_id, service_date)""",
        "delay_minutes",
    )
    group_keys = ["rollup_level", "route_id", "service_date"]
    return summarise(
        arrivals_by_level,
        group_keys,
        *arrival_count_aggs(rules),
        median_delay_minutes=_MEDIAN_DELAY,
        p90_delay_minutes=("delay_minutes", 0.9),
    ).select(
        *group_keys,
        "total_arrivals",
        "on_time_arrivals",
        on_time_rate(),
        "median_delay_minutes",
        "p90_delay_minutes",
    )


def compute_route_trend(
    scored_arrivals: DataFrame, rules: Rules = DEFAULT_RULES, prior_hours: int = 3
) -> DataFrame:
    """Compare each route's hourly on-time rate with that of the preceding ``prior_hours`` clock hours."""
    trailing_window = (
        Window.partitionBy("route_id")
        .orderBy(time_bucket("performance_hour", timedelta(hours=1)))
        .rangeBetween(-prior_hours, -1)
    )
    prior_rate = percentage(
        F.sum("on_time_arrivals").over(trailing_window),
        F.sum("total_arrivals").over(trailing_window),
    )
    trend = F.expr("""
        CASE WHEN otp_percentage > prior_otp_percentage THEN 'improving'
             WHEN otp_percentage < prior_otp_percentage THEN 'worsening'
             WHEN otp_percentage = prior_otp_percentage THEN 'steady' END
    """)
    group_keys = ["route_id", "performance_hour"]
    return (
        _with_hour(scored_arrivals)
        .groupBy(*group_keys)
        .agg(*arrival_count_aggs(rules))
        .select(
            *group_keys,
            "total_arrivals",
            on_time_rate(),
            prior_rate.alias("prior_otp_percentage"),
        )
        .withColumn("trend", trend)
    )


def compute_headway_regularity(scored_arrivals: DataFrame) -> DataFrame:
    """Compute headway statistics and the expected wait of a randomly arriving rider per route and stop."""
    return (
        with_headways(
            scored_arrivals.filter("stop_id IS NOT NULL"),
            "gap",
            order=[ACTUAL_ARRIVAL_COL],
        )
        .groupBy("route_id", "stop_id")
        .agg(
            F.count("gap").alias("headway_count"),
            F.avg("gap").alias("mean_headway_minutes"),
            F.max("gap").alias("max_headway_minutes"),
            F.expr("round(try_divide(stddev_pop(gap), avg(gap)), 6) AS headway_cv"),
            F.expr("try_divide(sum(gap * gap), 2 * sum(gap)) AS expected_wait_minutes"),
        )
        .filter("headway_count >= 2")
    )
