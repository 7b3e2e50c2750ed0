"""Detect congestion by comparing each ping's speed with its road segment's baseline."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.functions.clock import (
    local_date,
    local_hour,
    seconds_between,
    truncate_utc,
)
from kerbwatch.functions.numbers import percentage
from kerbwatch.operators.timetable import filter_valid_routes, get_trip_paths
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.percentiles import summarise
from kerbwatch.scale.scratch import stage, stage_if_large
from kerbwatch.scale.sequences import in_order
from kerbwatch.scale.sizes import fits_broadcast, is_small

SEGMENT_KEYS = ("route_id", "direction_id", "current_stop_sequence")
CORRIDOR_KEYS = (
    "route_id",
    "route_short_name",
    "route_long_name",
    "shape_id",
    "direction_id",
)

# Vehicles wait at their first stop, which is not congestion.
PAST_FIRST_STOP_FILTER = "current_stop_sequence > 1"


def with_trip_paths(tracked_pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Left join ``shape_id`` and ``direction_id``, producing one row per matching trip path."""
    return join_null_safe(tracked_pings, get_trip_paths(trips), ["trip_id"], "left")


def with_route_names(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Left join the short and long route names, producing one row per matching route record."""
    route_names = filter_valid_routes(routes).select(
        "route_id", "route_short_name", "route_long_name"
    )
    return join_null_safe(df, route_names, ["route_id"], "left")


def compute_segment_baselines(pings_with_paths: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of speed for each segment."""
    # Merging partial aggregates leaves floating-point error in a standard deviation that should
    # be 0, and z-scores divide by it.
    is_constant = "count(speed) > 1 AND min(speed) = max(speed)"
    return (
        pings_with_paths.withColumnRenamed("vehicle_speed_mps", "speed")
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.count("*").alias("ping_count"),
            F.count("speed").alias("speed_count"),
            F.avg("speed").alias("avg_speed_mps"),
            F.expr(f"IF({is_constant}, 0D, stddev_samp(speed)) AS stddev_speed"),
        )
    )


def adjust_for_duplicate_routes(baselines: DataFrame, routes: DataFrame) -> DataFrame:
    """Adjust the baselines as if each ping had been joined to every record of its route.

    Duplicating all speeds preserves the mean and reduces the sample standard deviation by a known
    factor. Applying that factor here avoids joining the routes to every ping.
    """
    duplicate_routes = (
        filter_valid_routes(routes)
        .groupBy("route_id")
        .agg(F.count("*").alias("k"))
        .filter("k > 1")
    )
    adjusted_stddev = F.expr("""
        CASE WHEN k IS NULL OR speed_count = 0 THEN stddev_speed
             ELSE coalesce(stddev_speed, 0) * sqrt(k * (speed_count - 1) / (k * speed_count - 1))
        END
    """)
    return join_null_safe(baselines, duplicate_routes, ["route_id"], "left").select(
        *SEGMENT_KEYS, "avg_speed_mps", adjusted_stddev.alias("stddev_speed")
    )


def score_pings(
    pings_with_paths: DataFrame, baselines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the segment's baseline, ``speed_z_score`` and ``is_congestion_bottleneck``.

    Joining the aggregate instead of using a window function avoids partition skew on busy
    segments. It also works when ``pings_with_paths`` is a streaming DataFrame.
    """
    segment_stats = baselines.selectExpr(
        *SEGMENT_KEYS,
        "avg_speed_mps AS segment_avg_speed_mps",
        "stddev_speed AS segment_stddev_speed",
    )
    # Round to nine decimals so that summation order cannot push a score across the threshold.
    z_score = F.expr("""
        CASE WHEN segment_stddev_speed > 0
             THEN round((vehicle_speed_mps - segment_avg_speed_mps) / segment_stddev_speed, 9)
             ELSE 0D END
    """)
    # Keep the speed predicate outside the coalesce so that filtering on the flag pushes it down
    # to the ping scan.
    is_outlier = F.coalesce(F.col("speed_z_score") < rules.crawl_z_score, F.lit(False))
    return (
        join_null_safe(pings_with_paths, segment_stats, SEGMENT_KEYS, "left")
        .withColumn("speed_z_score", z_score)
        .withColumn("is_congestion_bottleneck", is_low_speed(rules) & is_outlier)
    )


def flag_pings(
    pings_with_paths: DataFrame, baselines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add only the ``is_congestion_bottleneck`` column from :func:`score_pings`.

    If the baselines are too large to broadcast, only low-speed pings are shuffled, and only once.
    """
    columns = [*pings_with_paths.columns, "is_congestion_bottleneck"]
    if is_small(pings_with_paths) or fits_broadcast(baselines):
        return score_pings(pings_with_paths, baselines, rules).select(*columns)
    low_speed_pings = score_pings(
        pings_with_paths.filter(is_low_speed(rules)), baselines, rules
    )
    other_pings = pings_with_paths.filter(~is_low_speed(rules)).withColumn(
        columns[-1], F.lit(False)
    )
    return stage(low_speed_pings.select(*columns)).unionByName(other_pings)


def is_low_speed(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the speed is at most ``rules.crawl_speed_mps``, or false if it is null."""
    speed = F.col("vehicle_speed_mps")
    return speed.isNotNull() & (speed <= rules.crawl_speed_mps)


def build_analysis_view(scored_pings: DataFrame, routes: DataFrame) -> DataFrame:
    """Build the published view of scored pings and route names. ``local_ping_timestamp`` is UTC."""
    return with_route_names(scored_pings, routes).select(
        F.col("ping_timestamp").alias("local_ping_timestamp"),
        "trip_id",
        "route_id",
        "vehicle_id",
        "vehicle_lat",
        "vehicle_lon",
        "vehicle_bearing",
        "vehicle_speed_mps",
        "current_stop_sequence",
        "shape_id",
        "direction_id",
        "route_short_name",
        "route_long_name",
        "segment_avg_speed_mps",
        "segment_stddev_speed",
        "speed_z_score",
        "is_congestion_bottleneck",
    )


def bottleneck_count_aggs(
    total_alias: str, bottleneck_alias: str, rate_alias: str, weight: str = "1"
) -> list[Column]:
    """Return aliased aggregates for the ping count, bottleneck count and bottleneck percentage."""
    ping_count = F.expr(f"sum({weight})")
    bottleneck_count = F.expr(f"sum(IF(is_congestion_bottleneck, {weight}, 0))")
    return [
        ping_count.alias(total_alias),
        bottleneck_count.alias(bottleneck_alias),
        percentage(bottleneck_count, ping_count).alias(rate_alias),
    ]


def _count_by_speed(scored_pings: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate ping counts by speed. Speeds have low cardinality, so the result is small."""
    return scored_pings.groupBy(
        *keys, "vehicle_speed_mps", "is_congestion_bottleneck"
    ).count()


def compute_hourly_congestion(scored_pings: DataFrame) -> DataFrame:
    """Compute bottleneck counts and rates per route and UTC hour."""
    hour = truncate_utc("hour", "ping_timestamp").alias("congestion_hour")
    return scored_pings.groupBy(hour, "route_id").agg(
        *bottleneck_count_aggs("total_pings", "bottleneck_pings", "congestion_rate")
    )


def compute_daily_trend(
    scored_pings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute network-wide congestion per local date and hour, and flag each date's peak hour."""
    hourly_speed_counts = _count_by_speed(
        scored_pings,
        local_date("ping_timestamp", rules.zone).alias("service_date"),
        local_hour("ping_timestamp", rules.zone).alias("local_hour"),
    )
    rank_window = Window.partitionBy("service_date").orderBy(
        F.desc("congestion_rate"), "local_hour"
    )
    return summarise(
        stage_if_large(hourly_speed_counts),
        ["service_date", "local_hour"],
        *bottleneck_count_aggs(
            "total_pings", "bottleneck_pings", "congestion_rate", weight="count"
        ),
        weight="count",
        median_speed_mps=("vehicle_speed_mps", 0.5),
    ).withColumn("is_peak", F.row_number().over(rank_window) == 1)


def corridor_performance(
    scored_pings: DataFrame, routes: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Compute the bottleneck rate and median and p15 speeds for each corridor with a geometry."""
    speed_counts = _count_by_speed(
        scored_pings.filter(PAST_FIRST_STOP_FILTER),
        "route_id",
        "shape_id",
        "direction_id",
    )
    corridors = summarise(
        stage_if_large(with_route_names(speed_counts, routes)),
        CORRIDOR_KEYS,
        *bottleneck_count_aggs(
            "total_tracked_pings",
            "bottleneck_incidents",
            "bottleneck_rate_percentage",
            "count",
        ),
        weight="count",
        median_speed_mps=("vehicle_speed_mps", 0.5),
        worst_case_speed_mps=("vehicle_speed_mps", 0.15),
    )
    return corridors.join(shapes, "shape_id").select(*corridors.columns, "geometry_wkt")


def rank_worst_corridors(
    corridors: DataFrame, top_n: int = 20, min_pings: int = 30
) -> DataFrame:
    """Rank the ``top_n`` corridors by bottleneck rate, among those with at least ``min_pings``."""
    sort_cols = [
        F.desc("bottleneck_rate_percentage"),
        F.desc("bottleneck_incidents"),
        "route_id",
        "shape_id",
        F.asc_nulls_last("direction_id"),
    ]
    return (
        corridors.filter(F.col("total_tracked_pings") >= min_pings)
        .filter("bottleneck_incidents > 0")
        .orderBy(*sort_cols)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("corridor_rank"),
            "route_id",
            "route_short_name",
            "shape_id",
            "direction_id",
            "total_tracked_pings",
            "bottleneck_incidents",
            "bottleneck_rate_percentage",
            "worst_case_speed_mps",
        )
    )


def find_persistent_bottlenecks(
    scored_pings: DataFrame,
    baselines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_days: int = 2,
) -> DataFrame:
    """Find segments with bottlenecks on at least ``min_days`` local dates.

    Each row reports the bottleneck frequency, worst local hour and median location.
    """
    bottleneck_pings = scored_pings.filter(
        f"is_congestion_bottleneck AND {PAST_FIRST_STOP_FILTER}"
    ).select(*SEGMENT_KEYS, "ping_timestamp", "vehicle_lat", "vehicle_lon")
    # Set sizes are bounded by the hours or dates in the time window, regardless of ping volume.
    dates = F.collect_set(local_date("ping_timestamp", rules.zone))
    hours = F.collect_set(truncate_utc("hour", "ping_timestamp"))
    peak_hour = F.mode(local_hour("ping_timestamp", rules.zone), deterministic=True)
    persistent_segments = summarise(
        stage_if_large(bottleneck_pings),
        SEGMENT_KEYS,
        F.count("*").alias("bottleneck_pings"),
        F.size(dates).cast("long").alias("days_affected"),
        F.size(hours).cast("long").alias("hours_affected"),
        peak_hour.alias("worst_local_hour"),
        center_lat=("vehicle_lat", 0.5),
        center_lon=("vehicle_lon", 0.5),
    ).filter(F.col("days_affected") >= min_days)
    segment_totals = baselines.selectExpr(*SEGMENT_KEYS, "ping_count AS total_pings")
    return join_null_safe(segment_totals, persistent_segments, SEGMENT_KEYS)


def find_bottleneck_episodes(
    tracked_pings: DataFrame,
    scored_pings: DataFrame,
    max_gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find runs of at least two consecutive bottleneck observations per vehicle and trip.

    Only flagged pings are read from ``scored_pings``. The pings that can end an episode come from
    ``tracked_pings``, so most rows skip the scoring joins.
    """
    journey_keys = ["vehicle_id", "trip_id"]
    bottleneck_pings = (
        scored_pings.filter("is_congestion_bottleneck")
        .groupBy(*journey_keys, "ping_timestamp")
        .agg(
            F.min("current_stop_sequence").alias("min_stop"),
            F.max("current_stop_sequence").alias("max_stop"),
        )
    )
    observations = (
        stage_if_large(bottleneck_pings)
        .unionByName(
            tracked_pings.select(*journey_keys, "ping_timestamp"),
            allowMissingColumns=True,
        )
        .filter("vehicle_id != ''")
        .withColumn("is_clear", F.isnull("min_stop"))
    )
    is_same_episode = ~F.col("was_clear") & (
        F.col("ping_timestamp") <= F.col("last_seen") + max_gap
    )
    return (
        in_order(
            observations,
            journey_keys,
            ["ping_timestamp", "is_clear"],
            copies_matter=False,
        )
        .first_of_each("ping_timestamp")
        .previous(was_clear="is_clear", last_seen="ping_timestamp")
        .running_max(
            "started_at",
            F.when(is_same_episode, None).otherwise(F.col("ping_timestamp")),
        )
        .rows.filter("NOT is_clear")
        .groupBy(*journey_keys, "started_at")
        .agg(
            F.max("ping_timestamp").alias("ended_at"),
            seconds_between("started_at", F.max("ping_timestamp")).alias(
                "duration_seconds"
            ),
            F.count("*").alias("observations"),
            F.min("min_stop").alias("min_stop_sequence"),
            F.max("max_stop").alias("max_stop_sequence"),
        )
        .filter("observations >= 2")
    )
