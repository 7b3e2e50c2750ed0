"""Streaming jobs that monitor vehicle speeds."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import from_epoch_seconds, time_bucket
from kerbwatch.operators import congestion, feed
from kerbwatch.operators.pings import tracked
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.sources.partitioning import hour_partition
from kerbwatch.sources.store import Progress
from kerbwatch.sources.warehouse import Warehouse
from kerbwatch.streaming.batches import StreamJob

_SLIDE_DURATION = timedelta(minutes=5)
_SLIDES_PER_WINDOW = 3
_WINDOW_KEYS = ("route_id", "window_start")
_SUM_COLUMNS = ("ping_count", "speed_sum", "slow_pings")


def route_speeds(
    pings: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Maintain each route's mean speed and low-speed ping count over sliding windows.

    Windows are 15 minutes long and slide every five minutes. Each batch's partial sums are merged
    into the affected hour partitions. The stream is stateless, and late pings are always counted.
    """
    open_table = partial(
        warehouse.table, "route_speed_sums", hour_partition("window_start")
    )
    slide_index = time_bucket("ping_timestamp", _SLIDE_DURATION)
    windowed_pings = (
        tracked(pings)
        .filter("vehicle_speed_mps IS NOT NULL")
        .withColumn(
            "first_slide",
            F.explode(F.sequence(slide_index - _SLIDES_PER_WINDOW + 1, slide_index)),
        )
        .select(
            "route_id",
            from_epoch_seconds(F.col("first_slide") * _SLIDE_DURATION.seconds).alias(
                "window_start"
            ),
            F.lit(1).alias("ping_count"),
            F.col("vehicle_speed_mps").alias("speed_sum"),
            congestion.is_low_speed(rules).cast("int").alias("slow_pings"),
        )
    )

    def sum_by_window(df: DataFrame) -> DataFrame:
        return df.groupBy(*_WINDOW_KEYS).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )

    def process_batch(batch_df: DataFrame, progress: Progress | None) -> None:
        open_table().merge(
            sum_by_window(batch_df),
            lambda existing_df, incoming_df: sum_by_window(
                existing_df.unionByName(incoming_df)
            ),
            progress,
        )

    def read_result() -> DataFrame:
        avg_speed_expr = "speed_sum / ping_count AS avg_speed_mps"
        return (
            open_table()
            .read()
            .selectExpr(*_WINDOW_KEYS, "ping_count", avg_speed_expr, "slow_pings")
        )

    return StreamJob(
        "route_speeds", warehouse, windowed_pings, process_batch, read_result
    )


def bottleneck_alerts(
    frames: DataFrame,
    trips: DataFrame,
    baselines: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Score low-speed pings against static segment ``baselines`` and store deduplicated alerts."""
    open_table = partial(
        warehouse.table, "bottleneck_alerts", hour_partition("fetch_time")
    )
    low_speed_pings = tracked(feed.explode_frame_reports(frames)).filter(
        congestion.is_low_speed(rules)
    )
    alerts = (
        congestion.score_pings(
            congestion.with_trip_paths(low_speed_pings, trips), baselines, rules
        )
        .filter("is_congestion_bottleneck")
        .selectExpr(
            "ping_timestamp AS fetch_time",
            "vehicle_id",
            "trip_id",
            *congestion.SEGMENT_KEYS,
            "vehicle_speed_mps AS speed",
            "speed_z_score",
        )
    )

    def process_batch(batch_df: DataFrame, _: Progress | None) -> None:
        open_table().append_missing(batch_df.distinct(), batch_df.columns)
        open_table().consolidate()

    return StreamJob(
        "bottleneck_alerts",
        warehouse,
        alerts,
        process_batch,
        lambda: open_table().read(),
    )
