"""Streaming jobs that maintain first arrivals and the tables derived from them.

A late-arriving ping can move an arrival to an earlier time. Each job therefore maintains its own
table of first arrivals, partitioned by arrival hour, and recomputes its result from the changed
partitions. An arrival that moves to another hour changes both its old and new partitions.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import minutes_between
from kerbwatch.operators import arrivals, feed, punctuality
from kerbwatch.operators.arrivals import (
    ACTUAL_ARRIVAL_COL,
    ARRIVAL_KEYS,
    ARRIVAL_ORDER,
    STOP_SERVICE_KEYS,
)
from kerbwatch.operators.pings import tracked
from kerbwatch.operators.runs import VISIT_KEYS
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.scratch import stage, stage_if_large
from kerbwatch.scale.sequences import in_order
from kerbwatch.sources.partitioning import hour_partition, shift_hour_partition
from kerbwatch.sources.store import PartitionedTable, Progress
from kerbwatch.sources.warehouse import Warehouse
from kerbwatch.streaming.batches import StreamJob, get_pending_partitions, catch_up

# Offsets of the hours that can fall on the same local date. A day has 25 hours when DST ends.
_SAME_DAY_HOUR_OFFSETS = range(-25, 26)
_REST_OF_DAY_HOUR_OFFSETS = range(26)


def first_arrivals(
    pings: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Maintain the earliest observed arrival time per trip, stop and date."""
    open_table = partial(
        warehouse.table, "first_arrivals", hour_partition(ACTUAL_ARRIVAL_COL)
    )

    def process_batch(batch_df: DataFrame, _: Progress | None) -> None:
        _upsert_earliest_arrivals(
            open_table(), arrivals.first_arrivals(batch_df, rules)
        )

    return StreamJob(
        "first_arrivals",
        warehouse,
        _select_stop_observations(pings),
        process_batch,
        lambda: open_table().read(),
    )


def hourly_delays(
    pings: DataFrame,
    stop_times: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Maintain arrival counts, on-time counts and the median delay per route and hour."""

    def build_hourly_delays(arrivals_df: DataFrame) -> DataFrame:
        scored_arrivals = arrivals.score_arrivals(arrivals_df, stop_times, rules)
        delays = stage_if_large(
            scored_arrivals.select("route_id", ACTUAL_ARRIVAL_COL, "delay_minutes")
        )
        return punctuality.hourly_delays(delays, rules)

    update_table = partial(catch_up, build=build_hourly_delays)
    return _build_derived_job(
        "hourly_delays", "performance_hour", update_table, pings, warehouse, rules
    )


def headways(
    pings: DataFrame,
    stop_times: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Maintain the time between consecutive vehicles per route and stop."""

    def update_table(table: PartitionedTable, arrivals_table: PartitionedTable) -> None:
        changed_partitions, progress = get_pending_partitions(table, arrivals_table)
        # A changed arrival can affect any later headway that day. Earlier hours are unaffected.
        stale_partitions = _expand_hour_partitions(
            changed_partitions, _REST_OF_DAY_HOUR_OFFSETS
        )
        scored_arrivals = arrivals.score_arrivals(
            arrivals_table.read(stale_partitions), stop_times, rules
        )
        prior_headways = (
            None
            if table.is_new
            else table.read(
                _expand_hour_partitions(changed_partitions, _SAME_DAY_HOUR_OFFSETS)
                - stale_partitions
            )
        )
        table.replace(
            stale_partitions,
            _compute_incremental_headways(prior_headways, scored_arrivals),
            progress,
        )

    return _build_derived_job(
        "headways", ACTUAL_ARRIVAL_COL, update_table, pings, warehouse, rules
    )


def compute_alert_thresholds(
    scored_arrivals: DataFrame, rules: Rules = DEFAULT_RULES, min_arrivals: int = 5
) -> DataFrame:
    """Compute the delay outlier threshold for each stop with at least ``min_arrivals`` arrivals."""
    return (
        arrivals.compute_stop_quartiles(scored_arrivals)
        .filter(F.col("arrivals") >= min_arrivals)
        .select("stop_id", arrivals.outlier_threshold(rules).alias("threshold_minutes"))
    )


def delay_alerts(
    frames: DataFrame,
    stop_times: DataFrame,
    thresholds: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Maintain alerts for late arrivals whose delay exceeds their stop's threshold.

    An alert is updated or retracted if a late-arriving frame shows an earlier arrival time.
    """
    _, max_on_time_minutes = rules.on_time_minutes

    def build_alerts(arrivals_df: DataFrame) -> DataFrame:
        delays = (
            arrivals.score_arrivals(arrivals_df, stop_times, rules)
            .groupBy(*VISIT_KEYS, "stop_id", ACTUAL_ARRIVAL_COL)
            .agg(F.min("delay_minutes").alias("delay_minutes"))
        )
        return (
            delays.join(thresholds, "stop_id")
            .filter(
                arrivals.exceeds_threshold()
                & (F.col("delay_minutes") > max_on_time_minutes)
            )
            .select(*delays.columns, "threshold_minutes")
        )

    update_table = partial(catch_up, build=build_alerts)
    reports = feed.explode_frame_reports(frames)
    return _build_derived_job(
        "delay_alerts", ACTUAL_ARRIVAL_COL, update_table, reports, warehouse, rules
    )


def _compute_incremental_headways(
    prior_headways: DataFrame | None, scored_arrivals: DataFrame
) -> DataFrame:
    """Deduplicate arrivals and compute their headways, continuing from ``prior_headways``."""
    stop_arrivals = scored_arrivals.filter("stop_id IS NOT NULL").select(
        *STOP_SERVICE_KEYS, "trip_id", "stop_sequence", ACTUAL_ARRIVAL_COL
    )
    if prior_headways is not None:
        last_arrivals = prior_headways.groupBy(*STOP_SERVICE_KEYS).agg(
            F.max(ACTUAL_ARRIVAL_COL).alias(ACTUAL_ARRIVAL_COL)
        )
        stop_arrivals = stop_arrivals.unionByName(
            last_arrivals, allowMissingColumns=True
        )
    return (
        in_order(
            stage_if_large(stop_arrivals),
            STOP_SERVICE_KEYS,
            ARRIVAL_ORDER,
            copies_matter=False,
        )
        .first_of_each(*ARRIVAL_ORDER)
        .previous(before=ACTUAL_ARRIVAL_COL)
        .rows.filter("trip_id IS NOT NULL")
        .select(
            *stop_arrivals.columns,
            minutes_between("before", ACTUAL_ARRIVAL_COL).alias("headway_minutes"),
        )
    )


def _select_stop_observations(pings: DataFrame) -> DataFrame:
    return tracked(pings).select(
        "trip_id", "route_id", "current_stop_sequence", "ping_timestamp"
    )


def _build_derived_job(
    name: str,
    time_col: str,
    update_table: Callable[[PartitionedTable, PartitionedTable], None],
    pings: DataFrame,
    warehouse: Warehouse,
    rules: Rules,
) -> StreamJob:
    """Build a job that maintains a derived table, partitioned by the hour of ``time_col``.

    Each batch upserts first arrivals, then calls ``update_table(table, arrivals_table)``.
    """
    open_arrivals = partial(
        warehouse.table, f"{name}_arrivals", hour_partition(ACTUAL_ARRIVAL_COL)
    )
    open_table = partial(warehouse.table, name, hour_partition(time_col))

    def process_batch(batch_df: DataFrame, _: Progress | None) -> None:
        _upsert_earliest_arrivals(
            open_arrivals(), arrivals.first_arrivals(batch_df, rules)
        )
        update_table(open_table(), open_arrivals())

    return StreamJob(
        name,
        warehouse,
        _select_stop_observations(pings),
        process_batch,
        lambda: open_table().read(),
    )


def _expand_hour_partitions(hours: Iterable[str], offsets: range) -> set[str]:
    return {shift_hour_partition(hour, offset) for hour in hours for offset in offsets}


def _upsert_earliest_arrivals(table: PartitionedTable, incoming_df: DataFrame) -> None:
    """Idempotently upsert the arrivals that are new or earlier than the stored ones."""
    incoming_df = incoming_df.select(*ARRIVAL_KEYS, ACTUAL_ARRIVAL_COL)
    if not table.partitions:
        table.append(incoming_df)
        return
    incoming_df = stage(incoming_df)
    existing_df = table.read(
        _expand_hour_partitions(
            table.partitions_of(incoming_df), _SAME_DAY_HOUR_OFFSETS
        )
    )
    # The semi join lets a small batch filter a day of stored arrivals without shuffling them.
    matched_df = existing_df.join(
        incoming_df, list(ARRIVAL_KEYS), "left_semi"
    ).withColumnRenamed(ACTUAL_ARRIVAL_COL, "replaced")
    is_new_or_earlier = f"replaced IS NULL OR {ACTUAL_ARRIVAL_COL} < replaced"
    updates_df = stage(
        incoming_df.join(matched_df, list(ARRIVAL_KEYS), "left").filter(
            is_new_or_earlier
        )
    )
    affected_times = updates_df.select(
        F.explode(F.array(ACTUAL_ARRIVAL_COL, "replaced")).alias(ACTUAL_ARRIVAL_COL)
    ).dropna()
    affected_partitions = table.partitions_of(affected_times)
    unchanged_df = table.read(affected_partitions).join(
        updates_df, list(ARRIVAL_KEYS), "left_anti"
    )
    table.replace(
        affected_partitions, unchanged_df.unionByName(updates_df.drop("replaced"))
    )
