"""Streaming jobs that track vehicle positions and sessions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.operators import fleet, sessions
from kerbwatch.operators.pings import filter_valid_coordinates
from kerbwatch.scale.scratch import stage
from kerbwatch.sources.partitioning import by_day, by_hash
from kerbwatch.sources.store import Progress
from kerbwatch.sources.warehouse import Warehouse
from kerbwatch.streaming.batches import StreamJob, catch_up

_POSITION_BUCKETS = 8


def vehicle_positions(pings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain each vehicle's latest position. The streaming state holds one row per vehicle."""
    open_table = partial(
        warehouse.table, "vehicle_positions", by_hash("vehicle_id", _POSITION_BUCKETS)
    )
    latest_positions = fleet.get_latest_per_vehicle(
        filter_valid_coordinates(pings),
        "fetch_time",
        "trip_id",
        "route_id",
        "latitude",
        "longitude",
        "speed",
    )

    def process_batch(updates_df: DataFrame, progress: Progress | None) -> None:
        open_table().upsert(updates_df, ["vehicle_id"], progress)

    return StreamJob(
        "vehicle_positions",
        warehouse,
        latest_positions,
        process_batch,
        lambda: open_table().read(),
        stateful=True,
    )


def vehicle_sessions(pings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain each vehicle's sessions, including open ones. A late ping can merge two sessions."""
    open_spans_table = partial(warehouse.table, "session_trips", by_day("session_end"))
    open_sessions_table = partial(
        warehouse.table, "vehicle_sessions", by_day("session_end")
    )

    def process_batch(batch_df: DataFrame, progress: Progress | None) -> None:
        spans_table = open_spans_table()
        pending_spans = stage(sessions.build_ping_spans(batch_df))
        affected_partitions = []
        if spans_table.partitions:
            # Only sessions ending no earlier than one session gap before a new ping can change.
            lookback_cutoff = (F.col("session_start") - sessions.SESSION_GAP).alias(
                "session_end"
            )
            cutoff_days = spans_table.partitions_of(
                pending_spans.select(lookback_cutoff)
            )
            affected_partitions = [
                day
                for day in spans_table.partitions
                if cutoff_days and day >= cutoff_days[0]
            ]
            pending_spans = pending_spans.unionByName(
                spans_table.read(affected_partitions)
            )
        spans_table.replace(
            affected_partitions, sessions.merge_spans(pending_spans), progress
        )
        catch_up(open_sessions_table(), spans_table, sessions.sessions)

    stream = pings.select("vehicle_id", "trip_id", "fetch_time")
    return StreamJob(
        "vehicle_sessions",
        warehouse,
        stream,
        process_batch,
        lambda: open_sessions_table().read(),
    )
