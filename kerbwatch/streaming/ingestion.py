"""Streaming jobs that ingest pings, monitor their volume and refresh the data marts."""

from functools import partial

from pyspark.sql import DataFrame

from kerbwatch.operators import feed, health
from kerbwatch.operators.pings import filter_valid_coordinates, tracked
from kerbwatch.plans import jobs
from kerbwatch.plans.views import NetworkReader
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.sources.partitioning import hour_partition
from kerbwatch.sources.schemas import PING_COLUMNS
from kerbwatch.sources.store import Progress
from kerbwatch.sources.warehouse import Warehouse
from kerbwatch.streaming.batches import StreamJob, catch_up


def ping_ingest(frames: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append reports with valid coordinates to the ping log, skipping duplicate frames."""

    def process_batch(batch_df: DataFrame, _: Progress | None) -> None:
        ping_log = warehouse.ping_log()
        ping_log.add_frames(filter_valid_coordinates(feed.flatten_frames(batch_df)))
        ping_log.consolidate()

    def read_result() -> DataFrame:
        return warehouse.ping_log().read().select("frame_id", *PING_COLUMNS)

    return StreamJob("ping_ingest", warehouse, frames, process_batch, read_result)


def ping_dedup(pings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Store deduplicated pings, checking each against only its own hour partition, however old."""
    open_table = partial(
        warehouse.table, "distinct_pings", hour_partition("fetch_time")
    )

    def process_batch(batch_df: DataFrame, _: Progress | None) -> None:
        open_table().append_missing(batch_df.distinct(), PING_COLUMNS)
        open_table().consolidate()

    return StreamJob(
        "ping_dedup", warehouse, pings, process_batch, lambda: open_table().read()
    )


def minute_health(pings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain the ping volume and exact distinct vehicle count per minute."""
    open_sightings = partial(
        warehouse.table, "vehicle_sightings", hour_partition("ping_timestamp")
    )
    open_metrics = partial(
        warehouse.table, "minute_health", hour_partition("ingestion_minute")
    )

    def process_batch(batch_df: DataFrame, progress: Progress | None) -> None:
        open_sightings().append(batch_df, progress)
        open_sightings().consolidate()
        catch_up(open_metrics(), open_sightings(), health.minute_volume)

    stream = tracked(pings).select("ping_timestamp", "vehicle_id")
    return StreamJob(
        "minute_health", warehouse, stream, process_batch, lambda: open_metrics().read()
    )


def mart_refresh(
    pings: DataFrame,
    warehouse: Warehouse,
    network_reader: NetworkReader | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Append each batch to the ping log, purge expired pings and rebuild the three marts.

    Every ping changes the baselines used to score all others in the window, so the marts cannot
    be updated incrementally. Without ``network_reader``, each batch uses the latest stored
    network. The job's result is the hourly mart.
    """

    def process_batch(batch_df: DataFrame, progress: Progress | None) -> None:
        ping_log = warehouse.ping_log()
        ping_log.add(batch_df, progress)
        ping_log.purge(rules.window)
        ping_log.consolidate()
        jobs.refresh_marts(
            warehouse, jobs.load_stored_views(warehouse, network_reader, rules)
        )

    return StreamJob(
        "mart_refresh",
        warehouse,
        pings,
        process_batch,
        partial(_hourly_table, warehouse),
    )


def realtime_cycle(
    frames: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Run the per-minute realtime cycle on each frame batch, using the latest stored network."""

    def process_batch(batch_df: DataFrame, _: Progress | None) -> None:
        jobs.realtime_cycle(warehouse, batch_df, rules=rules)

    return StreamJob(
        "realtime_cycle",
        warehouse,
        frames,
        process_batch,
        partial(_hourly_table, warehouse),
    )


def _hourly_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.marts().read("otp_hourly")
