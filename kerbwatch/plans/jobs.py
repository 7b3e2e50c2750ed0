"""Warehouse maintenance jobs. Each one is safe to rerun after an interruption at any point."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import timestamp_literal
from kerbwatch.operators import feed, pings, quality, sketches, timetable_text
from kerbwatch.plans.views import MartViews, NetworkReader
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.concurrent import run_concurrently
from kerbwatch.scale.scratch import scratch_scope, stage, stage_partitioned
from kerbwatch.session import preferring
from kerbwatch.sources.partitioning import by_day
from kerbwatch.sources.store import PartitionedTable
from kerbwatch.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_network(warehouse: Warehouse, lines: DataFrame) -> None:
    """Quarantine invalid lines, then replace the five network tables together."""
    with scratch_scope(warehouse.spark):
        tables = timetable_text.build_network_tables(
            _parse_and_quarantine(warehouse, lines)
        )
        # Tasks that assemble shapes sort their entire input, so use smaller input partitions.
        with preferring(warehouse.spark, "spark.sql.files.maxPartitionBytes", "32m"):
            warehouse.network().publish(**tables)


def _parse_and_quarantine(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    parsed = stage_partitioned(
        timetable_text.parse_lines(lines),
        timetable_text.LINE_PARTITION_COLS,
        timetable_text.MAX_LINE_PARTITIONS,
    )
    warehouse.quarantine().publish(rejected_lines=timetable_text.rejected_lines(parsed))
    return parsed


@dataclass(frozen=True)
class NetworkLoadResult:
    """Whether a load replaced the network, and each file's ``status`` and rejected line count."""

    published: bool
    files: DataFrame


def validate_and_load_network(
    warehouse: Warehouse, lines: DataFrame
) -> NetworkLoadResult:
    """Run :func:`load_network` only if the input is non-empty and every package has valid files."""
    statuses = stage(timetable_text.get_file_statuses(lines))
    is_complete = bool(statuses.agg(F.every(F.col("status") == "ok")).first()[0])
    if is_complete:
        load_network(warehouse, lines)
    else:
        with scratch_scope(warehouse.spark):
            _parse_and_quarantine(warehouse, lines)
        logger.warning(
            "The timetable is empty or incomplete; the network is unchanged."
        )
    file_keys = ["package_id", "file_name"]
    reject_counts = (
        warehouse.quarantine().read("rejected_lines").groupBy(*file_keys).count()
    )
    statuses_with_counts = statuses.join(reject_counts, file_keys, "left")
    rejected_lines = F.zeroifnull("count").alias("rejected_lines")
    return NetworkLoadResult(
        is_complete, statuses_with_counts.select(*statuses.columns, rejected_lines)
    )


def import_network(warehouse: Warehouse, network: NetworkReader) -> None:
    """Publish the five network tables from an already typed source."""
    warehouse.network().publish(
        **{name: network(name) for name in timetable_text.LAYOUTS}
    )


def import_log(warehouse: Warehouse, log: DataFrame) -> None:
    """Initialize the ping log with existing pings. Skip the import if it already has rows."""
    ping_log = warehouse.ping_log()
    if not ping_log.partitions:
        ping_log.add(log)
    else:
        logger.warning("The ping log has been started already; nothing was imported.")


def ingest_frames(
    warehouse: Warehouse, frames: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Append new frames' reports to the ping log, purge expired data and compact completed hours.

    The log is unchanged if no report has valid coordinates. Already ingested frames still trigger
    a purge, so a retry completes a run that was interrupted between steps.
    """
    with scratch_scope(warehouse.spark):
        _ingest(warehouse, feed.flatten_frames(frames), rules)


def ingest_payloads(
    warehouse: Warehouse, payloads: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Like :func:`ingest_frames`, for responses that are still in wire format."""
    with scratch_scope(warehouse.spark):
        reports = decode_archive(warehouse, payloads)
        _ingest(warehouse, reports.withColumnRenamed("fetch_id", "frame_id"), rules)


def _ingest(warehouse: Warehouse, reports: DataFrame, rules: Rules) -> None:
    ping_log = warehouse.ping_log()
    if ping_log.add_frames(pings.filter_valid_coordinates(reports)):
        ping_log.purge(rules.window)
        ping_log.consolidate()
        warehouse.free_superseded()
    else:
        logger.warning("No frame held a usable report; the ping log is unchanged.")


def get_payload_quarantine_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of payloads quarantined by :func:`decode_archive`."""
    return warehouse.table("undecodable_payloads", by_day("fetch_time"))


def decode_archive(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Decode raw payloads into reports, quarantining any that cannot be decoded."""
    decoded = stage(feed.decode_payloads(payloads))
    get_payload_quarantine_table(warehouse).append_missing(
        feed.get_undecodable_payloads(decoded), ["fetch_id"]
    )
    return feed.explode_decoded_reports(decoded)


def backfill_log(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Backfill the ping log with missing archived reports that have valid coordinates."""
    with scratch_scope(warehouse.spark):
        warehouse.ping_log().backfill(
            pings.filter_valid_coordinates(decode_archive(warehouse, payloads))
        )


def load_stored_views(
    warehouse: Warehouse,
    network: NetworkReader | None = None,
    rules: Rules = DEFAULT_RULES,
) -> MartViews:
    """Return views over the stored ping log and ``network``, which defaults to the stored one."""
    ping_log = warehouse.ping_log()
    return MartViews(
        ping_log.pings(),
        network or warehouse.network().read,
        ping_log.latest_fetch(),
        rules,
    )


def publish_mart(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one mart, log warnings for its failed checks, and return the stored table."""
    marts = warehouse.marts()
    marts.publish(**{name: df})
    _warn_of_failures(quality.run_checks({name: marts.read(name)}))
    return marts.read(name)


def refresh_marts(
    warehouse: Warehouse, views: MartViews, keep_views: bool = False
) -> None:
    """Replace the three marts together, then run checks and store the ``quality_report``.

    Failed checks only log warnings: stale dashboards would be worse than imperfect ones. With
    ``keep_views``, the views stay materialized in the caller's scratch scope for downstream reuse.
    """
    marts = warehouse.marts()
    views = views.prepared() if keep_views else views.copy()
    with scratch_scope(warehouse.spark):
        tables = views.marts()
        _, view_report = run_concurrently(
            warehouse.spark,
            lambda: marts.publish(**tables),
            lambda: stage(quality.run_checks(views.tested_views())),
        )
        table_report = quality.run_checks({name: marts.read(name) for name in tables})
        marts.publish(quality_report=view_report.unionByName(table_report))
    _warn_of_failures(marts.read("quality_report"))


def _warn_of_failures(report: DataFrame) -> None:
    failed_checks = report.filter("NOT passed").select(
        "check_name", "model", "column_name", "failures"
    )
    for check in failed_checks.collect():
        logger.warning("Check %s on %s.%s has %d failures.", *check)


def realtime_cycle(
    warehouse: Warehouse,
    frames: DataFrame,
    network: NetworkReader | None = None,
    rules: Rules = DEFAULT_RULES,
    keep_views: bool = False,
) -> MartViews:
    """Run the per-minute job: ingest new frames, then rebuild and validate the marts.

    Returns views over the updated warehouse. With ``keep_views``, they stay materialized.
    """
    ingest_frames(warehouse, frames, rules)
    views = load_stored_views(warehouse, network, rules)
    refresh_marts(warehouse, views, keep_views)
    return views


def run_weekly_refresh(
    warehouse: Warehouse,
    lines: DataFrame,
    log: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Run the weekly job: reload the network, then rebuild marts from ``log`` or the stored log."""
    load_network(warehouse, lines)
    if log is None:
        views = load_stored_views(warehouse, rules=rules)
    else:
        views = MartViews(log, warehouse.network().read, pings.latest_fetch(log), rules)
    refresh_marts(warehouse, views)


def otp_history(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of historical hourly on-time performance."""
    return warehouse.table("otp_history", by_day("service_date"))


def upsert_otp_history(warehouse: Warehouse, views: MartViews) -> None:
    """Upsert the window's hourly results into the history, excluding its incomplete first hour."""
    as_of = timestamp_literal(views.as_of)
    with scratch_scope(warehouse.spark):
        updates = (
            views.copy()
            .otp_hourly()
            .filter(F.col("performance_hour") >= as_of - views.rules.window)
            .withColumn("computed_as_of", as_of)
        )
        otp_history(warehouse).upsert(
            updates, ["performance_hour", "service_date", "route_id"]
        )


def get_vehicle_sketches_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of mergeable vehicle sketches per route and hour."""
    return warehouse.table("vehicle_sketches", by_day("hour"))


def upsert_vehicle_sketches(warehouse: Warehouse, log: DataFrame) -> None:
    """Upsert hourly vehicle sketches from the log before its pings are purged.

    For each route and hour, the sketch with the highest ping count is kept. An hour still in
    progress is therefore updated, while a partially purged hour is not.
    """

    def merge_by_max_ping_count(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy("route_id", "hour")
            .agg(
                F.max("ping_count").alias("ping_count"),
                F.max_by("vehicles", "ping_count").alias("vehicles"),
            )
        )

    with scratch_scope(warehouse.spark):
        hourly_sketches = sketches.build_hourly_vehicle_sketches(pings.tracked(log))
        get_vehicle_sketches_table(warehouse).merge(
            hourly_sketches, merge_by_max_ping_count
        )
