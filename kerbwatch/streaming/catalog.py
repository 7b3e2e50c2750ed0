"""Registry of streaming job factories by name. Each reads its inputs from a data folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbwatch.operators.congestion import compute_segment_baselines
from kerbwatch.plans.views import Views, make_network_reader
from kerbwatch.rules import Rules
from kerbwatch.scale.scratch import scratch_scope
from kerbwatch.sources.inputs import DataFolder
from kerbwatch.sources.warehouse import Warehouse
from kerbwatch.streaming import arrivals, ingestion, speeds, vehicles
from kerbwatch.streaming.batches import StreamJob

JobFactory = Callable[[DataFolder, Warehouse, Rules], StreamJob]


def _make_job_factory(
    build_job: Callable[..., StreamJob], stream_table: str, *static_tables: str
) -> JobFactory:
    return lambda folder, warehouse, rules: build_job(
        folder.stream(stream_table),
        *map(folder.read, static_tables),
        warehouse,
        rules=rules
    )


def _make_job_factory_without_rules(
    build_job: Callable[[DataFrame, Warehouse], StreamJob], stream_table: str
) -> JobFactory:
    return lambda folder, warehouse, _: build_job(
        folder.stream(stream_table), warehouse
    )


def _get_or_create_baseline(
    warehouse: Warehouse, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read a baseline table, building it only once so scoring is consistent across restarts."""
    table_set = warehouse.table_set(name)
    if name not in table_set:
        with scratch_scope(warehouse.spark):
            table_set.publish(**{name: build()})
    return table_set.read(name)


def _build_mart_refresh_job(
    folder: DataFolder, warehouse: Warehouse, rules: Rules
) -> StreamJob:
    return ingestion.mart_refresh(
        folder.stream("pings"), warehouse, make_network_reader(folder), rules
    )


def _build_bottleneck_alerts_job(
    folder: DataFolder, warehouse: Warehouse, rules: Rules
) -> StreamJob:
    def build_baselines() -> DataFrame:
        return compute_segment_baselines(
            Views.of_folder(folder.spark, folder.path, rules).directed_pings
        )

    baselines = _get_or_create_baseline(warehouse, "speed_baselines", build_baselines)
    frames = folder.stream("feed_frames")
    return speeds.bottleneck_alerts(
        frames, folder.read("trips"), baselines, warehouse, rules
    )


def _build_delay_alerts_job(
    folder: DataFolder, warehouse: Warehouse, rules: Rules
) -> StreamJob:
    def build_thresholds() -> DataFrame:
        views = Views.of_folder(folder.spark, folder.path, rules)
        return arrivals.compute_alert_thresholds(views.scored_arrivals, rules)

    thresholds = _get_or_create_baseline(
        warehouse, "delay_thresholds", build_thresholds
    )
    frames = folder.stream("feed_frames")
    return arrivals.delay_alerts(
        frames, folder.read("stop_times"), thresholds, warehouse, rules
    )


STREAM_JOBS: dict[str, JobFactory] = {
    "realtime_cycle": _make_job_factory(ingestion.realtime_cycle, "feed_frames"),
    "ping_ingest": _make_job_factory_without_rules(
        ingestion.ping_ingest, "feed_frames"
    ),
    "ping_dedup": _make_job_factory_without_rules(ingestion.ping_dedup, "pings"),
    "minute_health": _make_job_factory_without_rules(ingestion.minute_health, "pings"),
    "mart_refresh": _build_mart_refresh_job,
    "first_arrivals": _make_job_factory(arrivals.first_arrivals, "pings"),
    "hourly_delays": _make_job_factory(arrivals.hourly_delays, "pings", "stop_times"),
    "headways": _make_job_factory(arrivals.headways, "pings", "stop_times"),
    "delay_alerts": _build_delay_alerts_job,
    "vehicle_positions": _make_job_factory_without_rules(
        vehicles.vehicle_positions, "pings"
    ),
    "vehicle_sessions": _make_job_factory_without_rules(
        vehicles.vehicle_sessions, "pings"
    ),
    "route_speeds": _make_job_factory(speeds.route_speeds, "pings"),
    "bottleneck_alerts": _build_bottleneck_alerts_job,
}
