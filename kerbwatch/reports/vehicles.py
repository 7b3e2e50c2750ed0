"""Fleet reports: vehicle positions, movement and trip assignment."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import (
    map_matching,
    movement,
    paths,
    service_delivery,
    sketches,
    trip_matching,
)
from kerbwatch.operators.pings import latest_fetch
from kerbwatch.plans import dashboard, jobs
from kerbwatch.plans.views import Views
from kerbwatch.sources.inputs import DataFolder
from kerbwatch.sources.warehouse import Warehouse


def system_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of headline dashboard KPIs: fleet, volume, bottlenecks and punctuality.

    The on-time rate is computed over all arrivals, not averaged over hours.
    """
    return dashboard.system_kpis(Views.of_folder(spark, data_dir))


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest tracked ping, its delay at that ping and its active status.

    A vehicle is active if it reported in the log's last five minutes.
    """
    return dashboard.fleet_status(Views.of_folder(spark, data_dir))


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per route and hour, route and day, day, and overall.

    The hourly sketches are persisted and mergeable, so these counts survive the retention purge.
    """
    warehouse = Warehouse.fresh(spark)
    jobs.upsert_vehicle_sketches(warehouse, DataFolder(spark, data_dir).read("pings"))
    return sketches.active_vehicles(jobs.get_vehicle_sketches_table(warehouse).read())


def missed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the planned runs that no vehicle reported, per route and date.

    A cancelled trip never counts as late, so on-time rates alone overstate route performance.
    """
    read = DataFolder(spark, data_dir).read
    pings = read("pings")
    planned_runs = service_delivery.get_planned_runs(
        read("trips"), read("stop_times"), read("calendar_dates"), latest_fetch(pings)
    )
    return service_delivery.compute_missed_trips(planned_runs, pings)


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moves of over 500 metres with an implied speed above 45 metres per second.

    These reveal faulty receivers whose coordinates look valid in isolation.
    """
    return movement.find_gps_jumps(
        movement.compute_steps(DataFolder(spark, data_dir).read("pings"))
    )


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kilometres travelled and operating hours per vehicle and local date.

    GPS jumps and long reporting gaps are excluded, so the figures are a lower bound.
    """
    return movement.compute_daily_distance(
        movement.compute_steps(DataFolder(spark, data_dir).read("pings"))
    )


def off_route_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings more than 100 metres from every path of their trip, with the distance.

    The usual causes are a detour, a wrong trip id or a bad GPS fix.
    """
    read = DataFolder(spark, data_dir).read
    tracked_pings = Views.of_folder(spark, data_dir).tracked
    return paths.off_route_pings(tracked_pings, read("trips"), read("shape_points"))


def map_matched_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer when vehicles passed each stop from their positions along the shape.

    Returns one row per vehicle, trace and stop, including stops the feed never reported. Unlike
    reported arrivals, these times do not lag by up to one fetch interval.
    """
    folder = DataFolder(spark, data_dir)
    table_names = ("pings", "stops", "trips", "stop_times", "shape_points")
    return map_matching.map_match_arrivals(
        **{name: folder.read(name) for name in table_names}
    )


def unknown_trip_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match vehicle traces with an empty, unknown or wrong trip id to planned runs.

    Returns one row per suspect trace, with the evidence for its match, or nulls if no run matches.
    """
    return _run_trip_matching(spark, data_dir).traces


def recovered_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrivals of mislabelled vehicles, scored against the trip they actually ran."""
    return _run_trip_matching(spark, data_dir).arrivals


def _run_trip_matching(
    spark: SparkSession, data_dir: str
) -> trip_matching.TripMatchResult:
    folder = DataFolder(spark, data_dir)
    table_names = ("pings", "stops", "trips", "stop_times", "calendar_dates")
    return trip_matching.match_suspect_traces(
        **{name: folder.read(name) for name in table_names}
    )
