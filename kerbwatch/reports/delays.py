"""Reports on arrivals, delays and headways."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import arrivals, punctuality, runs, sketches, travel_times
from kerbwatch.operators.pings import tracked
from kerbwatch.plans.views import Views
from kerbwatch.sources.inputs import DataFolder


def first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest ping per trip, stop sequence and local date.

    Delays are measured from these observations. No timetable is required.
    """
    return Views.of_folder(spark, data_dir).first_arrivals


def timetabled_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join first arrivals to the timetable, without filtering out implausible delays."""
    views = Views.of_folder(spark, data_dir)
    return arrivals.join_timetable(views.first_arrivals, views.network("stop_times"))


def arrival_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid arrival with its delay, headway and the delay spread at its stop.

    All punctuality metrics are aggregated from these rows.
    """
    return arrivals.arrival_performance(
        Views.of_folder(spark, data_dir).scored_arrivals
    )


def rejected_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals rejected for a missing timetable row, missing time or implausible delay.

    A high count on one route usually means that its timetable is out of date.
    """
    views = Views.of_folder(spark, data_dir)
    return arrivals.find_rejected_arrivals(
        views.first_arrivals, views.network("stop_times")
    )


def overnight_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arrivals after midnight against the previous service day's timetable.

    Standard scoring compares them with the following night and rejects them.
    """
    views = Views.of_folder(spark, data_dir)
    return arrivals.score_overnight_arrivals(
        views.first_arrivals, views.network("stop_times")
    )


def stop_delay_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay outlier threshold and its underlying statistics per stop and date.

    Use this to explain why an arrival was or was not flagged as anomalous.
    """
    return arrivals.compute_daily_thresholds(
        Views.of_folder(spark, data_dir).scored_arrivals
    )


def anomalous_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals that are outliers for their stop and date, with the threshold they exceeded.

    These rows are counted by ``anomalous_delay_count`` in the hourly mart.
    """
    return arrivals.find_anomalous_delays(
        Views.of_folder(spark, data_dir).scored_arrivals
    )


def approx_stop_delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay quartiles per stop over the full ping log.

    Uses one fixed-size sketch per stop, regardless of history length.
    """
    read_table = DataFolder(spark, data_dir).read
    arrivals_df = arrivals.first_arrivals(tracked(read_table("pings")))
    return sketches.estimate_stop_delay_quartiles(
        arrivals.score_arrivals(arrivals_df, read_table("stop_times"))
    )


def stop_level_otp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, on-time and late arrivals per route and stop.

    Includes stop coordinates to show where punctuality degrades along a route.
    """
    views = Views.of_folder(spark, data_dir)
    return punctuality.compute_stop_punctuality(
        views.scored_arrivals, views.network("stops")
    )


def otp_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate punctuality at four levels: route and date, route, date, and the whole network.

    Percentiles cannot be averaged, so each level computes them from the underlying arrivals.
    """
    return punctuality.compute_punctuality_rollup(
        Views.of_folder(spark, data_dir).scored_arrivals
    )


def route_otp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's hourly on-time rate with its rate over the previous three hours.

    ``trend`` shows dispatchers whether a route is improving or worsening.
    """
    return punctuality.compute_route_trend(
        Views.of_folder(spark, data_dir).scored_arrivals
    )


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway regularity and expected wait time per route and stop.

    These matter more than delay on high-frequency routes, where riders ignore the timetable.
    """
    return punctuality.compute_headway_regularity(
        Views.of_folder(spark, data_dir).scored_arrivals
    )


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrivals that follow another trip on the same route by two minutes or less.

    Includes the scheduled headway to distinguish bunching from trips scheduled close together.
    """
    return runs.detect_bunching(Views.of_folder(spark, data_dir).scored_arrivals)


def trip_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled time, actual time and change in delay at each stop of each run.

    A run is one trip on one date. Stops with no pings are omitted.
    """
    return runs.build_run_timeline(Views.of_folder(spark, data_dir).scored_arrivals)


def stop_to_stop_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual running times between consecutive observed stops on each route.

    A hop that consistently adds delay needs more time in the timetable.
    """
    return runs.compute_hop_times(trip_timeline(spark, data_dir))


def interpolated_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate delays at stops with no pings from the previous and next observed stops.

    With a one-minute polling interval, vehicles often pass a stop between fetches.
    """
    views = Views.of_folder(spark, data_dir)
    return runs.interpolate_skipped(views.scored_arrivals, views.network("stop_times"))


def live_arrival_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival times at each active run's remaining stops, assuming a constant delay.

    This is a simple estimate intended for departure boards.
    """
    views = Views.of_folder(spark, data_dir)
    return runs.estimate_live_arrivals(
        views.tracked, views.network("stop_times"), views.as_of
    )


def delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first and last delay, with its vehicle's preceding delay and layover.

    Shows whether layovers are long enough to recover from delays.
    """
    views = Views.of_folder(spark, data_dir)
    return runs.compute_delay_carryover(
        views.scored_arrivals, runs.assign_run_vehicles(views.tracked)
    )


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time in minutes from the nearest hub to each stop, using observed times.

    A hub is a stop served by four or more routes. No transfer penalty is applied, and unreachable
    stops are omitted.
    """
    views = Views.of_folder(spark, data_dir)
    hop_times_df = runs.compute_hop_times(
        runs.build_run_timeline(views.scored_arrivals)
    )
    return travel_times.compute_hub_travel_times(
        travel_times.find_hubs(views.scored_arrivals), hop_times_df
    )
