"""Estimate stop arrival times by map matching GPS positions instead of using reported stops.

The feed reports a stop only at the next fetch, up to a minute late, and omits stops passed
between fetches. This module projects both positions and stops onto the trip's shape, then
interpolates the time at each stop from the positions before and after it.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.functions.clock import seconds_between
from kerbwatch.operators.arrivals import SCHEDULED_ARRIVAL_COL
from kerbwatch.operators.driving_order import select_monotonic_matches
from kerbwatch.operators.paths import TripPaths
from kerbwatch.operators.traces import (
    TRACE_KEYS,
    get_located_stop_times,
    build_trace_fixes,
    with_nearest_schedule,
)
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.colocation import Colocation, colocate
from kerbwatch.scale.concurrent import run_concurrently
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage

# A vehicle within this distance of a stop counts as having arrived, to allow for GPS noise.
_AT_STOP_M = 15.0
# Offset from the shape at which a point's fit score is halved.
_HALF_FIT_M = 60.0
# Range join bin size: a move between two fixes is compared only with stops in the bins it overlaps.
_SECTION_M = 1000.0

_PATH_KEYS = ["trip_id", "shape_id"]


def map_match_arrivals(
    pings: DataFrame,
    stops: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    shape_points: DataFrame,
    rules: Rules = DEFAULT_RULES,
    radius_m: float = 60.0,
) -> DataFrame:
    """Return one row per trace and stop passed, with the estimated ``passed_at`` and delay.

    Positions farther than ``radius_m`` from the shape, such as detours and GPS jumps, are skipped
    and interpolated over. ``bracket_seconds`` is the time between the two positions used for an
    estimate, so it bounds the error. Arrivals are not extrapolated beyond the ends of a trace.
    """
    position_trip_ids = pings.select("trip_id").union(stop_times.select("trip_id"))
    find_candidates = partial(
        TripPaths(trips, shape_points, position_trip_ids).passes, radius_m=radius_m
    )
    trip_pings = pings.filter("trip_id != ''")
    by_trip = colocate(trip_pings, "trip_id", stop_times)
    fixes = build_trace_fixes(trip_pings, arrange=by_trip.dealt_in_order).drop(
        "stop_sequence"
    )
    trip_stops = (
        by_trip.in_order(
            get_located_stop_times(stop_times, stops, by_trip),
            ["trip_id"],
            ["stop_sequence"],
        )
        .numbered("call_number")
        .rows.withColumnsRenamed({"stop_lat": "lat", "stop_lon": "lon"})
    )
    moves, matched_stops = run_concurrently(
        pings.sparkSession,
        lambda: _compute_trace_moves(find_candidates(fixes), by_trip),
        lambda: _locate_stops_on_shape(find_candidates(trip_stops), by_trip),
    )
    stop_passes = _interpolate_stop_passes(moves, matched_stops, by_trip)
    return with_nearest_schedule(stop_passes, "passed_at", rules).select(
        *TRACE_KEYS,
        "service_date",
        "shape_id",
        "stop_sequence",
        "stop_id",
        F.col("along_m").alias("distance_along_m"),
        "passed_at",
        "bracket_seconds",
        SCHEDULED_ARRIVAL_COL,
        "delay_minutes",
    )


def _resolve_shape_positions(
    candidates: DataFrame,
    by_trip: Colocation,
    keys: list[str],
    step_col: str,
    *passthrough_cols: str
) -> DataFrame:
    """Select at most one ``along_m`` per point and shape, even if the shape revisits a location."""
    fit_score = (1 / (1 + F.col("offset_m") / _HALF_FIT_M)).alias("fit")
    scored_candidates = candidates.select(
        *keys, step_col, "along_m", fit_score, *passthrough_cols
    )
    # Spark loses partitioning information after a Python UDF. Repartition once here to avoid a
    # separate shuffle in each downstream step.
    return by_trip.dealt(
        select_monotonic_matches(
            by_trip.dealt(scored_candidates), keys, step_col, "along_m"
        )
    )


def _locate_stops_on_shape(candidates: DataFrame, by_trip: Colocation) -> DataFrame:
    """Match each trip's stops to its shape, keeping those with non-decreasing ``along_m``."""
    stop_cols = "stop_sequence", "stop_id", "arrival_seconds"
    matched_stops = _resolve_shape_positions(
        candidates, by_trip, _PATH_KEYS, "call_number", *stop_cols
    )
    return (
        by_trip.in_order(matched_stops, _PATH_KEYS, ["call_number"])
        .running_max("reach_m", F.col("along_m"))
        .rows.filter("along_m = reach_m")
        .drop("reach_m", "fit")
    )


def _select_best_shape(matched_fixes: DataFrame, by_trip: Colocation) -> DataFrame:
    """Keep each trace's fixes on the candidate shape with the highest total fit score."""
    best_shape_id = F.expr("min_by(shape_id, struct(-fit, shape_id))")
    if by_trip.tasks:
        shape_window = Window.partitionBy(*TRACE_KEYS, "shape_id")
        trace_window = Window.partitionBy(*TRACE_KEYS)
        return (
            matched_fixes.withColumn("fit", F.round(F.sum("fit").over(shape_window), 6))
            .withColumn("best", best_shape_id.over(trace_window))
            .filter("shape_id = best")
            .drop("fit", "best")
        )
    matched_fixes = stage(matched_fixes)
    best_shapes = (
        matched_fixes.groupBy(*TRACE_KEYS, "shape_id")
        .agg(F.round(F.sum("fit"), 6).alias("fit"))
        .groupBy(*TRACE_KEYS)
        .agg(best_shape_id.alias("shape_id"))
    )
    return join_null_safe(
        matched_fixes.drop("fit"), best_shapes, [*TRACE_KEYS, "shape_id"]
    )


def _compute_trace_moves(candidates: DataFrame, by_trip: Colocation) -> DataFrame:
    """Compute each trace's moves (``from_m`` to ``to_m``) along its best-fitting shape."""
    matched_fixes = _resolve_shape_positions(
        candidates, by_trip, [*TRACE_KEYS, "shape_id"], "fix_number", "fetch_time"
    )
    # A trace's first fix has no predecessor, so it can only match a stop at its own location.
    return (
        by_trip.in_order(
            _select_best_shape(matched_fixes, by_trip), TRACE_KEYS, ["fix_number"]
        )
        .running_max("to_m", F.col("along_m"))
        .previous(from_m="to_m", left_at="fetch_time")
        .rows.withColumn("from_m", F.coalesce("from_m", F.col("to_m") - 3 * _AT_STOP_M))
        .withColumn("left_at", F.coalesce("left_at", "fetch_time"))
        .drop("along_m")
    )


def _interpolate_stop_passes(
    moves: DataFrame, matched_stops: DataFrame, by_trip: Colocation
) -> DataFrame:
    """Interpolate the time a trace reaches each stop from the fixes before and after it."""

    def get_bin_index(distance_m: Column) -> Column:
        return F.floor(distance_m / _SECTION_M)

    start_m = F.col("from_m")
    end_m = F.col("to_m")
    arrival_m = F.col("along_m") - _AT_STOP_M
    moves = moves.withColumn(
        "section", F.explode(F.sequence(get_bin_index(start_m), get_bin_index(end_m)))
    )
    matched_stops = matched_stops.withColumn("section", get_bin_index(arrival_m))
    fraction = F.try_divide(arrival_m - start_m, end_m - start_m)
    return (
        by_trip.join(moves, matched_stops, [*_PATH_KEYS, "section"])
        .filter((start_m < arrival_m) & (arrival_m <= end_m))
        .withColumn(
            "passed_at", F.col("left_at") + F.expr("fetch_time - left_at") * fraction
        )
        .withColumn("bracket_seconds", seconds_between("left_at", "fetch_time"))
    )
