"""Infer which scheduled trip a vehicle actually ran when its trip id is unknown or wrong."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.functions.clock import (
    gtfs_timestamp,
    timestamp_literal,
    minutes_between,
    seconds_between,
    time_bucket,
)
from kerbwatch.functions.geo import great_circle_m
from kerbwatch.operators.arrivals import (
    ACTUAL_ARRIVAL_COL,
    ARRIVAL_KEYS,
    SCHEDULED_ARRIVAL_COL,
    is_plausible_delay,
)
from kerbwatch.operators.driving_order import select_monotonic_matches
from kerbwatch.operators.runs import RUN_KEYS
from kerbwatch.operators.service_delivery import get_runs_between
from kerbwatch.operators.stop_zones import join_nearby_stops
from kerbwatch.operators.traces import (
    TRACE_KEYS,
    get_located_stop_times,
    build_trace_fixes,
    with_nearest_schedule,
)
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.colocation import colocate
from kerbwatch.scale.concurrent import run_concurrently
from kerbwatch.scale.joins import stage_lookup, join_null_safe
from kerbwatch.scale.scratch import COMPACT_WRITE_OPTIONS, stage
from kerbwatch.scale.sizes import is_small
from kerbwatch.scale.tiles import TILE_KEYS, partition_by_tile, allow_copartitioned_join

# Maximum distance between a vehicle on its reported trip and the stop it last reached.
_REPORTED_STOP_RADIUS_M = 1000.0
# A position within this radius of a stop counts as a sighting at that stop.
_SIGHTING_RADIUS_M = 200.0
# Thresholds for matching a run to a trace: stop count, sighting coverage and order correlation.
_MIN_STOPS = 3
_MIN_COVERAGE = 0.6
_MIN_ORDER_CORRELATION = 0.8

_NO_TRIP_FILTER = "trip_id <=> ''"
_SLOT_DURATION = timedelta(hours=1)
_SIGHTING_COLS = (*TRACE_KEYS, "fix_number", "fetch_time", "stop_id", "distance_m")
_MATCH_KEYS = ("matched_trip_id", "matched_route_id", "service_date")
_EVIDENCE_COLS = (
    "stops_matched",
    "coverage",
    "mean_delay_minutes",
    "delay_spread_minutes",
)


@dataclass(frozen=True)
class TripMatchResult:
    """Traces that are inconsistent with their reported trip, and the runs matched to them.

    Attributes:
        traces: One row per suspect trace. Its ``problem`` is ``no_trip`` for an empty id,
            ``unknown_trip`` if the timetable has no stop times for the id, and ``wrong_trip`` if
            most fixes disagree with the trip. Match and evidence columns are null if unmatched.
        arrivals: The matched traces' closest approach to each stop, scored against their run.
            Stop and date come from the run, because the reported values belong to another trip.
    """

    traces: DataFrame
    arrivals: DataFrame


def match_suspect_traces(
    pings: DataFrame,
    stops: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    calendar_dates: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> TripMatchResult:
    """Match suspect traces one-to-one to scheduled runs not already covered by a valid trace."""
    calls = stage(
        get_located_stop_times(stop_times, stops, colocate(stop_times, "trip_id")),
        COMPACT_WRITE_OPTIONS,
    )
    fixes = stage(_validate_fixes(pings, calls, rules), COMPACT_WRITE_OPTIONS)
    traces = stage(_classify_traces(fixes, calls))
    suspect_traces = traces.filter("problem IS NOT NULL").drop("service_date")

    min_time, max_time = traces.agg(F.min("trace_start"), F.max("trace_end")).first()
    min_delay, max_delay = rules.plausible_delays
    time_range = (
        timestamp_literal(min_time) - max_delay,
        timestamp_literal(max_time) - min_delay,
    )
    unassigned_runs = get_runs_between(
        trips, calls, calendar_dates, *time_range, rules
    ).join(traces.filter("problem IS NULL"), ["trip_id", "service_date"], "left_anti")
    # Traces without a trip id are always suspect. The other suspects are few and cheap to look up.
    mislabelled_keys = stage_lookup(
        suspect_traces.filter("problem != 'no_trip'").select(*TRACE_KEYS)
    )
    suspect_fixes = join_null_safe(
        fixes, mislabelled_keys, TRACE_KEYS, "left_semi"
    ).union(fixes.filter(_NO_TRIP_FILTER))
    sightings, schedule = run_concurrently(
        pings.sparkSession,
        lambda: stage(
            join_nearby_stops(suspect_fixes, stops, _SIGHTING_RADIUS_M).select(
                *_SIGHTING_COLS
            ),
            COMPACT_WRITE_OPTIONS,
        ),
        lambda: stage(
            _get_scheduled_stop_times(calls, unassigned_runs, rules),
            COMPACT_WRITE_OPTIONS,
        ),
    )
    sightings = sightings.withColumn("slot", time_bucket("fetch_time", _SLOT_DURATION))
    candidate_pairs = _join_candidate_stop_times(sightings, schedule, rules)
    with allow_copartitioned_join(pings.sparkSession):
        candidates = stage(
            _score_candidate_runs(candidate_pairs), COMPACT_WRITE_OPTIONS
        )
    matches = _assign_runs(candidates)
    trace_results = suspect_traces.join(matches, list(TRACE_KEYS), "left").select(
        "vehicle_id",
        F.col("trip_id").alias("reported_trip_id"),
        "trace_start",
        "trace_end",
        "fix_count",
        "problem",
        *_MATCH_KEYS,
        *_EVIDENCE_COLS,
    )
    matched_sightings = join_null_safe(sightings, matches, TRACE_KEYS)
    matched_pairs = join_null_safe(
        matched_sightings, schedule, [*_MATCH_KEYS, "stop_id"]
    )
    candidate_pairs = _filter_plausible_pairs(
        matched_pairs, rules, "mean_delay_minutes"
    )
    return TripMatchResult(
        trace_results,
        _select_nearest_sightings(
            _match_stops_in_order(candidate_pairs, "mean_delay_minutes")
        ),
    )


def _select_nearest_sightings(matched_sightings: DataFrame) -> DataFrame:
    """Return the sighting closest to each scheduled stop of a run as a scored arrival."""
    arrival_cols = (
        ACTUAL_ARRIVAL_COL,
        SCHEDULED_ARRIVAL_COL,
        "stop_id",
        "delay_minutes",
    )
    column_mapping = {
        _MATCH_KEYS[0]: "trip_id",
        _MATCH_KEYS[1]: "route_id",
        "fetch_time": ACTUAL_ARRIVAL_COL,
    }
    return (
        matched_sightings.drop("trip_id")
        .withColumnsRenamed(column_mapping)
        .groupBy(*ARRIVAL_KEYS)
        .agg(F.min(F.struct("distance_m", *arrival_cols)).alias("nearest"))
        .select(*ARRIVAL_KEYS, *(f"nearest.{name}" for name in arrival_cols))
    )


def _validate_fixes(pings: DataFrame, calls: DataFrame, rules: Rules) -> DataFrame:
    """Return every fix with its service date and whether it ``agrees`` with its reported stop."""
    pings_with_trip = pings.filter(f"NOT {_NO_TRIP_FILTER}")
    trip_colocation = colocate(pings_with_trip, "trip_id", calls)
    fixes = build_trace_fixes(pings_with_trip, arrange=trip_colocation.dealt_in_order)
    fixes_with_stops = trip_colocation.join(
        fixes, calls.drop("stop_id"), ["trip_id", "stop_sequence"], "left"
    )
    is_near_stop = (
        great_circle_m("lat", "lon", "stop_lat", "stop_lon") <= _REPORTED_STOP_RADIUS_M
    )
    is_consistent = is_near_stop & (
        is_plausible_delay(rules) | F.isnull("arrival_seconds")
    )
    return (
        with_nearest_schedule(fixes_with_stops, "fetch_time", rules)
        .select(*fixes.columns, is_consistent.alias("agrees"), "service_date")
        .unionByName(
            build_trace_fixes(pings.filter(_NO_TRIP_FILTER)), allowMissingColumns=True
        )
    )


def _classify_traces(fixes: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each trace's time range, its ``problem`` if any, and its reported run's date."""
    scheduled_trips = calls.select(
        "trip_id", F.lit(True).alias("is_timetabled")
    ).distinct()
    problem = F.expr("""
        CASE WHEN trip_id = '' THEN 'no_trip'
             WHEN is_timetabled IS NULL THEN 'unknown_trip'
             WHEN 2 * agreeing < sequenced THEN 'wrong_trip' END
    """)
    return (
        fixes.groupBy(*TRACE_KEYS)
        .agg(
            F.max("fetch_time").alias("trace_end"),
            F.count("*").alias("fix_count"),
            F.count("stop_sequence").alias("sequenced"),
            F.count_if("agrees").alias("agreeing"),
            F.min("service_date").alias("service_date"),
        )
        .join(scheduled_trips, "trip_id", "left")
        .select(
            *TRACE_KEYS,
            "trace_end",
            "fix_count",
            "service_date",
            problem.alias("problem"),
        )
    )


def _get_scheduled_stop_times(
    calls: DataFrame, runs: DataFrame, rules: Rules
) -> DataFrame:
    """Return the runs' stop times, with a ``block`` key hashed from route and start time slot."""
    block = F.xxhash64("route_id", time_bucket("starts_at", _SLOT_DURATION)).alias(
        "block"
    )
    return (
        calls.join(stage_lookup(runs.select(*RUN_KEYS, block)), "trip_id")
        .withColumnsRenamed({"trip_id": _MATCH_KEYS[0], "route_id": _MATCH_KEYS[1]})
        .withColumn(
            SCHEDULED_ARRIVAL_COL,
            gtfs_timestamp("service_date", "arrival_seconds", rules.zone),
        )
        .select(
            "block", *_MATCH_KEYS, "stop_id", "stop_sequence", SCHEDULED_ARRIVAL_COL
        )
    )


def _explode_time_slots(schedule: DataFrame, rules: Rules) -> DataFrame:
    """Explode each stop time into one row per ``slot`` within its plausible delay range."""
    slot_bounds = (
        time_bucket(F.col(SCHEDULED_ARRIVAL_COL) + delay, _SLOT_DURATION)
        for delay in rules.plausible_delays
    )
    return schedule.withColumn("slot", F.explode(F.sequence(*slot_bounds)))


def _join_candidate_stop_times(
    sightings: DataFrame, schedule: DataFrame, rules: Rules
) -> DataFrame:
    """Join sightings to scheduled stop times on stop and time slot.

    On a busy route the result grows as vehicles times runs, so it is never staged or shuffled.
    All pairs for one trace and run are in the same tile and carry the trace's ``sightings`` count.
    """
    join_keys = ["stop_id", "slot"]
    sighting_counts = sightings.groupBy(*TRACE_KEYS).agg(
        F.count_distinct("fetch_time").alias("sightings")
    )
    stop_time_counts = (
        _explode_time_slots(schedule, rules)
        .groupBy(*join_keys, "block")
        .agg(F.count("*").alias("pairs"))
    )
    block_sightings = stage(
        sightings.join(stop_time_counts, join_keys).join(
            sighting_counts, list(TRACE_KEYS)
        ),
        COMPACT_WRITE_OPTIONS,
    )
    tiled_sightings, tiled_schedule = partition_by_tile(
        block_sightings, TRACE_KEYS, schedule, _MATCH_KEYS
    )
    pairs = tiled_sightings.join(
        _explode_time_slots(tiled_schedule, rules).hint("merge"),
        [*TILE_KEYS, *join_keys],
    )
    return _filter_plausible_pairs(pairs, rules, *TILE_KEYS, "sightings")


def _filter_plausible_pairs(
    pairs: DataFrame, rules: Rules, *passthrough_cols: str
) -> DataFrame:
    """Keep the (sighting, stop time) pairs whose ``delay_minutes`` is plausible."""
    return (
        pairs.withColumn(
            "delay_minutes", minutes_between(SCHEDULED_ARRIVAL_COL, "fetch_time")
        )
        .filter(is_plausible_delay(rules))
        .select(
            *_SIGHTING_COLS,
            *_MATCH_KEYS,
            "stop_sequence",
            SCHEDULED_ARRIVAL_COL,
            "delay_minutes",
            *passthrough_cols,
        )
    )


def _match_stops_in_order(
    candidate_pairs: DataFrame, expected_delay_expr: str, *extra_keys: str
) -> DataFrame:
    """Match sightings to stop times in stop sequence order, per trace and run.

    The order distinguishes a stop from the opposite-direction stop across the street. Distance
    and deviation from the expected delay are only tie-breakers.
    """
    fit_score = F.expr(
        f"1 / (1 + distance_m / 1000 + abs(delay_minutes - {expected_delay_expr}) / 1000)"
    )
    weighted_pairs = candidate_pairs.withColumn("fit", fit_score)
    return select_monotonic_matches(
        weighted_pairs,
        [*TRACE_KEYS, *_MATCH_KEYS, *extra_keys],
        "fix_number",
        "stop_sequence",
    )


def _prune_candidate_runs(candidate_pairs: DataFrame) -> DataFrame:
    """Drop runs that would miss the match thresholds even if all their sightings were in order."""
    trace_run_window = Window.partitionBy(*TRACE_KEYS, *_MATCH_KEYS, *TILE_KEYS)
    has_min_stops = (
        F.size(F.collect_set("stop_sequence").over(trace_run_window)) >= _MIN_STOPS
    )
    has_min_coverage = (
        F.count("*").over(trace_run_window) / F.col("sightings") >= _MIN_COVERAGE
    )
    flagged_pairs = candidate_pairs.withColumn(
        "may_fit", has_min_stops & has_min_coverage
    )
    return flagged_pairs.filter("may_fit").drop("may_fit")


def _score_candidate_runs(candidate_pairs: DataFrame) -> DataFrame:
    """Return the qualifying runs for each trace, with evidence columns and a ``cost``."""
    matched_sightings = _match_stops_in_order(
        _prune_candidate_runs(candidate_pairs), "0", *TILE_KEYS, "sightings"
    )
    elapsed = seconds_between("trace_start", "fetch_time")
    order_correlation = F.try_divide(
        F.covar_pop("stop_sequence", elapsed),
        F.stddev_pop("stop_sequence") * F.stddev_pop(elapsed),
    )
    # Vehicles run late far more often than early, and their delay is stable from stop to stop.
    cost = F.expr("""
        round(greatest(mean_delay_minutes, -3 * mean_delay_minutes)
              + 2 * delay_spread_minutes + 50 * (1 - coverage), 6)
    """)
    return (
        matched_sightings.groupBy(*TRACE_KEYS, *_MATCH_KEYS, "sightings")
        .agg(
            F.count("*").alias("explained"),
            # A distinct count would shuffle a row for every stop of every (trace, run) pair.
            F.size(F.collect_set("stop_sequence")).cast("long").alias("stops_matched"),
            F.avg("delay_minutes").alias("mean_delay_minutes"),
            F.stddev_pop("delay_minutes").alias("delay_spread_minutes"),
            order_correlation.alias("order_correlation"),
        )
        .withColumn("coverage", F.expr("explained / sightings"))
        .filter(
            (F.col("stops_matched") >= _MIN_STOPS)
            & (F.col("coverage") >= _MIN_COVERAGE)
        )
        .filter(F.col("order_correlation") >= _MIN_ORDER_CORRELATION)
        .select(*TRACE_KEYS, *_MATCH_KEYS, *_EVIDENCE_COLS, cost.alias("cost"))
    )


def _assign_runs(candidates: DataFrame) -> DataFrame:
    """Assign runs greedily: each trace proposes its lowest-cost run, and each run takes the best.

    Rejected traces retry until none has an unassigned candidate run. Busier routes have both more
    candidates and more iterations, so each iteration anti-joins out assigned traces and runs on
    read. The rest are restaged only when at most half remain or the lookup is too big to broadcast.
    """
    run_keys = ["matched_trip_id", "service_date"]
    sort_key = F.struct("cost", *_MATCH_KEYS, *TRACE_KEYS, *_EVIDENCE_COLS)

    def select_min_cost(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        best = df.groupBy(*keys).agg(
            F.min(sort_key).alias("bid"), F.sum("offers").alias("offers")
        )
        return best.select("bid.*", "offers")

    assignments, pending_exclusions = [], []
    remaining = candidates
    n_staged = candidates.count()
    while not assignments or not remaining.isEmpty():
        new_matches = stage(
            select_min_cost(
                select_min_cost(remaining.withColumn("offers", F.lit(1)), TRACE_KEYS),
                run_keys,
            )
        )
        assignments.append(new_matches.drop("offers"))
        pending_exclusions.append(new_matches)
        exclusions = reduce(DataFrame.unionByName, pending_exclusions)
        can_broadcast = is_small(exclusions)
        lookup = F.broadcast(exclusions) if can_broadcast else exclusions
        unmatched = join_null_safe(candidates, lookup, TRACE_KEYS, "left_anti")
        remaining = join_null_safe(unmatched, lookup, run_keys, "left_anti")
        n_rejected = new_matches.agg(F.sum(F.col("offers") - 1)).first()[0] or 0
        if not can_broadcast or 2 * n_rejected <= n_staged:
            remaining = candidates = stage(remaining, COMPACT_WRITE_OPTIONS)
            pending_exclusions = []
            n_staged = candidates.count()
    return reduce(DataFrame.unionByName, assignments)
