"""Derive stop arrivals from pings and score them against the timetable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.functions.clock import (
    parse_clock_seconds,
    local_date,
    minutes_between,
    scheduled_timestamp,
)
from kerbwatch.functions.columns import prevent_inlining
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.colocation import Colocation, colocate, estimate_task_count
from kerbwatch.scale.crowding import find_skewed_groups, count_and_detect_skew
from kerbwatch.scale.joins import stage_lookup, join_null_safe
from kerbwatch.scale.percentiles import summarise
from kerbwatch.scale.scratch import stage
from kerbwatch.scale.sequences import in_order
from kerbwatch.scale.sizes import is_small

ARRIVAL_KEYS = ("trip_id", "route_id", "stop_sequence", "service_date")
ACTUAL_ARRIVAL_COL = "actual_arrival_timestamp"
SCHEDULED_ARRIVAL_COL = "scheduled_arrival_timestamp"

# Partition keys and sort order for a route's arrivals at one stop on one day.
STOP_SERVICE_KEYS = ("route_id", "stop_id", "service_date")
ARRIVAL_ORDER = (ACTUAL_ARRIVAL_COL, "trip_id", "stop_sequence")

# No partitioning guarantee: a trip's rows may be in any partition.
NO_COLOCATION = Colocation("trip_id")


def first_arrivals(tracked_pings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the first ping time and the ping count per trip, stop and local date."""
    return tracked_pings.groupBy(
        "trip_id",
        "route_id",
        F.col("current_stop_sequence").alias("stop_sequence"),
        local_date("ping_timestamp", rules.zone).alias("service_date"),
    ).agg(
        F.min("ping_timestamp").alias(ACTUAL_ARRIVAL_COL),
        F.count("*").alias("ping_count"),
    )


def get_first_arrivals_for_pings(
    selected_pings: DataFrame, tracked_pings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return first arrivals for only the trip stops that appear in ``selected_pings``."""
    join_keys = ["trip_id", "route_id", "current_stop_sequence"]
    selected_stops = stage_lookup(selected_pings.select(*join_keys).distinct())
    return stage(first_arrivals(tracked_pings.join(selected_stops, join_keys), rules))


def is_plausible_delay(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether ``delay_minutes`` is plausible rather than a timetable mismatch."""
    return F.col("delay_minutes").between(*rules.plausible_minutes)


def is_on_time(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether ``delay_minutes`` meets the agency's on-time standard."""
    return F.col("delay_minutes").between(*rules.on_time_minutes)


def with_scheduled_time(
    df: DataFrame, date_col: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the scheduled timestamp from ``arrival_time`` and ``date_col``; null if unparseable.

    Calling this after a join parses only the time strings that are needed.
    """
    parsed = df.withColumn(
        "arrival_seconds", prevent_inlining(parse_clock_seconds("arrival_time"))
    )
    scheduled_time = scheduled_timestamp(date_col, "arrival_seconds", rules.zone)
    return parsed.withColumn(SCHEDULED_ARRIVAL_COL, prevent_inlining(scheduled_time))


def _join_stop_times(
    arrivals: DataFrame,
    stop_times: DataFrame,
    date_col: str,
    how: str,
    rules: Rules,
    by_trip: Colocation = NO_COLOCATION,
) -> DataFrame:
    scheduled_stops = stop_times.withColumn("is_scheduled", F.lit(True))
    joined = by_trip.join(arrivals, scheduled_stops, ["trip_id", "stop_sequence"], how)
    delay = minutes_between(SCHEDULED_ARRIVAL_COL, ACTUAL_ARRIVAL_COL)
    return with_scheduled_time(joined, date_col, rules).withColumn(
        "delay_minutes", delay
    )


def join_timetable(
    arrivals: DataFrame,
    stop_times: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by_trip: Colocation = NO_COLOCATION,
) -> DataFrame:
    """Join each arrival to every timetable row for its trip and stop, and compute the delay."""
    joined = _join_stop_times(
        arrivals, stop_times, "service_date", "inner", rules, by_trip
    )
    return joined.select(
        *ARRIVAL_KEYS,
        ACTUAL_ARRIVAL_COL,
        SCHEDULED_ARRIVAL_COL,
        "stop_id",
        "delay_minutes"
    )


def score_arrivals(
    arrivals: DataFrame,
    stop_times: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by_trip: Colocation = NO_COLOCATION,
) -> DataFrame:
    """Return the rows of :func:`join_timetable` with a plausible delay."""
    return join_timetable(arrivals, stop_times, rules, by_trip).filter(
        is_plausible_delay(rules)
    )


def score_first_arrivals(
    tracked_pings: DataFrame,
    stop_times: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by_trip: Colocation | None = None,
) -> DataFrame:
    """Compute and score :func:`first_arrivals` with a single shuffle of the pings."""
    by_trip = by_trip or colocate(tracked_pings, "trip_id", stop_times)
    return score_arrivals(
        first_arrivals(by_trip.dealt(tracked_pings), rules), stop_times, rules, by_trip
    )


def find_rejected_arrivals(
    arrivals: DataFrame, stop_times: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the arrivals that :func:`score_arrivals` drops, with the rejection reason."""
    min_delay, max_delay = rules.plausible_minutes
    reason = (
        F.when(F.isnull("is_scheduled"), "no_schedule")
        .when(F.isnull("arrival_seconds"), "no_time")
        .when(F.col("delay_minutes") < min_delay, "too_early")
        .when(F.col("delay_minutes") > max_delay, "too_late")
    )
    return (
        _join_stop_times(arrivals, stop_times, "service_date", "left", rules)
        .select(
            *ARRIVAL_KEYS,
            ACTUAL_ARRIVAL_COL,
            "stop_id",
            "delay_minutes",
            reason.alias("reason")
        )
        .filter("reason IS NOT NULL")
    )


def score_overnight_arrivals(
    arrivals: DataFrame, stop_times: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score arrivals after midnight against the timetable of the day their trip began."""
    dated_arrivals = arrivals.withColumn(
        "operating_date", F.date_sub("service_date", 1)
    )
    return (
        _join_stop_times(dated_arrivals, stop_times, "operating_date", "inner", rules)
        .filter(is_plausible_delay(rules))
        .select(
            "trip_id",
            "route_id",
            "stop_sequence",
            "operating_date",
            "stop_id",
            ACTUAL_ARRIVAL_COL,
            SCHEDULED_ARRIVAL_COL,
            "delay_minutes",
            is_on_time(rules).alias("is_on_time"),
        )
    )


def with_headways(
    scored_arrivals: DataFrame,
    output_col: str,
    order: Sequence[str] = (*ARRIVAL_ORDER, SCHEDULED_ARRIVAL_COL),
) -> DataFrame:
    """Add the minutes since the route's previous arrival at the stop that day."""
    return (
        in_order(scored_arrivals, STOP_SERVICE_KEYS, order)
        .previous(previous_arrival=ACTUAL_ARRIVAL_COL)
        .rows.withColumn(
            output_col, minutes_between("previous_arrival", ACTUAL_ARRIVAL_COL)
        )
        .drop("previous_arrival")
    )


def compute_stop_quartiles(scored_arrivals: DataFrame) -> DataFrame:
    """Compute each stop's arrival count, p75 delay and delay IQR across all routes and dates."""
    return summarise(
        scored_arrivals.filter("stop_id IS NOT NULL"),
        ["stop_id"],
        F.count("*").alias("arrivals"),
        p25=("delay_minutes", 0.25),
        p75=("delay_minutes", 0.75),
    ).selectExpr(
        "stop_id", "arrivals", "p75 AS p75_delay_minutes", "p75 - p25 AS stop_delay_iqr"
    )


def outlier_threshold(rules: Rules = DEFAULT_RULES) -> Column:
    """Compute Tukey's upper fence from the columns of :func:`compute_stop_quartiles`."""
    return (
        F.col("p75_delay_minutes") + F.col("stop_delay_iqr") * rules.anomaly_iqr_factor
    )


def exceeds_threshold() -> Column:
    """Check whether ``delay_minutes`` is strictly above ``threshold_minutes``.

    The tolerance, far below a microsecond, prevents floating-point error from breaking exact ties.
    """
    return F.col("delay_minutes") > F.col("threshold_minutes") + 1e-11


def arrival_performance(scored_arrivals: DataFrame) -> DataFrame:
    """Add each arrival's headway and its stop's delay IQR, which is 0 for an unknown stop."""
    stop_iqrs = compute_stop_quartiles(scored_arrivals).select(
        "stop_id", "stop_delay_iqr"
    )
    headways = with_headways(scored_arrivals, "actual_headway_minutes")
    return join_null_safe(headways, stop_iqrs, ["stop_id"], "left").fillna(
        0.0, "stop_delay_iqr"
    )


def compute_daily_thresholds(
    scored_arrivals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the delay above which an arrival is anomalous, per stop and date.

    The upper quartile is daily, so a disrupted day is compared with its own baseline. The IQR is
    computed over all dates, because a single day has too few arrivals to estimate it.
    """
    daily_stats = summarise(
        scored_arrivals.filter("stop_id IS NOT NULL"),
        ["stop_id", "service_date"],
        F.count("*").alias("arrivals"),
        p75_delay_minutes=("delay_minutes", 0.75),
    )
    stop_iqrs = compute_stop_quartiles(scored_arrivals).select(
        "stop_id", "stop_delay_iqr"
    )
    return daily_stats.join(stop_iqrs, "stop_id").withColumn(
        "threshold_minutes", outlier_threshold(rules)
    )


def with_thresholds(
    scored_arrivals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``threshold_minutes`` for each arrival's stop and day; null for an unknown stop.

    Only arrivals with a skewed ``stop_id`` need multiple shuffles. The rest share a single one.
    """
    if is_small(scored_arrivals):
        return _with_thresholds_joined(scored_arrivals, rules)
    row_count, is_skewed = count_and_detect_skew(scored_arrivals, "stop_id")
    skewed_stops = (
        find_skewed_groups(scored_arrivals, ["stop_id"]) if is_skewed else None
    )
    by_stop = Colocation(
        "stop_id", estimate_task_count(scored_arrivals.sparkSession, row_count)
    )
    if skewed_stops is None:
        return _with_thresholds_windowed(by_stop.dealt(scored_arrivals), rules)
    unskewed = by_stop.dealt(
        join_null_safe(scored_arrivals, skewed_stops, ["stop_id"], "left_anti")
    )
    skewed = join_null_safe(scored_arrivals, skewed_stops, ["stop_id"], "left_semi")
    return _with_thresholds_windowed(unskewed, rules).unionByName(
        _with_thresholds_joined(skewed, rules)
    )


def _with_thresholds_joined(scored_arrivals: DataFrame, rules: Rules) -> DataFrame:
    """Join :func:`compute_daily_thresholds` as a lookup, so no stop is confined to one task."""
    join_keys = ["stop_id", "service_date"]
    thresholds = compute_daily_thresholds(scored_arrivals, rules).select(
        *join_keys, "threshold_minutes"
    )
    return join_null_safe(scored_arrivals, stage_lookup(thresholds), join_keys, "left")


def _with_thresholds_windowed(scored_arrivals: DataFrame, rules: Rules) -> DataFrame:
    """Add the daily thresholds using windows that share one shuffle. Assumes no skewed stops."""
    stop_window = Window.partitionBy("stop_id")
    day_window = Window.partitionBy("stop_id", "service_date")
    threshold = F.when(F.isnotnull("stop_id"), outlier_threshold(rules))
    return (
        scored_arrivals.withColumn(
            "quartiles", F.percentile("delay_minutes", [0.25, 0.75]).over(stop_window)
        )
        .withColumn("stop_delay_iqr", F.expr("quartiles[1] - quartiles[0]"))
        .withColumn(
            "p75_delay_minutes", F.percentile("delay_minutes", 0.75).over(day_window)
        )
        .select(*scored_arrivals.columns, threshold.alias("threshold_minutes"))
    )


def find_anomalous_delays(
    scored_arrivals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the arrivals whose delay exceeds the outlier threshold for their stop and day."""
    return (
        with_thresholds(scored_arrivals, rules)
        .filter(exceeds_threshold())
        .select(
            "trip_id",
            "route_id",
            "stop_id",
            "stop_sequence",
            "service_date",
            ACTUAL_ARRIVAL_COL,
            "delay_minutes",
            "threshold_minutes",
        )
    )
