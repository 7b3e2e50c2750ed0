"""Predict a run's delay a few stops ahead as its current delay plus the expected change (gain)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import (
    parse_clock_seconds,
    timestamp_literal,
    local_hour,
    minutes_between,
)
from kerbwatch.functions.numbers import clamp
from kerbwatch.models.regression import FittedModel, FeatureGroup, RegressionSpec
from kerbwatch.operators.arrivals import ACTUAL_ARRIVAL_COL, SCHEDULED_ARRIVAL_COL
from kerbwatch.operators.runs import (
    RUN_KEYS,
    SEEN_WITHIN,
    VISIT_KEYS,
    get_planned_visits,
    deduplicate_visits,
)
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.colocation import Colocation, colocate
from kerbwatch.scale.joins import stage_lookup, join_null_safe
from kerbwatch.scale.scratch import stage, stage_if_large

STOPS_AHEAD = 5

# Breakdowns are unpredictable. Clip gains to this limit so that outliers do not distort the fit.
_MAX_GAIN_MINUTES = 2.0
_MAX_RIDE_MINUTES = 30.0

DESIGN = RegressionSpec(
    label="gain",
    averaged=("gain",),
    groupings=(
        FeatureGroup("stretch", ("stop_id", "target_stop_id"), prior_rows=3),
        FeatureGroup("hourly", ("local_hour",), prior_rows=20),
    ),
    features={
        "usual_gain_on_stretch": "stretch_gain",
        "usual_gain_at_hour": "hourly_gain",
        "scheduled_minutes": "scheduled_minutes",
        # Polling lag at one stop looks like added delay, which reverses at the next stop.
        "last_gain": "last_gain",
        "is_first_stop": "int(is_first_stop)",
    },
)
TRAINING_COLUMNS = (
    "stop_id",
    "target_stop_id",
    "local_hour",
    "scheduled_minutes",
    "last_gain",
    "is_first_stop",
    "gain",
)


def build_forecast_examples(
    scored_arrivals: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by_trip: Colocation | None = None,
) -> DataFrame:
    """Pair each visit's point-in-time features with the delay ``STOPS_AHEAD`` visits later."""
    by_trip = by_trip or colocate(scored_arrivals, "trip_id")
    ordered = by_trip.in_order(
        _with_point_in_time_state(scored_arrivals, by_trip), RUN_KEYS, ["stop_sequence"]
    )
    visit_pairs = ordered.previous(STOPS_AHEAD, asked="known").rows.filter(
        "asked IS NOT NULL"
    )
    return _build_examples(visit_pairs, rules)


def build_served_examples(
    scored_arrivals: DataFrame, stop_times: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild and label past :func:`build_prediction_inputs` rows whose target was observed."""
    by_trip = colocate(scored_arrivals, "trip_id", stop_times)
    visits = _with_point_in_time_state(scored_arrivals, by_trip)
    targets = _target_stop_sequences(stop_times, by_trip)
    # Emit each visit twice: as an outcome at its own stop and as a prediction input at its target.
    stacked = by_trip.join(
        visits, targets, ["trip_id", "stop_sequence"], "left"
    ).selectExpr(
        *RUN_KEYS,
        "known",
        "stack(2, stop_sequence, false, target, true) AS (stop_sequence, asks)",
    )
    labelled = (
        by_trip.in_order(
            stacked.filter("stop_sequence IS NOT NULL"), VISIT_KEYS, ["asks"]
        )
        .running_max("outcome", F.expr("IF(asks, NULL, known.now)"))
        .rows.filter("asks AND outcome IS NOT NULL")
        .selectExpr(
            *VISIT_KEYS,
            "known AS asked",
            "outcome.stop_id",
            f"outcome.time AS {ACTUAL_ARRIVAL_COL}",
            f"outcome.due AS {SCHEDULED_ARRIVAL_COL}",
            "outcome.delay AS delay_minutes",
        )
    )
    return _build_examples(labelled, rules)


def build_prediction_inputs(
    scored_arrivals: DataFrame,
    stop_times: DataFrame,
    as_of: datetime | None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build an unlabelled example from the latest visit of each active run.

    The target is ``STOPS_AHEAD`` timed stops ahead in the timetable, capped at the last one.
    """
    is_recent = F.col(ACTUAL_ARRIVAL_COL) >= timestamp_literal(as_of) - SEEN_WITHIN
    active_trips = stage_lookup(
        scored_arrivals.filter(is_recent).select("trip_id").distinct()
    )
    scored_arrivals, stop_times = (
        stage_if_large(df.join(active_trips, "trip_id", "left_semi"))
        for df in (scored_arrivals, stop_times)
    )
    by_trip = colocate(scored_arrivals, "trip_id", stop_times)
    active_runs = (
        _with_point_in_time_state(scored_arrivals, by_trip)
        .filter(is_recent)
        .groupBy(*RUN_KEYS)
        .agg(F.max("known").alias("asked"))
        .withColumn("stop_sequence", F.col("asked.now.stop_sequence"))
    )
    join_keys = ["trip_id", "stop_sequence"]
    run_targets = join_null_safe(
        stage(active_runs), _target_stop_sequences(stop_times, by_trip), join_keys
    )
    target_stops = run_targets.withColumn("stop_sequence", F.col("target")).join(
        stop_times, join_keys
    )
    target_visits = get_planned_visits(target_stops, "asked", rules=rules)
    return target_visits.select("*", "asked.*").select(
        *_key_and_feature_columns(rules), SCHEDULED_ARRIVAL_COL
    )


def predict_delays(model: FittedModel, inputs: DataFrame) -> DataFrame:
    """Add ``predicted_delay_minutes`` at the target stop of each example or prediction input."""
    prediction = F.expr(
        "current_delay_minutes + expected_gain AS predicted_delay_minutes"
    )
    return DESIGN.predict(model, inputs, "expected_gain").select(
        *inputs.columns, prediction
    )


def predict_arrivals(model: FittedModel, inputs: DataFrame) -> DataFrame:
    """Predict the target stop arrival time for each row of :func:`build_prediction_inputs`."""
    delay = (
        F.round(F.col("predicted_delay_minutes") * 60)
        .cast("long")
        .cast("interval second")
    )
    return predict_delays(model, inputs).select(
        *VISIT_KEYS,
        "current_delay_minutes",
        "target_stop_sequence",
        "target_stop_id",
        SCHEDULED_ARRIVAL_COL,
        "predicted_delay_minutes",
        (F.col(SCHEDULED_ARRIVAL_COL) + delay).alias("predicted_arrival_timestamp"),
    )


def _with_point_in_time_state(
    scored_arrivals: DataFrame, by_trip: Colocation
) -> DataFrame:
    """Add a ``known`` struct with the current visit (``now``) and the previous one (``before``).

    Visits are ordered by time to avoid leakage: an earlier stop reported later was not yet known.
    """
    fields = f"{ACTUAL_ARRIVAL_COL} AS time, stop_sequence, stop_id, {SCHEDULED_ARRIVAL_COL} AS due, delay_minutes AS delay"
    visits = deduplicate_visits(scored_arrivals, by_trip.dealt_in_order)
    return (
        by_trip.in_order(visits, RUN_KEYS, [ACTUAL_ARRIVAL_COL, "stop_sequence"])
        .with_column("now", F.expr(f"struct({fields})"))
        .previous(before="now")
        .rows.select(*scored_arrivals.columns, F.struct("now", "before").alias("known"))
    )


def _target_stop_sequences(stop_times: DataFrame, by_trip: Colocation) -> DataFrame:
    """Return the ``target`` stop sequence for each timed stop of a trip except the last."""
    timed_stops = stop_times.filter(parse_clock_seconds("arrival_time").isNotNull())
    trip_stops = timed_stops.selectExpr(
        "trip_id", "stop_sequence", "-bigint(stop_sequence) AS backwards"
    )
    return (
        by_trip.in_order(
            by_trip.dealt(trip_stops).distinct(), ["trip_id"], ["backwards"]
        )
        .previous(STOPS_AHEAD, ahead="stop_sequence")
        .running_max("last", F.col("stop_sequence"))
        .rows.filter("stop_sequence < last")
        .selectExpr("trip_id", "stop_sequence", "coalesce(ahead, last) AS target")
    )


def _build_examples(target_visits: DataFrame, rules: Rules) -> DataFrame:
    """Build labelled examples from target visits with the prediction-time state in ``asked``."""
    return target_visits.select("*", "asked.*").select(
        *_key_and_feature_columns(rules),
        F.col("delay_minutes").alias("actual_delay_minutes"),
        F.greatest("now.time", ACTUAL_ARRIVAL_COL).alias("settled_at"),
        _clamp_gain(F.expr("delay_minutes - now.delay")).alias("gain"),
    )


def _key_and_feature_columns(rules: Rules) -> list[Column | str]:
    """Return key and feature columns for a target row with ``now`` and ``before`` visit structs."""
    last_gain = F.expr("now.delay - before.delay")
    ride_minutes = minutes_between("now.due", SCHEDULED_ARRIVAL_COL)
    return [
        *RUN_KEYS,
        "now.stop_sequence",
        "now.stop_id",
        F.col("now.time").alias("asked_at"),
        F.col("now.delay").alias("current_delay_minutes"),
        F.col("stop_sequence").alias("target_stop_sequence"),
        F.col("stop_id").alias("target_stop_id"),
        local_hour("now.time", rules.zone).alias("local_hour"),
        clamp(ride_minutes, 0.0, _MAX_RIDE_MINUTES).alias("scheduled_minutes"),
        _clamp_gain(F.zeroifnull(last_gain)).alias("last_gain"),
        last_gain.isNull().alias("is_first_stop"),
    ]


def _clamp_gain(gain: Column) -> Column:
    return clamp(gain, -_MAX_GAIN_MINUTES, _MAX_GAIN_MINUTES)
