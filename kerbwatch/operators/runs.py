"""Stop-by-stop analysis of runs. A run is one trip on one service date."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import timestamp_literal, local_date, minutes_between
from kerbwatch.functions.columns import nulls_last_key
from kerbwatch.functions.numbers import clamp
from kerbwatch.operators.arrivals import (
    ACTUAL_ARRIVAL_COL,
    ARRIVAL_ORDER,
    SCHEDULED_ARRIVAL_COL,
    STOP_SERVICE_KEYS,
    get_first_arrivals_for_pings,
    score_arrivals,
    with_scheduled_time,
)
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.percentiles import summarise
from kerbwatch.scale.scratch import stage, stage_if_large
from kerbwatch.scale.sequences import SequenceFactory, Sequences, in_order

RUN_KEYS = ("trip_id", "route_id", "service_date")
VISIT_KEYS = (*RUN_KEYS, "stop_sequence")

# A run is considered active if it has reached a stop within this interval.
SEEN_WITHIN = timedelta(minutes=10)


def build_run_sequences(
    scored_arrivals: DataFrame, sequence_factory: SequenceFactory = in_order
) -> Sequences:
    """Order each run's visits by stop sequence.

    For duplicate stop sequences, keep the earliest scheduled time, then the smallest stop id.
    """
    flagged_arrivals = scored_arrivals.withColumn("has_no_stop", F.isnull("stop_id"))
    order_cols = ["stop_sequence", SCHEDULED_ARRIVAL_COL, "has_no_stop", "stop_id"]
    return sequence_factory(
        flagged_arrivals, RUN_KEYS, order_cols, copies_matter=False
    ).first_of_each("stop_sequence")


def deduplicate_visits(
    scored_arrivals: DataFrame, sequence_factory: SequenceFactory = in_order
) -> DataFrame:
    """Deduplicate scored arrivals by run and stop sequence."""
    return build_run_sequences(scored_arrivals, sequence_factory).rows.select(
        *scored_arrivals.columns
    )


def build_run_timeline(scored_arrivals: DataFrame) -> DataFrame:
    """Number each run's visits and add the travel time and change in delay since the previous visit."""
    return (
        build_run_sequences(scored_arrivals)
        .previous(
            previous_stop_id="stop_id",
            left_at=ACTUAL_ARRIVAL_COL,
            delay_before="delay_minutes",
        )
        .numbered("stop_order")
        .rows.select(
            *VISIT_KEYS,
            F.col("stop_order").cast("int"),
            "stop_id",
            SCHEDULED_ARRIVAL_COL,
            ACTUAL_ARRIVAL_COL,
            "delay_minutes",
            "previous_stop_id",
            minutes_between("left_at", ACTUAL_ARRIVAL_COL).alias("run_minutes"),
            F.expr("delay_minutes - delay_before AS delay_gain_minutes"),
        )
    )


def compute_hop_times(run_timeline: DataFrame) -> DataFrame:
    """Compute travel time and delay gain percentiles between a route's consecutively observed stops."""
    hops = run_timeline.filter(
        "stop_id != previous_stop_id AND run_minutes > 0"
    ).selectExpr(
        "route_id",
        "previous_stop_id AS from_stop_id",
        "stop_id AS to_stop_id",
        "run_minutes",
        "delay_gain_minutes",
    )
    return summarise(
        stage_if_large(hops),
        ["route_id", "from_stop_id", "to_stop_id"],
        F.count("*").alias("hops"),
        median_run_minutes=("run_minutes", 0.5),
        p90_run_minutes=("run_minutes", 0.9),
        median_delay_gain_minutes=("delay_gain_minutes", 0.5),
    )


def detect_bunching(
    scored_arrivals: DataFrame, max_headway: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find arrivals at most ``max_headway`` behind another trip on the same route at the same stop."""
    stop_visits = stage_if_large(
        deduplicate_visits(scored_arrivals).filter(
            "stop_id IS NOT NULL AND route_id != ''"
        )
    )
    return (
        in_order(stop_visits, STOP_SERVICE_KEYS, ARRIVAL_ORDER)
        .previous(
            leader_trip_id="trip_id",
            leader_actual=ACTUAL_ARRIVAL_COL,
            leader_scheduled=SCHEDULED_ARRIVAL_COL,
        )
        .rows.filter("leader_trip_id != trip_id")
        .filter(F.col(ACTUAL_ARRIVAL_COL) <= F.col("leader_actual") + max_headway)
        .select(
            *STOP_SERVICE_KEYS,
            "trip_id",
            "stop_sequence",
            "leader_trip_id",
            ACTUAL_ARRIVAL_COL,
            minutes_between("leader_actual", ACTUAL_ARRIVAL_COL).alias(
                "headway_minutes"
            ),
            minutes_between("leader_scheduled", SCHEDULED_ARRIVAL_COL).alias(
                "scheduled_gap_minutes"
            ),
        )
    )


def get_planned_visits(
    run_stop_times: DataFrame, *passthrough_cols: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one visit per run and stop sequence, given runs joined to ``stop_times``.

    Drop rows with unparseable times and resolve duplicates as in :func:`build_run_sequences`.
    """
    earliest_stop_time = F.min(
        F.struct(SCHEDULED_ARRIVAL_COL, *nulls_last_key("stop_id"), *passthrough_cols)
    )
    return (
        with_scheduled_time(run_stop_times, "service_date", rules)
        .filter(F.isnotnull(SCHEDULED_ARRIVAL_COL))
        .groupBy(*VISIT_KEYS)
        .agg(earliest_stop_time.alias("call"))
        .select(
            *VISIT_KEYS,
            *(
                f"call.{name}"
                for name in ("stop_id", SCHEDULED_ARRIVAL_COL, *passthrough_cols)
            ),
        )
    )


def _stop_sequence_bucket(sequence_col: str) -> Column:
    """Bucket stop sequences so that the range join compares each gap only with nearby stop times.

    Buckets widen as the sequence number grows, which limits how many a very large gap can cover.
    """
    return F.floor(F.signum(sequence_col) * F.sqrt(F.abs(F.col(sequence_col) / 16)))


def interpolate_skipped(
    scored_arrivals: DataFrame, stop_times: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Linearly interpolate the delay, by scheduled time, at stops passed between two fetches."""
    visit = F.expr(
        f"struct(stop_sequence, {SCHEDULED_ARRIVAL_COL} AS due, delay_minutes AS delay)"
    )
    gap_buckets = F.sequence(
        _stop_sequence_bucket("before.stop_sequence"),
        _stop_sequence_bucket("after.stop_sequence"),
    )
    gap_stop_times = (
        build_run_sequences(scored_arrivals)
        .with_column("after", visit)
        .previous(before="after")
        .rows.filter("after.stop_sequence > before.stop_sequence + 1L")
        .select(*RUN_KEYS, "before", "after", F.explode(gap_buckets).alias("section"))
        .join(
            stop_times.withColumn("section", _stop_sequence_bucket("stop_sequence")),
            ["trip_id", "section"],
        )
        .filter(
            "stop_sequence > before.stop_sequence AND stop_sequence < after.stop_sequence"
        )
    )
    skipped_visits = get_planned_visits(gap_stop_times, "before", "after", rules=rules)
    gap_minutes = minutes_between("before.due", "after.due")
    elapsed_minutes = clamp(
        minutes_between("before.due", SCHEDULED_ARRIVAL_COL), 0.0, gap_minutes
    )
    fraction = F.when(gap_minutes > 0, elapsed_minutes / gap_minutes).otherwise(0.0)
    estimated_delay = F.col("before.delay") + fraction * F.expr(
        "after.delay - before.delay"
    )
    return skipped_visits.select(
        *VISIT_KEYS,
        "stop_id",
        SCHEDULED_ARRIVAL_COL,
        estimated_delay.alias("estimated_delay_minutes"),
    )


def estimate_live_arrivals(
    tracked_pings: DataFrame,
    stop_times: DataFrame,
    as_of: datetime | None,
    rules: Rules = DEFAULT_RULES,
    lookback: timedelta = SEEN_WITHIN,
) -> DataFrame:
    """Estimate arrival times by propagating each active run's current delay to its remaining stops."""
    cutoff = timestamp_literal(as_of) - lookback
    first_arrivals = get_first_arrivals_for_pings(
        tracked_pings.filter(F.col("ping_timestamp") >= cutoff), tracked_pings, rules
    )
    recent_arrivals = score_arrivals(
        first_arrivals.filter(F.col(ACTUAL_ARRIVAL_COL) >= cutoff), stop_times, rules
    )
    # If a visit has duplicate stop times, the greatest delay selects the earliest scheduled one.
    latest_arrival = F.max(
        F.struct(
            ACTUAL_ARRIVAL_COL, "stop_sequence", "delay_minutes", SCHEDULED_ARRIVAL_COL
        )
    )
    active_runs = stage(
        recent_arrivals.groupBy(*RUN_KEYS).agg(latest_arrival.alias("latest"))
    )
    remaining_stop_times = active_runs.join(stop_times, "trip_id").filter(
        "stop_sequence > latest.stop_sequence"
    )
    return get_planned_visits(remaining_stop_times, "latest", rules=rules).selectExpr(
        *VISIT_KEYS,
        "stop_id",
        SCHEDULED_ARRIVAL_COL,
        "latest.delay_minutes AS current_delay_minutes",
        f"{SCHEDULED_ARRIVAL_COL} + (latest.{ACTUAL_ARRIVAL_COL} - latest.{SCHEDULED_ARRIVAL_COL}) AS estimated_arrival_timestamp",
    )


def assign_run_vehicles(
    tracked_pings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each run the vehicle with the most pings, breaking ties by the smallest id."""
    return (
        tracked_pings.filter("vehicle_id != ''")
        .withColumn("service_date", local_date("ping_timestamp", rules.zone))
        .groupBy(*RUN_KEYS, "vehicle_id")
        .count()
        .groupBy(*RUN_KEYS)
        .agg(F.expr("min_by(vehicle_id, struct(-count, vehicle_id)) AS vehicle_id"))
    )


def compute_delay_carryover(
    scored_arrivals: DataFrame,
    run_vehicles: DataFrame,
    max_layover_minutes: float = 60.0,
) -> DataFrame:
    """Return each run's start and end delay with the end delay of its vehicle's previous run."""
    visit = F.expr(
        f"struct(stop_sequence, {ACTUAL_ARRIVAL_COL} AS time, delay_minutes AS delay)"
    )
    runs = (
        deduplicate_visits(scored_arrivals)
        .groupBy(*RUN_KEYS)
        .agg(F.min(visit).alias("first"), F.max(visit).alias("last"))
        .withColumn("started_at", F.col("first.time"))
    )
    assigned_runs = stage_if_large(runs.join(run_vehicles, list(RUN_KEYS)))
    return (
        in_order(assigned_runs, ["vehicle_id"], ["started_at", *RUN_KEYS])
        .previous(previous_trip_id="trip_id", previous_end="last")
        .rows.withColumn(
            "layover_minutes", minutes_between("previous_end.time", "started_at")
        )
        .filter(F.col("layover_minutes").between(0.0, max_layover_minutes))
        .selectExpr(
            "vehicle_id",
            *RUN_KEYS,
            "previous_trip_id",
            "layover_minutes",
            "previous_end.delay AS previous_end_delay_minutes",
            "first.delay AS start_delay_minutes",
            "last.delay AS end_delay_minutes",
        )
    )
