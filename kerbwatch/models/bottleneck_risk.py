"""Estimate the probability of a bottleneck on a road segment in a given hour."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import timestamp_literal, local_hour, truncate_utc
from kerbwatch.models.regression import FittedModel, FeatureGroup, RegressionSpec
from kerbwatch.operators.congestion import SEGMENT_KEYS, PAST_FIRST_STOP_FILTER
from kerbwatch.rules import DEFAULT_RULES, Rules

DESIGN = RegressionSpec(
    label="hit",
    averaged=("hit", "pings"),
    groupings=(
        FeatureGroup("route", ("route_id",), prior_rows=20),
        FeatureGroup("segment", SEGMENT_KEYS, prior_rows=5, within="route"),
        FeatureGroup(
            "route_hour", ("route_id", "local_hour"), prior_rows=2, within="route"
        ),
    ),
    features={
        "route_record": "ln(route_hit + 1e-3)",
        "segment_record": "ln(segment_hit + 1e-3)",
        # Slow traffic produces more pings per segment, raising the chance that one is flagged.
        "segment_load": "log1p(segment_pings)",
        "route_load_at_hour": "log1p(route_hour_pings) - log1p(route_pings)",
        # Fourier terms with 24-hour and 12-hour periods, to capture the rush hours.
        "daily_cosine": "cos(local_hour * pi() / 12)",
        "daily_sine": "sin(local_hour * pi() / 12)",
        "twice_daily_cosine": "cos(local_hour * pi() / 6)",
        "twice_daily_sine": "sin(local_hour * pi() / 6)",
    },
    is_logistic=True,
)


def aggregate_segment_hours(scored_pings: DataFrame) -> DataFrame:
    """Compute ``pings`` and ``had_bottleneck`` per segment and UTC ``risk_hour`` with traffic."""
    return (
        scored_pings.filter(PAST_FIRST_STOP_FILTER)
        .groupBy(
            *SEGMENT_KEYS, truncate_utc("hour", "ping_timestamp").alias("risk_hour")
        )
        .agg(
            F.count("*").alias("pings"),
            F.bool_or("is_congestion_bottleneck").alias("had_bottleneck"),
        )
    )


def build_risk_examples(
    scored_pings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build training examples for ``DESIGN`` from :func:`aggregate_segment_hours`."""
    segment_hours = _with_local_hour(aggregate_segment_hours(scored_pings), rules)
    return segment_hours.selectExpr(
        *SEGMENT_KEYS, "local_hour", "pings", "int(had_bottleneck) AS hit"
    )


def build_forecast_hours(
    baselines: DataFrame, as_of: datetime | None, horizon_hours: int = 24
) -> DataFrame:
    """Return a row per baseline segment and forecast ``risk_hour`` after the hour of ``as_of``."""
    current_hour = truncate_utc("hour", timestamp_literal(as_of))
    next_hours = F.array(
        *(current_hour + timedelta(hours=n + 1) for n in range(horizon_hours))
    )
    return baselines.filter(PAST_FIRST_STOP_FILTER).select(
        *SEGMENT_KEYS, F.explode(next_hours).alias("risk_hour")
    )


def predict_risk(
    model: FittedModel, segment_hours: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``risk``, a probability that depends only on the row's segment and ``risk_hour``."""
    return DESIGN.predict(model, _with_local_hour(segment_hours, rules), "risk").drop(
        "local_hour"
    )


def _with_local_hour(segment_hours: DataFrame, rules: Rules) -> DataFrame:
    return segment_hours.withColumn("local_hour", local_hour("risk_hour", rules.zone))
