"""Train the models, persist them in a warehouse, and generate forecasts from the stored models."""

from pyspark.sql import DataFrame

from kerbwatch.models import bottleneck_risk, delay_forecast
from kerbwatch.models.regression import FittedModel
from kerbwatch.operators.arrivals import score_first_arrivals
from kerbwatch.plans.views import Views
from kerbwatch.scale.colocation import colocate
from kerbwatch.scale.scratch import COMPACT_WRITE_OPTIONS, scratch_scope, stage
from kerbwatch.sources.warehouse import Warehouse


def build_delay_examples(views: Views) -> DataFrame:
    """Build and stage the training examples for the delay forecast.

    When pings are partitioned by trip, the same task scores a trip's arrivals and builds its
    examples, so the arrivals are neither materialized nor shuffled.
    """
    stop_times = views.network("stop_times")
    rules = views.rules
    trip_colocation = colocate(views.tracked, "trip_id", stop_times)
    if not trip_colocation.tasks:
        return stage(
            delay_forecast.build_forecast_examples(views.scored_arrivals, rules),
            COMPACT_WRITE_OPTIONS,
        )
    scored_arrivals = score_first_arrivals(
        views.tracked, stop_times, rules, trip_colocation
    )
    return stage(
        delay_forecast.build_forecast_examples(
            scored_arrivals, rules, trip_colocation.continued()
        ),
        COMPACT_WRITE_OPTIONS,
    )


def train_delay_forecast(warehouse: Warehouse, examples: DataFrame) -> FittedModel:
    """Replace the stored delay model with one fitted on staged ``examples``."""
    model_store = warehouse.model("delay_forecast")
    with scratch_scope(warehouse.spark):
        model_store.publish(**delay_forecast.DESIGN.fit(examples))
    return model_store.read


def train_live_delay_forecast(warehouse: Warehouse, views: Views) -> None:
    """Fit the stored delay model on the same horizon that :func:`live_delay_forecast` serves."""
    # Build the arrivals outside the scratch scope so a forecast from the same views can reuse them.
    scored_arrivals = views.scored_arrivals
    stop_times = views.network("stop_times")
    with scratch_scope(warehouse.spark):
        examples = delay_forecast.build_served_examples(
            scored_arrivals, stop_times, views.rules
        )
        training_data = examples.select(*delay_forecast.TRAINING_COLUMNS)
        train_delay_forecast(warehouse, stage(training_data, COMPACT_WRITE_OPTIONS))


def train_bottleneck_risk(warehouse: Warehouse, views: Views) -> FittedModel:
    """Replace the stored risk model with one fitted on the pings in ``views``."""
    model_store = warehouse.model("bottleneck_risk")
    with scratch_scope(warehouse.spark):
        examples = bottleneck_risk.build_risk_examples(
            views.copy().flagged_pings, views.rules
        )
        model_store.publish(**bottleneck_risk.DESIGN.fit(stage(examples)))
    return model_store.read


def train_models(warehouse: Warehouse, views: Views) -> None:
    """Fit and store both models using all the data in ``views``."""
    with scratch_scope(warehouse.spark):
        train_live_delay_forecast(warehouse, views.copy())
    train_bottleneck_risk(warehouse, views)


def live_delay_forecast(warehouse: Warehouse, views: Views) -> DataFrame:
    """Predict each live run's arrival five stops ahead, or at its last stop if fewer remain."""
    prediction_inputs = delay_forecast.build_prediction_inputs(
        views.scored_arrivals, views.network("stop_times"), views.as_of, views.rules
    )
    return delay_forecast.predict_arrivals(
        warehouse.model("delay_forecast").read, prediction_inputs
    )


def bottleneck_outlook(warehouse: Warehouse, views: Views) -> DataFrame:
    """Predict each segment's hourly bottleneck risk for the next 24 hours with the stored model."""
    forecast_hours = bottleneck_risk.build_forecast_hours(views.baselines, views.as_of)
    return bottleneck_risk.predict_risk(
        warehouse.model("bottleneck_risk").read, forecast_hours, views.rules
    )
