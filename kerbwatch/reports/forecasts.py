"""Reports from ML models. Those that include actual outcomes hold out the log's last day."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.functions.clock import timestamp_literal, truncate_utc
from kerbwatch.models.bottleneck_risk import predict_risk, aggregate_segment_hours
from kerbwatch.models.delay_forecast import predict_delays
from kerbwatch.models.speed_profiles import cluster_profiles, build_route_profiles
from kerbwatch.operators.runs import VISIT_KEYS
from kerbwatch.plans import forecasting
from kerbwatch.plans.views import Views, WholeLogViews
from kerbwatch.scale.concurrent import run_concurrently
from kerbwatch.sources.warehouse import Warehouse

_HOLDOUT_PERIOD = timedelta(hours=24)


def arrival_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's predicted and actual delay five observed stops ahead.

    The model is trained on all data before the log's last day, saved, and evaluated on that day.
    """
    views = WholeLogViews.of_folder(spark, data_dir)
    split_time = timestamp_literal(views.as_of) - _HOLDOUT_PERIOD
    examples_df = forecasting.build_delay_examples(views)
    train_df = examples_df.filter(F.col("settled_at") < split_time)
    model = forecasting.train_delay_forecast(Warehouse.fresh(spark), train_df)
    return predict_delays(
        model, examples_df.filter(F.col("asked_at") >= split_time)
    ).select(
        *VISIT_KEYS,
        "target_stop_sequence",
        "current_delay_minutes",
        "actual_delay_minutes",
        "predicted_delay_minutes",
    )


def live_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active run's arrival five stops ahead, or at its last stop if fewer remain."""
    views = WholeLogViews.of_folder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    forecasting.train_live_delay_forecast(warehouse, views)
    return forecasting.live_delay_forecast(warehouse, views)


def bottleneck_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted bottleneck probability and actual outcome per segment and hour.

    The model is trained on the window's first day, saved, and evaluated on the second.
    """
    views = Views.of_folder(spark, data_dir)
    split_time = truncate_utc("hour", timestamp_literal(views.as_of) - _HOLDOUT_PERIOD)
    # Compute separate baselines for the training labels to avoid leakage from holdout speeds.
    model, flagged_df = run_concurrently(
        spark,
        lambda: forecasting.train_bottleneck_risk(
            Warehouse.fresh(spark), views.before(split_time)
        ),
        lambda: views.flagged_pings,
    )
    holdout_df = aggregate_segment_hours(
        flagged_df.filter(F.col("ping_timestamp") >= split_time)
    )
    return predict_risk(model, holdout_df.drop("pings"))


def bottleneck_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly bottleneck probability per segment for the next 24 hours, assuming service."""
    views = Views.of_folder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    forecasting.train_bottleneck_risk(warehouse, views)
    return forecasting.bottleneck_outlook(warehouse, views)


def route_speed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's median speed in four periods of the day and cluster similar routes.

    This lets a town-centre route be compared with similar routes instead of express services.
    """
    return cluster_profiles(
        build_route_profiles(Views.of_folder(spark, data_dir).tracked)
    )
