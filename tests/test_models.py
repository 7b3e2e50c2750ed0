"""Tests for the ML models: holdout accuracy, data leakage and sparse input."""

from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbwatch.models import speed_profiles
from kerbwatch.reports import forecasts
from kerbwatch.sources.schemas import INPUT_SCHEMAS
from tests.support.compare import assert_same_rows, collect_by_key, values
from tests.support.rows import (
    after,
    make_stop_time,
    format_gtfs_time,
    make_ping,
    write_tables,
)


def copy_with_modified_pings(
    source_dir: str, target_dir: Path, get_overrides: Callable[[dict, datetime], dict]
) -> str:
    """Copy a data directory, updating each ping with ``get_overrides(ping, max_fetch_time)``."""
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }
    max_fetch_time = max(row["fetch_time"] for row in tables["pings"])
    tables["pings"] = [
        row | get_overrides(row, max_fetch_time) for row in tables["pings"]
    ]
    return write_tables(target_dir, **tables)


def test_delay_forecast_outperforms_current_delay_baseline(spark, medium_sample):
    holdout_pdf = forecasts.arrival_delay_forecast(spark, medium_sample).toPandas()
    model_error = (
        holdout_pdf.predicted_delay_minutes - holdout_pdf.actual_delay_minutes
    ).abs()
    baseline_error = (
        holdout_pdf.current_delay_minutes - holdout_pdf.actual_delay_minutes
    ).abs()
    assert np.isfinite(model_error).all()
    assert model_error.mean() < 0.9 * baseline_error.mean()


def test_delay_forecast_does_not_depend_on_future_pings(spark, small_sample, tmp_path):
    def delay_later_stops(row: dict, max_fetch_time: datetime) -> dict:
        in_window = (
            timedelta(hours=1)
            < max_fetch_time - row["fetch_time"]
            < timedelta(hours=23)
        )
        delay = timedelta(
            minutes=3 * (in_window and (row["current_stop_sequence"] or 0) > 4)
        )
        return {"fetch_time": row["fetch_time"] + delay}

    baseline, delayed = (
        forecasts.arrival_delay_forecast(spark, data_dir)
        .where("stop_sequence <= 4")
        .toArrow()
        for data_dir in (
            small_sample,
            copy_with_modified_pings(small_sample, tmp_path, delay_later_stops),
        )
    )
    label_col = "actual_delay_minutes"
    assert np.mean(delayed[label_col]) > np.mean(baseline[label_col]) + 1
    assert_same_rows(delayed.drop_columns(label_col), baseline.drop_columns(label_col))


def test_out_of_sequence_ping_does_not_change_earlier_forecasts(spark, data):
    schedule = [
        (f"T{run}", seq, 10 * run + seq) for run in range(30) for seq in range(8)
    ]
    stop_times = [
        make_stop_time(format_gtfs_time(minute), trip_id=trip_id, stop_sequence=seq)
        for trip_id, seq, minute in schedule
    ]
    pings = [
        make_ping(
            after(minute + (seq > 0), days=day),
            trip_id=trip_id,
            current_stop_sequence=seq,
        )
        for day, visited_stops in ((-2, schedule), (0, schedule[1:8]))
        for trip_id, seq, minute in visited_stops
    ]
    late_ping = make_ping(after(6), trip_id="T0", current_stop_sequence=0)
    baseline, with_late_ping = (
        forecasts.arrival_delay_forecast(
            spark, data(pings=ping_log, stop_times=stop_times)
        )
        .where("stop_sequence > 0")
        .toArrow()
        for ping_log in (pings, [*pings, late_ping])
    )
    assert baseline.num_rows == 2
    assert_same_rows(with_late_ping, baseline)


def test_forecast_falls_back_to_current_delay_without_history(spark, data):
    data_dir = data(
        pings=[
            make_ping(after(2 * seq + 1), current_stop_sequence=seq)
            for seq in (0, 1, 2, 4, 5, 6, 7)
        ],
        stop_times=[
            make_stop_time(format_gtfs_time(seq), stop_sequence=seq, stop_id=None)
            for seq in range(8)
        ],
    )
    predictions = sorted(
        row[3:] for row in forecasts.arrival_delay_forecast(spark, data_dir).collect()
    )
    assert predictions == [(0, 6, 1, 7, 1), (1, 7, 2, 8, 2)]


def test_bottleneck_risk_exceeds_minimum_holdout_auc(spark, medium_sample):
    holdout_pdf = forecasts.bottleneck_risk(spark, medium_sample).toPandas()
    positives = holdout_pdf.had_bottleneck.sum()
    negatives = (~holdout_pdf.had_bottleneck).sum()
    positive_rank_sum = holdout_pdf.risk.rank()[holdout_pdf.had_bottleneck].sum()
    roc_auc = (positive_rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert holdout_pdf.risk.between(0, 1).all()
    assert roc_auc > 0.66


def test_bottleneck_risk_does_not_depend_on_future_speeds(
    spark, small_sample, tmp_path
):
    def override_recent_speed(row: dict, max_fetch_time: datetime) -> dict:
        return (
            {"speed": 30.0}
            if max_fetch_time - row["fetch_time"] < timedelta(hours=24)
            else {}
        )

    baseline, modified = (
        forecasts.bottleneck_risk(spark, data_dir).drop("had_bottleneck").toArrow()
        for data_dir in (
            small_sample,
            copy_with_modified_pings(small_sample, tmp_path, override_recent_speed),
        )
    )
    assert_same_rows(modified, baseline)


@pytest.mark.parametrize(
    "history", [[], [10.0], [0.0, 10.0, 10.0, 10.0, 10.0]], ids=len
)
def test_risk_is_valid_probability_with_empty_or_single_class_history(
    spark, data, history
):
    pings = [make_ping(after(hours=-30), speed=speed) for speed in history]
    data_dir = data(pings=[*pings, make_ping(), make_ping(route_id="unseen")])
    risks = values(forecasts.bottleneck_risk(spark, data_dir), "risk")
    assert len(risks) == 2 and all(0 <= risk <= 1 for risk in risks)


def test_live_forecast_learns_delay_increase_from_earlier_runs(spark, data):
    # Every run accumulates 20 seconds of delay per stop. The last has only reached its second stop.
    schedule = [
        (f"T{run}", seq, 10 * run + seq) for run in range(30) for seq in range(8)
    ]
    visited_stops = schedule[:-6]
    data_dir = data(
        stop_times=[
            make_stop_time(format_gtfs_time(minute), trip_id=trip_id, stop_sequence=seq)
            for trip_id, seq, minute in schedule
        ],
        pings=[
            make_ping(
                after(minute + seq / 3), trip_id=trip_id, current_stop_sequence=seq
            )
            for trip_id, seq, minute in visited_stops
        ],
    )
    (forecast,) = forecasts.live_delay_forecast(spark, data_dir).collect()
    assert (
        forecast.trip_id,
        forecast.stop_sequence,
        forecast.target_stop_sequence,
    ) == ("T29", 1, 6)
    assert forecast.predicted_arrival_timestamp == after(296 + 2)


def test_live_forecast_covers_all_runs_with_remaining_stops(spark, data):
    sequence_by_trip = {"starting": 0, "ending": 60, "finished": 70}
    data_dir = data(
        stop_times=[
            make_stop_time(trip_id=trip_id, stop_sequence=10 * n)
            for trip_id in sequence_by_trip
            for n in range(8)
        ],
        pings=[
            make_ping(trip_id=trip_id, current_stop_sequence=seq)
            for trip_id, seq in sequence_by_trip.items()
        ],
    )
    forecast_df = forecasts.live_delay_forecast(spark, data_dir)
    assert collect_by_key(forecast_df, "trip_id", "target_stop_sequence") == {
        "starting": 50,
        "ending": 70,
    }


def test_outlook_scores_congested_segment_above_free_flowing_segment(spark, data):
    pings = [
        make_ping(after(hours=-hour), current_stop_sequence=seq, speed=speed)
        for hour in range(24)
        for seq, speed in [
            (1, 9.0),
            *[(2, 9.0), (3, 9.0)] * 4,
            (3, hour % 2 * 9.0),
            (2, 8.0),
        ]
    ]
    outlook_pdf = forecasts.bottleneck_outlook(spark, data(pings=pings)).toPandas()
    risks = outlook_pdf.pivot(
        index="risk_hour", columns="current_stop_sequence", values="risk"
    )
    assert list(risks.index) == [after(hours=hour) for hour in range(1, 25)]
    assert list(risks.columns) == [2, 3]
    assert (risks[2] < 0.1).all() and risks[3].between(0.2, 0.8).all()


def test_period_without_pings_is_imputed_with_all_day_median(spark, data):
    speeds_by_hours_after_eight = [
        (0, 2.0),
        (1.99, 4.0),
        (2, 9.0),
        (11, 20.0),
        (11, None),
    ]
    pings = [
        make_ping(after(hours=h), speed=speed)
        for h, speed in speeds_by_hours_after_eight
    ]
    data_dir = data(
        pings=[*pings, make_ping(route_id=""), make_ping(current_stop_sequence=1)]
    )
    assert forecasts.route_speed_profiles(spark, data_dir).collect() == [
        ("R", 3, 9, 6.5, 20, 0)
    ]


def test_routes_are_assigned_to_nearest_centroid(spark, medium_sample):
    routes_pdf = forecasts.route_speed_profiles(spark, medium_sample).toPandas()
    profiles = routes_pdf[list(speed_profiles.PERIODS)]
    centroids = profiles.groupby(routes_pdf.cluster_id).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == routes_pdf.cluster_id).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "speeds", [[5, 5, 9], [1] * 200 + [2, 3, 4], [0, 1e-3, 1, 1e3, 1e6]]
)
def test_clusters_are_non_empty_and_identical_profiles_share_a_cluster(spark, speeds):
    columns = dict.fromkeys(speed_profiles.PERIODS, pa.array(speeds, pa.float64()))
    clustered_df = speed_profiles.cluster_profiles(
        spark.createDataFrame(pa.table(columns))
    )
    cluster_by_speed = collect_by_key(
        clustered_df.distinct(), "night_mps", "cluster_id"
    )
    assert set(cluster_by_speed.values()) == set(range(min(4, len(cluster_by_speed))))
