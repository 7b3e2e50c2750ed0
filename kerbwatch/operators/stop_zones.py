"""Spatially join positions to nearby stops, regardless of route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.geo import (
    to_ecef_m,
    great_circle_m,
    has_position,
    is_valid_coordinate,
)
from kerbwatch.operators.congestion import is_low_speed
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.percentiles import summarise
from kerbwatch.scale.scratch import stage_if_large

_GRID_CELL_KEYS = ["cube_x", "cube_y", "cube_z"]


def join_nearby_stops(
    positions: DataFrame, stops: DataFrame, radius_m: float
) -> DataFrame:
    """Join ``lat``/``lon`` rows to all stops within ``radius_m``, adding ``stop_id`` and ``distance_m``.

    The join key is a 3D grid cell of width ``2 * radius_m``. Each stop is indexed in the eight
    cells its zone can overlap, so each position only needs to be joined on its own cell.
    """
    cell_size_m = 2 * radius_m
    indexed_stops = stops.filter(
        has_position("stop_lat", "stop_lon")
        & is_valid_coordinate("stop_lat", "stop_lon")
    )
    for axis, coord_m in zip(
        _GRID_CELL_KEYS, to_ecef_m("stop_lat", "stop_lon"), strict=True
    ):
        min_cell = F.floor((coord_m - radius_m) / cell_size_m)
        indexed_stops = indexed_stops.withColumn(
            axis, F.explode(F.array(min_cell, min_cell + 1))
        )
    position_cell = (
        F.floor(coord_m / cell_size_m) for coord_m in to_ecef_m("lat", "lon")
    )
    distance = great_circle_m("lat", "lon", "stop_lat", "stop_lon")
    return (
        positions.withColumns(dict(zip(_GRID_CELL_KEYS, position_cell, strict=True)))
        .join(indexed_stops, _GRID_CELL_KEYS)
        .select(*positions.columns, "stop_id", distance.alias("distance_m"))
        .filter(F.col("distance_m") <= radius_m)
    )


def compute_zone_congestion(
    tracked_pings: DataFrame,
    stops: DataFrame,
    rules: Rules = DEFAULT_RULES,
    radius_m: float = 100.0,
) -> DataFrame:
    """Assign pings to their nearest stop within ``radius_m`` and aggregate counts and speeds per stop."""
    # Deduplicate pings and co-located stops before the join; ties always resolve to the smallest stop id.
    ping_counts = (
        tracked_pings.withColumnsRenamed({"vehicle_lat": "lat", "vehicle_lon": "lon"})
        .filter(is_valid_coordinate("lat", "lon"))
        .groupBy("lat", "lon", "vehicle_speed_mps")
        .count()
    )
    stop_locations = stops.groupBy("stop_lat", "stop_lon").agg(
        F.min("stop_id").alias("stop_id")
    )
    matched_pings = (
        join_nearby_stops(ping_counts, stop_locations, radius_m)
        .groupBy(*ping_counts.columns)
        .agg(F.min(F.struct("distance_m", "stop_id"))["stop_id"].alias("stop_id"))
        .drop("lat", "lon")
    )
    stop_stats = summarise(
        stage_if_large(matched_pings),
        ["stop_id"],
        F.sum("count").alias("ping_count"),
        F.sum(F.when(is_low_speed(rules), F.col("count")).otherwise(0)).alias(
            "slow_pings"
        ),
        weight="count",
        median_speed_mps=("vehicle_speed_mps", 0.5),
    )
    return stops.select("stop_id", "stop_name").join(stop_stats, "stop_id")
