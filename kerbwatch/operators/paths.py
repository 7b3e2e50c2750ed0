"""Compute distances and projections from positions to their trips' planned paths."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.geo import (
    METRES_PER_DEGREE,
    great_circle_m,
    is_valid_coordinate,
)
from kerbwatch.functions.polyline import find_closest_approaches, min_distances
from kerbwatch.operators.shapes import POINT_ORDER, filter_valid_points
from kerbwatch.scale.concurrent import run_concurrently
from kerbwatch.scale.joins import stage_lookup, join_null_safe
from kerbwatch.scale.scratch import stage, stage_if_large
from kerbwatch.scale.sequences import in_order
from kerbwatch.scale.sizes import get_group_limit

_BATCH_KEYS = ["shape_id", "stretch", "share"]
# Batch size as a fraction of the group limit, because geometry costs more per row than sorting.
_BATCH_SIZE = 0.2

_BBOX_EXPR = """struct(stretch,
                 min(least(lat0, lat1)) AS south, max(greatest(lat0, lat1)) AS north,
                 min(least(lon0, lon1)) AS west, max(greatest(lon0, lon1)) AS east)"""
# Minimum and maximum distance from a position to bounding box ``b``, in degrees of latitude.
_BBOX_MIN_DISTANCE_EXPR = """hypot(greatest(b.south - lat, lat - b.north, 0),
                       greatest(b.west - lon, lon - b.east, 0) * cos(radians(lat)))"""
_BBOX_MAX_DISTANCE_EXPR = """hypot(greatest(lat - b.south, b.north - lat),
                        greatest(lon - b.west, b.east - lon) * cos(radians(lat)))"""


def build_shape_segments(shape_points: DataFrame) -> DataFrame:
    """Split each shape into numbered line segments with endpoints, ``length_m`` and ``start_m``."""
    points = filter_valid_points(shape_points).groupBy("shape_id", *POINT_ORDER).count()
    length = great_circle_m("lat0", "lon0", "shape_pt_lat", "shape_pt_lon")
    return (
        in_order(stage_if_large(points), ["shape_id"], POINT_ORDER)
        .previous(lat0="shape_pt_lat", lon0="shape_pt_lon")
        .numbered("piece")
        .running_sum("end_m", length)
        # Keep a duplicated first point as a zero-length segment: it may be the shape's only one.
        .rows.filter("lat0 IS NOT NULL OR count > 1")
        .withColumn("length_m", F.zeroifnull(length))
        .selectExpr(
            "shape_id",
            "piece",
            "coalesce(lat0, shape_pt_lat) AS lat0",
            "coalesce(lon0, shape_pt_lon) AS lon0",
            "shape_pt_lat AS lat1",
            "shape_pt_lon AS lon1",
            "length_m",
            "end_m - length_m AS start_m",
        )
    )


class TripPaths:
    """Spatially joins positions to their trip's shape segments in batches of bounded size.

    Positions are distinct rows with ``trip_id``, ``lat`` and ``lon``. Long shapes are split into
    chunks (``stretch``), which are pruned by bounding box for each position. To handle skew,
    positions on a busy shape are salted into buckets (``share``), and the segments are replicated
    to each bucket. ``position_trip_ids`` determines the bucket count per shape and must have at
    least one ``trip_id`` row per position.
    """

    def __init__(
        self, trips: DataFrame, shape_points: DataFrame, position_trip_ids: DataFrame
    ):
        batch_size = math.ceil(get_group_limit(trips.sparkSession) * _BATCH_SIZE)
        trip_shapes = trips.select("trip_id", "shape_id").distinct()
        salt_counts = (
            trip_shapes.join(position_trip_ids.groupBy("trip_id").count(), "trip_id")
            .groupBy("shape_id")
            .agg(F.ceil(F.sum("count") / batch_size).alias("shares"))
        )
        chunk_id = F.expr(f"piece DIV {batch_size}")
        staged_salt_counts, segments = run_concurrently(
            trips.sparkSession,
            lambda: stage(salt_counts),
            lambda: stage(
                build_shape_segments(shape_points).withColumn("stretch", chunk_id)
            ),
        )
        salt_values = F.expr("explode(sequence(0, shares - 1))")
        self._pieces = join_null_safe(
            segments, staged_salt_counts, ["shape_id"]
        ).withColumn("share", salt_values)

        bounding_boxes = (
            segments.groupBy("shape_id", "stretch")
            .agg(F.expr(_BBOX_EXPR).alias("box"))
            .groupBy("shape_id")
            .agg(F.collect_list("box").alias("boxes"))
        )
        trip_boxes = trip_shapes.join(
            bounding_boxes.join(staged_salt_counts, "shape_id"), "shape_id"
        )
        chunk_counts = trip_boxes.groupBy("trip_id").agg(
            F.sum(F.size("boxes")).alias("stretches")
        )
        self._stretches = stage_lookup(
            join_null_safe(trip_boxes, chunk_counts, ["trip_id"])
        )

    def strays(self, positions: DataFrame, tolerance_m: float) -> DataFrame:
        """Return positions over ``tolerance_m`` from all their trip's paths, with ``distance_m``."""

        def find_off_route_candidates(batch: pa.Table, segments: pa.Table) -> pa.Table:
            distances = min_distances(batch, segments)
            # For trips with multiple chunks, also keep distances within tolerance so that the
            # minimum across chunks is correct.
            keep_mask = (distances > tolerance_m) | (batch["stretches"].to_numpy() > 1)
            return batch.append_column("distance_m", [distances]).filter(keep_mask)

        distance_upper_bound = (
            f"array_min(transform(boxes, b -> {_BBOX_MAX_DISTANCE_EXPR}))"
        )
        return (
            self._measure(
                positions, distance_upper_bound, find_off_route_candidates, "distance_m"
            )
            .groupBy(*positions.columns)
            .agg(F.min("distance_m").alias("distance_m"))
            .filter(F.col("distance_m") > tolerance_m)
        )

    def passes(self, positions: DataFrame, radius_m: float) -> DataFrame:
        """Return a candidate match for each time a path passes within ``radius_m`` of a position.

        Each row includes ``shape_id``, ``along_m`` and ``offset_m``.
        """

        def project_onto_segments(batch: pa.Table, segments: pa.Table) -> pa.Table:
            matches = find_closest_approaches(batch, segments, radius_m)
            start, length = (
                segments[c].to_numpy()[matches.piece] for c in ("start_m", "length_m")
            )
            return (
                batch.take(matches.position)
                .append_column("along_m", [start + matches.fraction * length])
                .append_column("offset_m", [matches.distance_m])
            )

        radius_degrees_expr = f"{radius_m / METRES_PER_DEGREE}D"
        return self._measure(
            positions, radius_degrees_expr, project_onto_segments, "along_m", "offset_m"
        )

    def _measure(
        self,
        positions: DataFrame,
        radius_degrees_expr: str,
        measure_fn: Callable[[pa.Table, pa.Table], pa.Table],
        *output_cols: str,
    ) -> DataFrame:
        """Cogroup position batches with their shape segments and apply ``measure_fn`` to each.

        ``measure_fn`` must append ``output_cols`` as double columns.
        """

        def measure_batch(batch: pa.Table, segments: pa.Table) -> pa.Table:
            return (
                measure_fn(batch, segments.sort_by("piece"))
                if len(batch)
                else pa.table({})
            )

        salt = F.pmod(F.xxhash64(*positions.columns), "shares")
        batches = (
            positions.join(self._stretches, "trip_id")
            .withColumns({"share": salt, "reach": F.expr(radius_degrees_expr)})
            .selectExpr(
                "*",
                f"explode(filter(boxes, b -> {_BBOX_MIN_DISTANCE_EXPR} <= reach).stretch) stretch",
            )
            .drop("boxes", "reach")
        )
        schema = batches.withColumns(
            dict.fromkeys(output_cols, F.lit(0.0))
        ).schema.toNullable()
        cogrouped = batches.groupBy(*_BATCH_KEYS).cogroup(
            self._pieces.groupBy(*_BATCH_KEYS)
        )
        return cogrouped.applyInArrow(measure_batch, schema)


def off_route_pings(
    tracked_pings: DataFrame,
    trips: DataFrame,
    shape_points: DataFrame,
    tolerance_m: float = 100.0,
) -> DataFrame:
    """Find distinct pings that are farther than ``tolerance_m`` from every path of their trip."""
    positions = (
        tracked_pings.withColumnsRenamed({"vehicle_lat": "lat", "vehicle_lon": "lon"})
        .filter(is_valid_coordinate("lat", "lon"))
        .select("vehicle_id", "ping_timestamp", "trip_id", "lat", "lon")
        .distinct()
    )
    off_route_pings = TripPaths(trips, shape_points, tracked_pings).strays(
        positions, tolerance_m
    )
    return off_route_pings.withColumnsRenamed(
        {"lat": "vehicle_lat", "lon": "vehicle_lon"}
    )
