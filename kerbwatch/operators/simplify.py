"""Simplify shapes with the Douglas-Peucker algorithm."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.geo import (
    METRES_PER_DEGREE,
    metres_per_degree_east,
    project_onto_segment,
)
from kerbwatch.operators.shapes import (
    POINT_ORDER,
    build_shape_lines,
    filter_valid_points,
)
from kerbwatch.scale.crowding import find_skewed_groups
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage, stage_if_large
from kerbwatch.scale.sequences import in_order
from kerbwatch.scale.sizes import repartition_if_small

# A span is the inclusive range between two retained points, keyed by its first point's row number.
_SPAN_KEYS = ("shape_id", "span")


def simplify_shapes(shape_points: DataFrame, tolerance_m: float = 10.0) -> DataFrame:
    """Simplify each shape so that every removed point is within ``tolerance_m`` of the result.

    Spans too large for one task are split using Spark aggregations, at the same points that
    Douglas-Peucker would choose. Smaller spans are each simplified within a single task.
    """
    valid_points = filter_valid_points(shape_points)
    first_lat = F.min(F.struct(*POINT_ORDER))["shape_pt_lat"]
    shape_stats = valid_points.groupBy("shape_id").agg(
        F.count("*").alias("point_count"),
        metres_per_degree_east(first_lat).alias("east_scale"),
    )
    numbered_points = (
        in_order(valid_points, ["shape_id"], POINT_ORDER).numbered("n").rows
    )
    spans = join_null_safe(numbered_points, shape_stats, ["shape_id"]).selectExpr(
        "shape_id",
        "1L AS span",
        f"""struct(n, shape_pt_lon * east_scale AS x, shape_pt_lat * {METRES_PER_DEGREE}D AS y,
                   shape_pt_lon, shape_pt_lat) AS point""",
    )
    spans, short_spans = stage_if_large(spans), []
    while (skewed_keys := find_skewed_groups(spans, _SPAN_KEYS)) is not None:
        short_spans.append(join_null_safe(spans, skewed_keys, _SPAN_KEYS, "left_anti"))
        spans = stage(
            _split_once(
                join_null_safe(spans, skewed_keys, _SPAN_KEYS, "left_semi"), tolerance_m
            )
        )
    retained_points = _simplify_spans(
        reduce(DataFrame.unionByName, short_spans, spans), tolerance_m
    )
    lines = build_shape_lines(retained_points).withColumnRenamed(
        "point_count", "kept_points"
    )
    return shape_stats.select("shape_id", "point_count").join(lines, "shape_id")


def douglas_peucker(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the indexes of the retained points in ascending order.

    The floating-point arithmetic and tie-breaking match :func:`_split_once` bit for bit.
    """
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[[0, -1]] = True
    stack = [(0, len(x) - 1)]
    while stack:
        first, last = stack.pop()
        if last - first < 2:
            continue
        offset_x = x[first] - x[first + 1 : last]
        offset_y = y[first] - y[first + 1 : last]
        dx, dy = x[last] - x[first], y[last] - y[first]
        fractions = np.clip(
            -(offset_x * dx + offset_y * dy) / (dx * dx + dy * dy or 1), 0, 1
        )
        distances = np.sqrt(
            (offset_x + fractions * dx) ** 2 + (offset_y + fractions * dy) ** 2
        )
        if distances.max() > tolerance:
            tied_indexes = (
                first + 1 + np.flatnonzero(distances == distances.max())[::-1]
            )
            split_index = tied_indexes[np.abs(2 * tied_indexes - first - last).argmin()]
            keep_mask[split_index] = True
            stack += [(first, split_index), (split_index, last)]
    return np.flatnonzero(keep_mask)


def _split_once(spans: DataFrame, tolerance_m: float) -> DataFrame:
    """Split each span at its farthest point, or keep only its endpoints if it is within tolerance."""
    endpoints = spans.groupBy(*_SPAN_KEYS).agg(
        F.min("point").alias("first"), F.max("point").alias("last")
    )
    segment_exprs = (
        "first.x - point.x",
        "first.y - point.y",
        "last.x - first.x",
        "last.y - first.y",
    )
    _, distance = project_onto_segment(*map(F.expr, segment_exprs))
    point_distances = join_null_safe(spans, endpoints, _SPAN_KEYS).withColumn(
        "offset", distance
    )
    # Break distance ties by choosing the most central point, so zigzags produce balanced splits.
    farthest_points = point_distances.groupBy(*_SPAN_KEYS).agg(
        F.expr(
            "max(struct(offset, -abs(2 * point.n - first.n - last.n), point.n)) AS farthest"
        )
    )
    span_ids = F.when(
        F.col("farthest.offset") > tolerance_m,
        F.expr("""array(IF(point.n <= farthest.n, span, NULL),
                        IF(point.n >= farthest.n, farthest.n, NULL))"""),
    ).when(F.expr("point.n IN (first.n, last.n)"), F.array("span"))
    return (
        join_null_safe(point_distances, farthest_points, _SPAN_KEYS)
        .select("shape_id", F.explode(span_ids).alias("span"), "point")
        .where("span IS NOT NULL")
    )


def _simplify_spans(spans: DataFrame, tolerance_m: float) -> DataFrame:
    """Simplify each span and return the retained points in the shape points schema."""

    @F.pandas_udf("array<int>")
    def get_retained_indexes(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series(
            [douglas_peucker(x, y, tolerance_m) for x, y in zip(xs, ys, strict=True)]
        )

    return (
        repartition_if_small(spans, *_SPAN_KEYS)
        .groupBy(*_SPAN_KEYS)
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
        .withColumn("kept", get_retained_indexes("points.x", "points.y"))
        .selectExpr(*_SPAN_KEYS, "inline(transform(kept, index -> points[index]))")
        # Deduplicate endpoints shared by adjacent spans, keeping the one from the earlier span.
        .where("n > span OR n = 1")
        .selectExpr(
            "shape_id", "n AS shape_pt_sequence", "shape_pt_lat", "shape_pt_lon"
        )
    )
