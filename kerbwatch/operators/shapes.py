"""Build WKT linestrings from route shape points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.numbers import is_finite
from kerbwatch.functions.wkt import join_points, line_string, format_point

POINT_ORDER = ("shape_pt_sequence", "shape_pt_lon", "shape_pt_lat")

_SEQUENCE_NUMBERS_PER_CHUNK = 4096


def filter_valid_points(shape_points: DataFrame) -> DataFrame:
    """Keep points whose latitude and longitude are both finite."""
    return shape_points.filter(is_finite("shape_pt_lat") & is_finite("shape_pt_lon"))


def build_shape_lines(shape_points: DataFrame) -> DataFrame:
    """Return ``point_count`` and ``geometry_wkt`` for each shape with at least two valid points.

    Points are formatted and sorted in chunks to distribute very long shapes across tasks.
    The final aggregation only has to concatenate the formatted chunks in order.
    """
    point_text = format_point(F.col("shape_pt_lon"), F.col("shape_pt_lat"))
    chunk_id = F.floor(F.col("shape_pt_sequence") / _SEQUENCE_NUMBERS_PER_CHUNK)
    chunks = (
        filter_valid_points(shape_points)
        .withColumns({"text": point_text, "stretch": chunk_id})
        .groupBy("shape_id", "stretch")
        .agg(
            F.count("*").alias("points"),
            join_points(_collect_sorted_texts(*POINT_ORDER)).alias("text"),
        )
    )
    return (
        chunks.groupBy("shape_id")
        .agg(
            F.sum("points").alias("point_count"),
            line_string(_collect_sorted_texts("stretch")).alias("geometry_wkt"),
        )
        .filter("point_count >= 2")
    )


def _collect_sorted_texts(*order_cols: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*order_cols, "text")))["text"]
