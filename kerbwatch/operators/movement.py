"""Derive vehicle distance and speed from GPS positions alone."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import local_date, seconds_between
from kerbwatch.functions.columns import prevent_inlining
from kerbwatch.functions.geo import great_circle_m, is_valid_coordinate
from kerbwatch.operators.pings import filter_valid_coordinates
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.sequences import in_order

MAX_SPEED_MPS = 45.0


def compute_steps(pings: DataFrame) -> DataFrame:
    """Compute the distance, duration and speed between consecutive positions of each vehicle.

    If a vehicle appears twice in one fetch, the lowest latitude is kept, then the lowest longitude.
    """
    positions = (
        filter_valid_coordinates(pings.filter("vehicle_id != ''"))
        .filter(is_valid_coordinate("latitude", "longitude"))
        .selectExpr("vehicle_id", "fetch_time AS to_time", "latitude", "longitude")
    )
    distance = great_circle_m("from_lat", "from_lon", "latitude", "longitude")
    sort_cols = ["to_time", "latitude", "longitude"]
    return (
        in_order(positions, ["vehicle_id"], sort_cols, copies_matter=False)
        .first_of_each("to_time")
        .previous(from_time="to_time", from_lat="latitude", from_lon="longitude")
        .rows.filter("from_time IS NOT NULL")
        .select(
            "vehicle_id",
            "from_time",
            "to_time",
            prevent_inlining(distance).alias("distance_m"),
            seconds_between("from_time", "to_time").alias("seconds"),
        )
        .withColumn("implied_speed_mps", F.expr("try_divide(distance_m, seconds)"))
    )


def find_gps_jumps(steps: DataFrame, min_distance_m: float = 500.0) -> DataFrame:
    """Find steps that are too long to be GPS noise and imply an implausibly high speed."""
    exceeds_max_speed = F.col("implied_speed_mps") > MAX_SPEED_MPS
    return steps.filter(
        (F.col("distance_m") > min_distance_m) & exceeds_max_speed
    ).drop("seconds")


def compute_daily_distance(
    steps: DataFrame,
    rules: Rules = DEFAULT_RULES,
    max_gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Sum distance and operating time per vehicle and local date, excluding gaps and GPS jumps."""
    return (
        steps.filter(F.col("seconds") <= max_gap.total_seconds())
        .filter(F.col("implied_speed_mps") <= MAX_SPEED_MPS)
        .groupBy("vehicle_id", local_date("to_time", rules.zone).alias("service_date"))
        .agg(
            F.count("*").alias("step_count"),
            (F.sum("distance_m") / 1000).alias("distance_km"),
            (F.sum("seconds") / 3600).alias("operating_hours"),
        )
    )
