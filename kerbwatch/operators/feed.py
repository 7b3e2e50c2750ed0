"""Decode and flatten feed responses into vehicle reports, and audit feed quality."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import seconds_between, truncate_utc
from kerbwatch.functions.feed_protobuf import get_fastest_reader
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.percentiles import summarise
from kerbwatch.scale.scratch import stage_if_large
from kerbwatch.scale.sequences import in_order
from kerbwatch.scale.sizes import repartition_if_small

_SUCCESS_FILTER = "status_code = 200"
_REPORTS_EXPR = "filter(entity.vehicle, report -> report IS NOT NULL)"

_DECODED_REPORT_FIELDS = {
    "vehicle_id": ("string", pa.string()),
    "trip_id": ("string", pa.string()),
    "route_id": ("string", pa.string()),
    "latitude": ("double", pa.float64()),
    "longitude": ("double", pa.float64()),
    "bearing": ("double", pa.float64()),
    "speed": ("double", pa.float64()),
    "current_stop_sequence": ("int", pa.int32()),
}


def flatten_frames(frames: DataFrame) -> DataFrame:
    """Flatten successful frames into one ping row per vehicle report, including ``frame_id``.

    Redelivered frames are deduplicated. Unset IDs become empty strings and other unset values null.
    """
    # Deduplicate after exploding so that a very large frame is distributed across all tasks.
    return explode_frame_reports(frames).dropDuplicates().drop("position")


def explode_frame_reports(frames: DataFrame) -> DataFrame:
    """Stateless variant of :func:`flatten_frames` that keeps duplicates and report ``position``."""
    reports = F.posexplode("entity.vehicle").alias("position", "report")
    return (
        frames.where(_SUCCESS_FILTER)
        .select("frame_id", "fetch_time", reports)
        .where("report IS NOT NULL")
        .selectExpr(
            "frame_id",
            "position",
            "fetch_time",
            "coalesce(report.vehicle.id, '') AS vehicle_id",
            "coalesce(report.trip.trip_id, '') AS trip_id",
            "coalesce(report.trip.route_id, '') AS route_id",
            "report.position.*",
            "report.current_stop_sequence",
        )
    )


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate successful fetches and decode them into ``reports``.

    The raw ``payload`` is retained only when decoding fails.
    """
    fields = _DECODED_REPORT_FIELDS.items()
    arrow_type = pa.list_(
        pa.struct([(name, field_type) for name, (_, field_type) in fields])
    )
    spark_fields = ", ".join(
        f"{name}: {field_type}" for name, (field_type, _) in fields
    )

    # Use an Arrow UDF because pandas cannot distinguish a stored NaN from an unset value.
    @F.arrow_udf(f"array<struct<{spark_fields}>>")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.array(map(get_fastest_reader(), batch.to_pylist()), arrow_type)

    fetches = payloads.where(_SUCCESS_FILTER).dropDuplicates(["fetch_id"])
    return (
        repartition_if_small(fetches, "fetch_id")
        .withColumn("reports", decode("payload"))
        .withColumn("payload", F.when(F.isnull("reports"), F.col("payload")))
    )


def explode_decoded_reports(decoded_fetches: DataFrame) -> DataFrame:
    """Explode the output of :func:`decode_payloads` into ping rows, including ``fetch_id``."""
    reports = decoded_fetches.select("fetch_id", "fetch_time", F.inline("reports"))
    return reports.fillna("", ["vehicle_id", "trip_id", "route_id"])


def get_undecodable_payloads(decoded_fetches: DataFrame) -> DataFrame:
    """Return the fetches that :func:`decode_payloads` failed to decode."""
    return decoded_fetches.where("reports IS NULL").drop("reports")


def compute_feed_latency(
    frames: DataFrame, stale_after: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Compute failed and empty fetch counts and report age at fetch time, per feed and hour."""
    # Each frame is counted by its first row, which is a null placeholder if it has no reports.
    report_ages = (
        frames.withColumn("failed", ~F.expr(_SUCCESS_FILTER))
        .select(
            "frame_id",
            "feed_id",
            "fetch_time",
            "failed",
            F.posexplode_outer(
                F.expr(f"IF(failed, NULL, {_REPORTS_EXPR}.measured_at)")
            ).alias("position", "measured_at"),
        )
        .distinct()
        .withColumn("fetch_hour", truncate_utc("hour", "fetch_time"))
        .withColumn("age", seconds_between("measured_at", "fetch_time"))
    )
    return summarise(
        stage_if_large(report_ages),
        ["feed_id", "fetch_hour"],
        F.expr("count_if(position IS NULL OR position = 0) AS frames"),
        F.expr("count_if(failed) AS failed_frames"),
        F.expr("count_if(position IS NULL AND NOT failed) AS empty_frames"),
        F.count("position").alias("reports"),
        F.count_if(F.col("age") > stale_after.total_seconds()).alias("stale_reports"),
        median_age_seconds=("age", 0.5),
        p95_age_seconds=("age", 0.95),
    ).select(
        "feed_id",
        "fetch_hour",
        "frames",
        "failed_frames",
        "empty_frames",
        "reports",
        "median_age_seconds",
        "p95_age_seconds",
        "stale_reports",
    )


def find_late_frames(frames: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find frames received after a newer frame from the same feed, and flag the expired ones."""
    received_frames = frames.selectExpr(
        "frame_id",
        "feed_id",
        "fetch_time",
        "received_time",
        f"bigint(coalesce(array_size({_REPORTS_EXPR}), 0)) AS reports",
    ).distinct()
    # Break ties by fetch time so that frames received together do not mark each other as late.
    return (
        in_order(
            stage_if_large(received_frames),
            ["feed_id"],
            ["received_time", "fetch_time"],
        )
        .running_max("newest_fetch", F.col("fetch_time"))
        .rows.where("newest_fetch > fetch_time")
        .withColumn("seconds_behind", seconds_between("fetch_time", "newest_fetch"))
        .withColumn(
            "is_expired", F.col("seconds_behind") > rules.window.total_seconds()
        )
        .select(
            "frame_id",
            "feed_id",
            "fetch_time",
            "seconds_behind",
            "is_expired",
            "reports",
        )
    )
