"""Clean, filter and deduplicate the ping log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.functions.clock import timestamp_literal
from kerbwatch.functions.columns import nulls_last_key
from kerbwatch.functions.geo import has_position
from kerbwatch.functions.numbers import finite_or_null, percentage
from kerbwatch.rules import DEFAULT_RULES, Rules

# Tie-breaker columns, in priority order, for conflicting reports with the same vehicle and fetch time.
_REPORT_VALUE_COLS = (
    "trip_id",
    "route_id",
    "current_stop_sequence",
    "latitude",
    "longitude",
    "speed",
    "bearing",
)


def latest_fetch(pings: DataFrame) -> datetime | None:
    """Return the latest fetch time. Using it as the rolling window's end keeps reruns reproducible."""
    return pings.agg(F.max("fetch_time")).first()[0]


def in_window(as_of: datetime | None, rules: Rules = DEFAULT_RULES) -> Column:
    """Build an inclusive filter for the window ending at ``as_of``. Supports predicate pushdown."""
    return F.col("fetch_time").between(
        timestamp_literal(as_of) - rules.window, timestamp_literal(as_of)
    )


def filter_valid_coordinates(pings: DataFrame) -> DataFrame:
    """Drop pings with missing or invalid coordinates."""
    return pings.filter(has_position("latitude", "longitude"))


def normalize_pings(pings: DataFrame) -> DataFrame:
    """Rename ping columns to match the model schema and replace non-finite measurements with null."""
    return pings.select(
        F.col("fetch_time").alias("ping_timestamp"),
        "vehicle_id",
        "trip_id",
        "route_id",
        F.col("latitude").alias("vehicle_lat"),
        F.col("longitude").alias("vehicle_lon"),
        finite_or_null("bearing").alias("vehicle_bearing"),
        finite_or_null("speed").alias("vehicle_speed_mps"),
        "current_stop_sequence",
    )


def tracked(pings: DataFrame) -> DataFrame:
    """Return normalized pings that have valid coordinates, a trip, a route and a stop sequence."""
    on_trip_filter = (
        "trip_id != '' AND route_id IS NOT NULL AND current_stop_sequence IS NOT NULL"
    )
    return normalize_pings(filter_valid_coordinates(pings).filter(on_trip_filter))


def compute_filter_funnel(
    pings: DataFrame, as_of: datetime | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count pings per route by the first filter they fail, or as ``tracked`` if they pass them all."""
    outcome = (
        F.when(~in_window(as_of, rules), "expired")
        .when(~has_position("latitude", "longitude"), "bad_position")
        .when(F.col("trip_id") == "", "no_trip")
        .when(F.isnull("current_stop_sequence"), "no_stop_sequence")
        .otherwise("tracked")
    )
    route_total = F.sum("ping_count").over(Window.partitionBy("route_id"))
    return (
        pings.groupBy("route_id", outcome.alias("outcome"))
        .agg(F.count("*").alias("ping_count"))
        .withColumn("share_percentage", percentage(F.col("ping_count"), route_total))
    )


def deduplicate_reports(log_rows: DataFrame) -> DataFrame:
    """Deduplicate log rows by vehicle and fetch time, summing ``copies`` across duplicates.

    Reports with a valid position take priority. Ties are broken by the smallest values, so the
    result does not depend on row order. Reports without a vehicle id may come from different
    vehicles, so they are deduplicated only if all their reported values match.
    """
    anonymous_report_key = F.when(
        F.col("vehicle_id") == "", F.struct(*_REPORT_VALUE_COLS)
    )
    sort_key = F.struct(
        (~has_position("latitude", "longitude")).alias("is_lost"),
        *(
            field
            for col_name in _REPORT_VALUE_COLS
            for field in nulls_last_key(col_name)
        ),
        "backfilled",
        *nulls_last_key("frame_id"),
    )
    return (
        log_rows.groupBy(
            "fetch_time", "vehicle_id", anonymous_report_key.alias("anonymous_report")
        )
        .agg(F.min(sort_key).alias("best"), F.sum("copies").alias("copies"))
        .select("*", "best.*")
        .select(*log_rows.columns)
    )


def compute_daily_volume(pings: DataFrame) -> DataFrame:
    """Return the row count (``rows``) and earliest fetch time (``oldest``) per UTC date."""
    return pings.groupBy(F.to_date("fetch_time").alias("ping_date")).agg(
        F.count("*").alias("rows"), F.min("fetch_time").alias("oldest")
    )


def build_purge_report(pings_before: DataFrame, pings_after: DataFrame) -> DataFrame:
    """Report the number of log rows purged and retained per UTC date."""
    counts_before = compute_daily_volume(pings_before).selectExpr(
        "ping_date", "rows AS rows_before"
    )
    return counts_before.join(
        compute_daily_volume(pings_after), "ping_date", "left"
    ).selectExpr(
        "ping_date",
        "rows_before - coalesce(rows, 0) AS rows_purged",
        "coalesce(rows, 0) AS rows_kept",
        "oldest AS oldest_kept",
    )
