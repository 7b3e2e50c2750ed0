"""Dimension tables, change detection and integrity checks for the published timetable."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import parse_clock_seconds


def parse_stop_times(stop_times: DataFrame) -> DataFrame:
    """Parse arrival and departure time strings into seconds since the start of the service day."""
    return stop_times.select(
        "trip_id",
        "stop_id",
        "stop_sequence",
        parse_clock_seconds("arrival_time").alias("arrival_seconds"),
        parse_clock_seconds("departure_time").alias("departure_seconds"),
    )


def get_trip_paths(trips: DataFrame) -> DataFrame:
    """Return the distinct shapes and directions per trip, excluding trips without a shape."""
    trips_with_shape = trips.filter("trip_id != '' AND shape_id IS NOT NULL")
    return trips_with_shape.select("trip_id", "shape_id", "direction_id").distinct()


def filter_valid_routes(routes: DataFrame) -> DataFrame:
    """Keep routes with an id that pings can reference. An empty id means the route is unset."""
    return routes.filter("route_id != ''")


def get_service_dates(calendar_dates: DataFrame) -> DataFrame:
    """Return the dates on which each service runs. A cancellation overrides an addition."""
    return (
        calendar_dates.groupBy("service_id", "service_date")
        .agg(
            F.expr(
                "bool_or(exception_type = 1) AND NOT bool_or(exception_type = 2) AS runs"
            )
        )
        .filter("runs")
        .drop("runs")
    )


def find_trip_changes(
    old_stop_times: DataFrame, new_stop_times: DataFrame
) -> DataFrame:
    """Find trips that differ between two timetable versions, counting stop times removed and added."""
    old_parsed = parse_stop_times(old_stop_times)
    new_parsed = parse_stop_times(new_stop_times)
    return (
        _count_rows_by_table({"old": old_parsed, "new": new_parsed})
        .groupBy("trip_id")
        .agg(
            F.when(F.sum("old") == 0, "added")
            .when(F.sum("new") == 0, "removed")
            .otherwise("changed")
            .alias("change_type"),
            F.expr("count_if(new = 0) AS calls_removed"),
            F.expr("count_if(old = 0) AS calls_added"),
        )
        .filter("calls_removed > 0 OR calls_added > 0")
    )


def find_integrity_violations(
    pings: DataFrame,
    routes: DataFrame,
    stops: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    shape_points: DataFrame,
) -> DataFrame:
    """Find referential integrity violations and duplicate keys, with the number of affected rows.

    Each key is counted across all tables in one aggregation, and violations are derived from the
    counts. This avoids joins and lets map-side aggregation reduce heavily skewed keys.
    """

    def count_key_occurrences(key_col: str, **tables: DataFrame) -> DataFrame:
        ids_by_table = {
            name: table.selectExpr(f"{key_col} AS id").dropna()
            for name, table in tables.items()
        }
        return _count_rows_by_table(ids_by_table)

    duplicate_stop_times = (
        stop_times.groupBy("trip_id", "stop_sequence")
        .count()
        .filter("count > 1")
        .groupBy(F.col("trip_id").alias("id"))
        .agg(F.sum("count").alias("calls"))
    )
    violations = [
        _report_violations(
            count_key_occurrences("route_id", routes=routes, trips=trips, pings=pings),
            trip_unknown_route=("trips", "routes = 0"),
            ping_unknown_route=("pings", "routes = 0 AND id != ''"),
        ),
        _report_violations(
            count_key_occurrences(
                "trip_id", trips=trips, calls=stop_times, pings=pings
            ),
            trip_repeated=("trips", "trips > 1"),
            trip_without_times=("trips", "calls = 0"),
            time_unknown_trip=("calls", "trips = 0"),
            ping_unknown_trip=("pings", "trips = 0 AND id != ''"),
        ),
        _report_violations(
            count_key_occurrences("shape_id", points=shape_points, trips=trips),
            trip_unknown_shape=("trips", "points < 2"),
        ),
        _report_violations(
            count_key_occurrences("stop_id", stops=stops, calls=stop_times),
            time_unknown_stop=("calls", "stops = 0"),
        ),
        _report_violations(duplicate_stop_times, time_repeated=("calls", "true")),
    ]
    return reduce(DataFrame.unionByName, violations)


def _count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each distinct row across tables with the same schema, with one count column per table."""
    tagged_tables = [
        table.withColumn("_table", F.lit(name)) for name, table in tables.items()
    ]
    unioned_rows = reduce(DataFrame.unionByName, tagged_tables)
    return unioned_rows.groupBy(*unioned_rows.drop("_table").columns).agg(
        *(F.count_if(F.col("_table") == name).alias(name) for name in tables)
    )


def _report_violations(key_counts: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Return one row per failed check and id. Each check is a (count column, failure condition) pair."""
    violation_exprs = (
        f"IF({condition}, {count_col}, 0) AS {name}"
        for name, (count_col, condition) in checks.items()
    )
    return (
        key_counts.selectExpr("id", *violation_exprs)
        .unpivot("id", list(checks), "problem", "row_count")
        .filter("row_count > 0")
        .select("problem", "id", "row_count")
    )
