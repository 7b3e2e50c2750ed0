"""Data quality checks that report failure counts instead of raising exceptions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowCheck:
    """A row-level check; ``fails_when`` is a SQL predicate that matches failing rows."""

    name: str
    column: str
    fails_when: str


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness check that counts one failure per duplicated value."""

    column: str
    name: str = "unique"


Check = RowCheck | UniqueCheck


def not_null(column: str) -> RowCheck:
    """Build a check that the column is not null. Empty strings pass."""
    return RowCheck("not_null", column, f"{column} IS NULL")


def accepted_values(column: str, *literals: str) -> RowCheck:
    """Build a check that the column contains only the given SQL literals. Nulls pass."""
    return RowCheck(
        "accepted_values", column, f"{column} NOT IN ({', '.join(literals)})"
    )


def in_range(column: str, low: int, high: int) -> RowCheck:
    """Build a check that the column is between ``low`` and ``high``, inclusive. Nulls pass."""
    return RowCheck(
        f"range_{low}_{high}", column, f"{column} NOT BETWEEN {low} AND {high}"
    )


MODEL_CHECKS: Mapping[str, Sequence[Check]] = {
    "congestion_analysis": (
        not_null("vehicle_id"),
        accepted_values("is_congestion_bottleneck", "true", "false"),
    ),
    "otp_hourly": (
        not_null("performance_hour"),
        not_null("congestion_rate"),
        not_null("otp_percentage"),
        in_range("congestion_rate", 0, 100),
        in_range("otp_percentage", 0, 100),
    ),
    "corridor_performance": (
        not_null("shape_id"),
        not_null("geometry_wkt"),
        UniqueCheck("geometry_wkt"),
    ),
    "ingestion_health": (not_null("ingestion_minute"),),
}


def run_checks(
    models: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]] = MODEL_CHECKS,
) -> DataFrame:
    """Return one result row per model and check. A model's row-level checks run in a single pass."""
    reports = []
    for model_name, df in models.items():
        row_checks = [
            check for check in checks[model_name] if isinstance(check, RowCheck)
        ]
        if row_checks:
            failure_counts = {
                check: F.count_if(F.expr(check.fails_when)) for check in row_checks
            }
            reports.append(
                _build_check_report(model_name, df, F.count("*"), failure_counts)
            )
        for check in checks[model_name]:
            if isinstance(check, UniqueCheck):
                # Group by hash because the values can be large, such as full WKT geometries.
                digest = F.unhex(F.sha2(F.col(check.column).cast("string"), 256))
                duplicate_count = F.count(F.when(F.col("count") > 1, F.col("digest")))
                value_counts = df.groupBy(digest.alias("digest")).count()
                row_count = F.zeroifnull(F.sum("count"))
                reports.append(
                    _build_check_report(
                        model_name, value_counts, row_count, {check: duplicate_count}
                    )
                )
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", F.col("failures") == 0
    )


def _build_check_report(
    model_name: str,
    df: DataFrame,
    row_count: Column,
    failure_counts: Mapping[Check, Column],
) -> DataFrame:
    results = [
        F.struct(
            F.lit(model_name).alias("model"),
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            row_count.alias("rows_checked"),
            failure_count.alias("failures"),
        )
        for check, failure_count in failure_counts.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
