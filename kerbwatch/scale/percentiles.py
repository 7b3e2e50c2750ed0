"""Exact, linearly interpolated percentiles per group, for groups of any size.

A regular group is collected into a small sorted array. A skewed group is never collected. Instead,
a histogram locates the bucket containing the target rank and is refined while that bucket is too
large. Values outside the bucket are then clamped to its bounds. This preserves the values at the
target ranks and leaves few distinct values for Spark's ``percentile`` to hold in memory.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.functions.numbers import clamp
from kerbwatch.scale.crowding import find_skewed_groups
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage
from kerbwatch.scale.sizes import get_group_limit

Percentile = tuple[str, float]
"""The name of a column of finite doubles, and a fraction from 0 to 1."""

_NUM_BUCKETS = 1024
# The initial buckets are evenly spaced on a log scale, so outliers do not widen them.
_INITIAL_BUCKET_EXPR = f"sign(_value) * rint(log1p(abs(_value)) * {_NUM_BUCKETS})"
_REFINED_BUCKET_EXPR = f"""
    CASE WHEN _value < _low THEN -1
         WHEN _value > _high THEN {_NUM_BUCKETS} + 1
         WHEN _low = _high THEN 0
         ELSE floor((_value - _low) / (_high - _low) * {_NUM_BUCKETS}) END
"""


def summarise(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    weight: str | None = None,
    **percentiles: Percentile,
) -> DataFrame:
    """Compute ``rows.groupBy(keys).agg(*aggregates)`` plus one column per named percentile.

    Nulls are ignored, and a group without values has null percentiles. ``weight`` names a column
    of frequency weights for the percentiles. Large inputs are read more than once, so ``rows``
    should be a scan or a staged DataFrame.

    Example:
        ``summarise(arrivals, ["stop_id"], F.count("*").alias("n"), median=("delay", 0.5))``
    """
    aggregator = _PercentileAggregator(keys, aggregates, percentiles, weight)
    skewed_groups = find_skewed_groups(rows, keys)
    if skewed_groups is None:
        return aggregator.by_gathering(rows)
    regular_df = join_null_safe(rows, skewed_groups, keys, "left_anti")
    skewed_df = join_null_safe(rows, skewed_groups, keys, "left_semi")
    return aggregator.by_gathering(regular_df).unionByName(
        aggregator.by_narrowing(skewed_df)
    )


@dataclass(frozen=True)
class _PercentileAggregator:
    keys: Sequence[str]
    aggregates: Sequence[Column]
    percentiles: Mapping[str, Percentile]
    weight: str | None = None

    def by_gathering(self, rows: DataFrame) -> DataFrame:
        if self.weight:
            return self._with_builtin(rows, lambda _, column: F.col(column))
        # For many small groups, sorted arrays are much faster than the built-in percentile.
        aliases = {
            column: f"_sorted_{column}" for column, _ in self.percentiles.values()
        }
        array_exprs = (
            F.sort_array(F.collect_list(c)).alias(alias) for c, alias in aliases.items()
        )
        results = {
            name: _interpolate(aliases[c], p)
            for name, (c, p) in self.percentiles.items()
        }
        grouped_df = rows.groupBy(*self.keys).agg(*self.aggregates, *array_exprs)
        return grouped_df.withColumns(results).drop(*aliases.values())

    def by_narrowing(self, rows: DataFrame) -> DataFrame:
        def clamp_value(name: str, column: str) -> Column:
            low = F.col(f"_edges.{name}._low")
            high = F.col(f"_edges.{name}._next")
            return F.when(F.isnotnull(column), clamp(F.col(column), low, high))

        bounds_df = (
            self.narrow_bands(rows)
            .groupBy(*self.keys)
            .agg(
                F.expr(
                    "map_from_entries(collect_list((_name, (_low, _next)))) AS _edges"
                )
            )
        )
        return self._with_builtin(
            join_null_safe(rows, bounds_df, self.keys, "left"), clamp_value
        )

    def narrow_bands(self, rows: DataFrame) -> DataFrame:
        """Refine the bucket for each group and percentile until it is small or single-valued."""
        entries = [
            f"'{name}', {p}D, {column}"
            for name, (column, p) in self.percentiles.items()
        ]
        values_df = rows.selectExpr(
            *self.keys,
            f"{self.weight or 1} AS _weight",
            f"stack({len(entries)}, {', '.join(entries)}) AS (_name, _fraction, _value)",
        ).filter("_value IS NOT NULL")
        keys = [*self.keys, "_name", "_fraction"]
        needs_refinement = (
            f"_rows > {get_group_limit(rows.sparkSession)} AND _low < _high"
        )
        buckets = stage(_find_rank_bucket(values_df, keys, _INITIAL_BUCKET_EXPR))
        while not buckets.filter(needs_refinement).isEmpty():
            buckets = stage(
                _find_rank_bucket(
                    join_null_safe(values_df, buckets, keys), keys, _REFINED_BUCKET_EXPR
                )
            )
        return buckets

    def _with_builtin(
        self, rows: DataFrame, value_fn: Callable[[str, str], Column]
    ) -> DataFrame:
        results = (
            F.percentile(
                value_fn(name, column), fraction, F.expr(self.weight or "1")
            ).alias(name)
            for name, (column, fraction) in self.percentiles.items()
        )
        return rows.groupBy(*self.keys).agg(*self.aggregates, *results)


def _interpolate(array_col: str, fraction: float) -> Column:
    """Compute a percentile of a sorted array with the same arithmetic as Spark's ``percentile``."""
    position = (F.size(array_col) - 1) * fraction
    low_idx = F.floor(position).cast("int")
    high_idx = F.ceil(position).cast("int")
    low = F.get(array_col, low_idx)
    high = F.get(array_col, high_idx)
    return F.when(low == high, low).otherwise(
        (high_idx - position) * low + (position - low_idx) * high
    )


def _find_rank_bucket(
    values_df: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Find the bucket containing the lower of the two values a percentile is interpolated from.

    The upper value is either in the same bucket or is ``_next``, the first value after the bucket.
    """
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("_band")
    return (
        values_df.groupBy(*keys, F.expr(bucket_expr).alias("_band"))
        .agg(
            F.count("*").alias("_rows"),
            F.sum("_weight").alias("_weight"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .withColumns(
            {
                "_rank": F.floor(
                    (F.sum("_weight").over(group_window) - 1) * F.col("_fraction")
                ),
                "_through": F.sum("_weight").over(ordered_window),
                "_next": F.coalesce(F.lead("_low").over(ordered_window), "_high"),
            }
        )
        .filter("_through - _weight <= _rank AND _rank < _through")
        .select(*keys, "_rows", "_low", "_high", "_next")
    )
