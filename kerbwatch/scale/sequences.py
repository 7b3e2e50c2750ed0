"""Compute lags and running aggregates without sorting a skewed group in a single task.

Normally each step is a plain window function. A skewed group is first range partitioned into
consecutive slices. The window then runs within each slice, and values from preceding slices are
carried over through a summary with one or two rows per slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from kerbwatch.scale.crowding import find_skewed_groups
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage
from kerbwatch.scale.sizes import get_group_limit

_SLICE_COL = "_slice"
_SLICES_PER_CORE = 4

Aggregate = Callable[[Column], Column]
Combine = Callable[[Column, Column], Column]
SequenceFactory = Callable[..., "Sequences"]
""":func:`in_order` or a drop-in replacement for it."""


def in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    copies_matter: bool = True,
) -> Sequences:
    """Group ``rows`` by ``keys`` for window operations, in ascending order of ``order``.

    Large inputs are read more than once, so ``rows`` should be a scan or a staged DataFrame. If
    ``copies_matter`` is false, skewed groups are deduplicated before they are repartitioned.

    Example:
        ``in_order(pings, ["vehicle_id"], ["fetch_time"]).previous(last_seen="fetch_time").rows``
    """
    skewed_groups = find_skewed_groups(rows, keys)
    if skewed_groups is None:
        return Sequences(rows, tuple(keys), tuple(order))
    spark = rows.sparkSession
    num_slices = _estimate_slice_count(
        spark, skewed_groups.agg(F.sum("group_rows")).first()[0]
    )
    skewed_df = join_null_safe(rows, skewed_groups, keys, "left_semi")
    sliced_df = _range_partition(
        skewed_df if copies_matter else skewed_df.distinct(),
        num_slices,
        [*keys, *order],
    )
    regular_df = join_null_safe(rows, skewed_groups, keys, "left_anti")
    # An explicit partition count stops adaptive execution from coalescing the slices.
    num_tasks = max(num_slices, int(spark.conf.get("spark.sql.shuffle.partitions")))
    combined_df = regular_df.unionByName(
        sliced_df, allowMissingColumns=True
    ).repartition(num_tasks, *keys, _SLICE_COL)
    return _SlicedSequences(combined_df, tuple(keys), tuple(order))


def _range_partition(
    rows: DataFrame, num_slices: int, order: Sequence[str]
) -> DataFrame:
    # The row id breaks ties so identical rows can span slices. Stage both the ids and the
    # sampled slice boundaries so they stay stable across task retries.
    indexed_df = stage(rows.withColumn("_row", F.monotonically_increasing_id()))
    partitioned_df = indexed_df.repartitionByRange(num_slices, *order, "_row")
    return stage(
        partitioned_df.withColumn(_SLICE_COL, F.spark_partition_id()).drop("_row")
    )


def _estimate_slice_count(spark: SparkSession, rows: int) -> int:
    """Choose enough slices for each to fit a task, capped so the summary stays within a slice."""
    target_parallelism = _SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    return min(
        max(target_parallelism, math.ceil(rows / get_group_limit(spark))),
        math.isqrt(rows),
    )


@dataclass(frozen=True)
class Sequences:
    """Chainable window operations, created by :func:`in_order`. ``rows`` returns the result."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE_COL)

    def with_column(self, name: str, value: Column) -> Self:
        """Add a column computed after the shuffle, for use in later window operations."""
        return replace(self, frame=self.frame.withColumn(name, value))

    def previous(self, offset: int = 1, /, **columns: str) -> Self:
        """Add each ``name=source`` column lagged by ``offset`` rows, or null if out of range."""
        window = self._window()
        lags = {
            name: F.lag(source, offset).over(window) for name, source in columns.items()
        }
        return replace(self, frame=self.frame.withColumns(lags))

    def first_of_each(self, *columns: str) -> Self:
        """Deduplicate consecutive rows on non-nullable ``columns``, keeping the first."""
        lag_cols = {f"_previous_{column}": column for column in columns}
        is_new = " OR ".join(
            f"NOT {lag_col} <=> {column}" for lag_col, column in lag_cols.items()
        )
        return replace(
            self, frame=self.previous(**lag_cols).frame.filter(is_new).drop(*lag_cols)
        )

    def running_max(self, name: str, value: Column) -> Self:
        """Add the running maximum of ``value`` through the current row, ignoring nulls."""
        return self._running(name, value, F.max, F.greatest)

    def running_sum(self, name: str, value: Column) -> Self:
        """Add the running sum of ``value`` through the current row, treating nulls as 0."""
        return self._running(
            name, F.zeroifnull(value), F.sum, lambda a, b: a + F.zeroifnull(b)
        )

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.running_sum(name, F.lit(1))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _running(
        self, name: str, value: Column, aggregate: Aggregate, _: Combine
    ) -> Self:
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self.with_column(name, aggregate(value).over(running_window))


class _SlicedSequences(Sequences):
    """Sequences in which the rows of skewed groups are tagged with a slice id."""

    def previous(self, offset: int = 1, /, **columns: str) -> Self:
        ranked_df = self.frame.withColumn("_rank", F.row_number().over(self._window()))
        values = F.struct(
            *(F.col(source).alias(name) for name, source in columns.items())
        )
        # Lags across slice boundaries only need the first and last `offset` rows of each slice.
        is_head = F.col("_rank") <= offset
        heads_df = (
            ranked_df.filter(F.isnotnull(_SLICE_COL))
            .withColumn(
                "_is_tail", F.lead(_SLICE_COL, offset).over(self._window()).isNull()
            )
            .filter(is_head | F.col("_is_tail"))
            .withColumn(
                "_carried", F.lag(values, offset).over(self._across_slices("_rank"))
            )
            .filter(is_head)
        )
        lagged_df = ranked_df.withColumn(
            "_within", F.lag(values, offset).over(self._window())
        )
        lags = {name: F.coalesce("_within", "_carried")[name] for name in columns}
        joined_df = self._with_carried(lagged_df, heads_df, "_rank").withColumns(lags)
        return replace(self, frame=joined_df.drop("_rank", "_within", "_carried"))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COL).orderBy(*self.order)

    def _running(
        self, name: str, value: Column, aggregate: Aggregate, combine: Combine
    ) -> Self:
        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        summary_df = (
            self.frame.filter(F.isnotnull(_SLICE_COL))
            .groupBy(*self.keys, _SLICE_COL)
            .agg(aggregate(value).alias("_of_slice"))
            .withColumn(
                "_carried", aggregate(F.col("_of_slice")).over(preceding_window)
            )
        )
        partial_df = super()._running(name, value, aggregate, combine).frame
        combined = combine(F.col(name), F.col("_carried"))
        joined_df = self._with_carried(partial_df, summary_df).withColumn(
            name, combined
        )
        return replace(self, frame=joined_df.drop("_carried"))

    def _across_slices(self, *tiebreakers: str) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COL, *tiebreakers)

    def _with_carried(
        self, rows: DataFrame, summary_df: DataFrame, *extra_keys: str
    ) -> DataFrame:
        keys = [*self.keys, _SLICE_COL, *extra_keys]
        return join_null_safe(
            rows, stage(summary_df.select(*keys, "_carried")), keys, "left"
        )
