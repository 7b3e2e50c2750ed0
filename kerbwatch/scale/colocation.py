"""Share one shuffle across a chain of aggregations, windows and joins with a common key.

Repartitioning by that key sends each group to a single task. If the key is skewed, each step
instead shuffles by its own finer-grained keys. The results are the same either way.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.scale.crowding import count_and_detect_skew
from kerbwatch.scale.scratch import stage_if_large
from kerbwatch.scale.sequences import Sequences, in_order
from kerbwatch.scale.sizes import DEFAULT_GROUP_LIMIT, get_group_limit, is_small

# A colocated join compares each row with every row sharing its partition key in the other table.
_MAX_COMPARED_ROWS = 1000


@dataclass(frozen=True)
class Colocation:
    """Operations on rows partitioned by ``key`` via :meth:`dealt`, when ``tasks`` is set."""

    key: str
    tasks: int | None = None
    is_dealt: bool = False

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by ``key``, unless colocation is disabled or already applied."""
        return (
            df.repartition(self.tasks, self.key)
            if self.tasks and not self.is_dealt
            else df
        )

    def continued(self) -> Self:
        """Return a copy that skips the shuffle, for rows already partitioned by earlier steps."""
        return replace(self, is_dealt=True)

    def dealt_in_order(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        copies_matter: bool = True,
    ) -> Sequences:
        """Like :func:`in_order`, for the first step on a scan or a staged DataFrame."""
        sequence_factory = self.in_order if self.tasks else in_order
        return sequence_factory(self.dealt(df), keys, order, copies_matter)

    def in_order(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        copies_matter: bool = True,
    ) -> Sequences:
        """Like :func:`in_order`, for a later step whose input may be expensive to recompute."""
        if self.tasks:
            return Sequences(df, tuple(keys), tuple(order))
        return in_order(stage_if_large(df), keys, order, copies_matter)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform an inner or left equi-join without reshuffling colocated rows."""
        if not self.tasks:
            return df.join(lookup_df, list(keys), how)
        key_aliases = {key: f"_their_{key}" for key in keys}
        # Use range predicates for the other keys: Spark reshuffles both sides by all equality keys.
        condition = " AND ".join(
            (
                f"{key} = {alias}"
                if key == self.key
                else f"{key} >= {alias} AND {key} <= {alias}"
            )
            for key, alias in key_aliases.items()
        )
        joined_df = df.join(
            lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
        )
        return joined_df.drop(*key_aliases.values())


def colocate(df: DataFrame, key: str, lookup_df: DataFrame | None = None) -> Colocation:
    """Choose a partitioning strategy for ``df``, allowing for an optional join to ``lookup_df``.

    This reads both inputs, so they should be scans or staged DataFrames. Small ``df`` is skipped.
    """
    if is_small(df):
        return Colocation(key)
    row_count, is_skewed = count_and_detect_skew(df, key)
    if is_skewed:
        return Colocation(key)
    if lookup_df is not None:
        lookup_count, max_per_key = (
            lookup_df.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
        )
        if (max_per_key or 0) > _MAX_COMPARED_ROWS:
            return Colocation(key)
        row_count += lookup_count or 0
    return Colocation(key, estimate_task_count(df.sparkSession, row_count))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Scale the task count with row count to avoid spills, as each task holds several sorts."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_tasks = max(shuffle_partitions, math.ceil(row_count / DEFAULT_GROUP_LIMIT))
    num_tasks = min(math.ceil(row_count / get_group_limit(spark)), max_tasks)
    return max(num_tasks, spark.sparkContext.defaultParallelism)
