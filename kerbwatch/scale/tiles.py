"""Fragment-and-replicate many-to-many joins that process pairs in the task that produces them.

Rows are paired only within their ``block``. A block with too many pairs for one task is split into
a square grid of tiles. Each left row is replicated across one grid row and each right row across
one grid column, so every pair occurs exactly once. Only the replicas are shuffled, never the pairs.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.scale.colocation import estimate_task_count
from kerbwatch.scale.scratch import stage
from kerbwatch.scale.sizes import get_group_limit
from kerbwatch.session import preferring

TILE_KEYS = ("block", "tile_row", "tile_column")


def partition_by_tile(
    left_df: DataFrame,
    left_keys: Sequence[str],
    right_df: DataFrame,
    right_keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides by ``TILE_KEYS``. On each side, rows with equal keys stay together.

    The ``pairs`` column holds each left row's pair count. ``left_df`` is read twice, so it should
    be a scan or a staged DataFrame.
    """
    spark = left_df.sparkSession
    block_sizes = stage(left_df.groupBy("block").agg(F.sum("pairs").alias("pairs")))
    num_tasks = estimate_task_count(
        spark, block_sizes.agg(F.sum("pairs")).first()[0] or 0
    )
    grid_size = F.ceil(F.sqrt(F.col("pairs") / get_group_limit(spark))).alias("_side")

    def replicate(
        df: DataFrame, keys: Sequence[str], hash_col: str, replica_col: str
    ) -> DataFrame:
        return (
            df.join(block_sizes.select("block", grid_size), "block")
            .withColumn(hash_col, F.pmod(F.xxhash64(*keys), "_side"))
            .withColumn(replica_col, F.expr("explode(sequence(0L, _side - 1))"))
            .drop("_side")
            .repartition(num_tasks, *TILE_KEYS)
        )

    _, row, column = TILE_KEYS
    return replicate(left_df.drop("pairs"), left_keys, row, column), replicate(
        right_df, right_keys, column, row
    )


def allow_copartitioned_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which joins on ``TILE_KEYS`` plus extra keys avoid another shuffle."""
    return preferring(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")
