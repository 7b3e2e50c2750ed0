"""Detect skewed groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.scale.scratch import stage
from kerbwatch.scale.sizes import get_group_limit, is_small

_MAX_BROADCAST_KEYS = 10_000
# Expected sample size for a group at the limit, which gives a relative error of about 7%.
_SAMPLE_ROWS_AT_LIMIT = 200


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys and estimated ``group_rows`` of groups over the limit, or None if none are.

    Sizes are estimated from a sample of the keys, as in Spark's range partitioning. The estimate
    only selects a strategy: either way callers process every row and return the same result.
    This takes an extra pass over ``df``, so it should be a scan or a staged DataFrame.
    """
    if is_small(df):
        return None
    spark = df.sparkSession
    limit = get_group_limit(spark)
    sample_fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / limit)
    skewed_groups = (
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / sample_fraction).alias("group_rows"))
        .filter(F.col("group_rows") > limit)
    )
    collected_groups = skewed_groups.limit(_MAX_BROADCAST_KEYS + 1).toArrow()
    if collected_groups.num_rows == 0:
        return None
    if collected_groups.num_rows <= _MAX_BROADCAST_KEYS:
        return F.broadcast(
            spark.createDataFrame(collected_groups, skewed_groups.schema)
        )
    return stage(skewed_groups)


def count_and_detect_skew(df: DataFrame, key: str) -> tuple[int, bool]:
    """Return the exact row count and a skew flag in one pass. See :func:`find_skewed_groups`."""
    limit = get_group_limit(df.sparkSession)
    sample_fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / limit)
    is_sampled = F.col("_is_sampled")
    # Count all unsampled rows as one group to keep the shuffle small.
    row_count, max_sampled_count = (
        df.select(key, (F.rand(seed=0) < sample_fraction).alias("_is_sampled"))
        .groupBy(is_sampled, F.when(is_sampled, F.col(key)))
        .count()
        .agg(F.sum("count"), F.max(F.when(is_sampled, F.col("count"))))
        .first()
    )
    return row_count or 0, (max_sampled_count or 0) / sample_fraction > limit
