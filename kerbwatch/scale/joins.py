"""Join helpers that handle skewed keys and tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.scale.scratch import stage
from kerbwatch.scale.sizes import is_small


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, where null keys match as they do in ``groupBy``.

    Use it to join an aggregate back to its source rows even when keys are never null. A plain join
    would reuse the aggregate's partitioning, which prevents adaptive query execution (AQE) from
    splitting skewed keys. This join shuffles on its own expressions, so AQE can split them.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    )
    return joined_df.drop(*key_aliases.values())


def stage_lookup(lookup_df: DataFrame) -> DataFrame:
    """Stage a lookup table so that its actual size determines the join strategy.

    Size estimates for joined and exploded DataFrames can lead Spark to broadcast the larger side.
    """
    staged_df = stage(lookup_df)
    return staged_df if is_small(staged_df) else staged_df.hint("merge")
