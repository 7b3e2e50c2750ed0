"""Select candidate matches so that a journey's position along its path never decreases."""

from bisect import bisect_right
from collections.abc import Sequence
from math import isclose

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINDOW_STEPS = 4000
_CONTEXT_STEPS = 1000


def select_monotonic_matches(
    candidates: DataFrame, keys: Sequence[str], step_col: str, position_col: str
) -> DataFrame:
    """Select the rows per journey that maximise total ``fit`` with non-decreasing ``position_col``.

    ``step_col`` numbers a journey's steps, and at most one row is kept per step. Long journeys are
    processed in overlapping windows that include context steps on both sides. Window boundaries
    depend only on the step numbers, so the result is the same on any cluster.
    """

    @F.pandas_udf("array<int>")
    def select_indexes(positions: pd.Series, fit_scores: pd.Series) -> pd.Series:
        pairs = zip(positions, fit_scores, strict=True)
        return pd.Series(
            [find_max_weight_subsequence(a.tolist(), b.tolist()) for a, b in pairs]
        )

    window_bounds = (
        F.expr(f"({step_col} {sign} {_CONTEXT_STEPS}) DIV {_WINDOW_STEPS}")
        for sign in "-+"
    )
    value_cols = [name for name in candidates.columns if name not in (*keys, step_col)]
    # Sort each step's candidates by descending position, so that a non-decreasing subsequence
    # cannot include two positions for the same step.
    candidate = F.struct(
        step_col, (-F.col(position_col).cast("double")).alias("backwards"), *value_cols
    )
    return (
        candidates.withColumn("window", F.explode(F.sequence(*window_bounds)))
        .groupBy(*keys, "window")
        .agg(F.sort_array(F.collect_list(candidate)).alias("candidates"))
        .withColumn(
            "chosen", select_indexes(f"candidates.{position_col}", "candidates.fit")
        )
        .selectExpr(
            *keys, "window", "inline(transform(chosen, index -> candidates[index]))"
        )
        .where(f"{step_col} DIV {_WINDOW_STEPS} = window")
        .select(*candidates.columns)
    )


def find_max_weight_subsequence(
    positions: Sequence[float], weights: Sequence[float]
) -> list[int]:
    """Return the indexes of the maximum-weight non-decreasing subsequence of ``positions``.

    Consecutive duplicates, such as matches to both segments at a shared vertex, count once.
    """
    # Track the Pareto frontier of subsequences: total weight increases with end position.
    end_positions = []
    total_weights = []
    end_indexes = []
    predecessors = {}
    for index, (position, weight) in enumerate(zip(positions, weights, strict=True)):
        if (
            index
            and isclose(position, positions[index - 1])
            and isclose(weight, weights[index - 1])
        ):
            continue
        insert_at = bisect_right(end_positions, position)
        total_weight = weight + (total_weights[insert_at - 1] if insert_at else 0.0)
        predecessors[index] = end_indexes[insert_at - 1] if insert_at else None
        dominated = slice(insert_at, bisect_right(total_weights, total_weight))
        end_positions[dominated], total_weights[dominated], end_indexes[dominated] = (
            [position],
            [total_weight],
            [index],
        )
    subsequence = end_indexes[-1:]
    while subsequence and predecessors[subsequence[-1]] is not None:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
