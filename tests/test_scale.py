"""Tests for the skew-handling utilities, checked against brute-force results."""

from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.scale import percentiles
from kerbwatch.scale.concurrent import run_concurrently
from kerbwatch.scale.crowding import find_skewed_groups
from kerbwatch.scale.percentiles import summarise
from kerbwatch.scale.scratch import scratch_scope, get_checkpoint_dir, stage
from kerbwatch.scale.sequences import in_order
from kerbwatch.scale.sizes import GROUP_LIMIT_SETTING, get_group_limit
from tests.support.compare import collect_by_key, values
from tests.support.faults import fail_first_attempt


def make_grouped_values(
    spark: SparkSession, groups: Mapping[str | None, Sequence]
) -> DataFrame:
    rows = [{"key": key, "x": x} for key, group in groups.items() for x in group]
    return spark.createDataFrame(pa.Table.from_pylist(rows), "key string, x double")


def test_percentiles_are_exact_across_distributions(any_spark):
    rng = np.random.default_rng(0)
    groups = {
        None: rng.normal(size=301).tolist(),
        "tight": (37.3 + rng.random(500) * 1e-7).tolist(),
        "far apart": [*(-1e9 + rng.random(50)), *(1e9 + rng.random(50))],
        "ties": [0.0] * 70 + [-0.0] * 5 + [3.0] * 25,
        "few": [1.0, 2.0, None, 10.0],
        "no values": [None] * 30,
    }
    quantiles = {"least": 0.0, "p15": 0.15, "median": 0.5, "p75": 0.75, "most": 1.0}
    percentile_specs = {name: ("x", quantile) for name, quantile in quantiles.items()}

    rows = summarise(
        make_grouped_values(any_spark, groups),
        ["key"],
        F.count("*"),
        **percentile_specs,
    ).collect()

    assert {row.key: row[1] for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for row in rows:
        non_null_values = [x for x in groups[row.key] if x is not None]
        for name, quantile in quantiles.items():
            expected = (
                np.quantile(non_null_values, quantile) if non_null_values else None
            )
            assert row[name] == pytest.approx(
                expected, abs=1e-15 * max(non_null_values, default=0)
            )


def test_weighted_percentile_treats_weights_as_frequencies(any_spark):
    df = make_grouped_values(any_spark, {"k": [37.3 + n * 1e-6 for n in range(1, 41)]})
    weighted_df = df.withColumn("n", F.expr("bigint(round((x - 37.3) * 1e6))"))
    (row,) = summarise(weighted_df, ["key"], weight="n", p15=("x", 0.15)).collect()
    assert row.p15 == np.quantile(
        [x for _, x, n in weighted_df.collect() for _ in range(n)], 0.15
    )


def test_percentile_bands_are_narrowed_to_group_limit(cramped_spark):
    narrow_range_df = make_grouped_values(
        cramped_spark, {"k": [37.3 + n * 1e-12 for n in range(2000)]}
    )
    aggregator = percentiles._PercentileAggregator(["key"], [], {"median": ("x", 0.5)})
    (band,) = aggregator.narrow_bands(narrow_range_df).collect()
    assert band["_rows"] <= get_group_limit(cramped_spark)


def test_window_operations_match_brute_force(any_spark):
    rng = Random(0)
    groups = {
        "hot": [float(rng.randrange(90)) for _ in range(200)],
        None: [5.0] * 100 + [7.0, 1.0],
        "small": [2.0, 1.0, 2.0],
    }
    result_df = (
        in_order(make_grouped_values(any_spark, groups), ["key"], ["x"])
        .first_of_each("x")
        .previous(before="x")
        .numbered("n")
        .running_sum("total", F.col("x"))
        .running_max("last_seventh", F.expr("IF(x % 7 = 0, x, NULL)"))
        .rows
    )

    expected = Counter()
    for key, group in groups.items():
        xs = sorted(set(group))
        for n, x in enumerate(xs, 1):
            max_multiple_of_7 = max((y for y in xs[:n] if y % 7 == 0), default=None)
            expected[
                key, x, xs[n - 2] if n > 1 else None, n, sum(xs[:n]), max_multiple_of_7
            ] += 1
    assert Counter(map(tuple, result_df.collect())) == expected


def test_skewed_group_of_identical_rows_is_split_into_slices(cramped_spark):
    sliced_df = in_order(
        make_grouped_values(cramped_spark, {"k": [1.0] * 400}), ["key"], ["x"]
    ).frame
    assert max(values(sliced_df.groupBy("_slice").count(), "count")) <= 50


def test_task_retries_do_not_drop_or_duplicate_rows_in_sliced_group(cramped_spark):
    df = fail_first_attempt(
        cramped_spark.range(0, 200, 1, 2).selectExpr("'k' AS key", "id % 2 AS x")
    )
    numbered_df = in_order(df, ["key"], ["x"]).numbered("n").rows
    assert values(numbered_df, "n", "x") == [(n, int(n > 100)) for n in range(1, 201)]


def test_skewed_groups_are_detected_by_sampling(spark):
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "10000")
    df = session.range(300_000).selectExpr("IF(id % 3 = 0, NULL, id % 1000) AS key")
    estimated_sizes = collect_by_key(
        find_skewed_groups(df, ["key"]), "key", "group_rows"
    )
    assert estimated_sizes == {None: pytest.approx(100_000, rel=0.1)}
    assert find_skewed_groups(df.dropna(), ["key"]) is None


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    def staged_file_exists(staged_df: DataFrame) -> bool:
        return Path(staged_df.inputFiles()[0].removeprefix("file:")).exists()

    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
        assert staged_file_exists(scoped_df)
    assert staged_file_exists(unscoped_df) and not staged_file_exists(scoped_df)
    assert spark.conf.get("spark.checkpoint.dir") in unscoped_df.inputFiles()[0]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
