"""Regression on smoothed historical group means (target encoding).

A network has far too many stops and segments to give each a coefficient. Their statistics are
stored in tables of group totals instead, and joined to the examples. MLlib then fits only a few
weights, regardless of network size.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.scale.concurrent import run_concurrently
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import COMPACT_WRITE_OPTIONS, stage, stage_if_large

FittedModel = Callable[[str], DataFrame]
"""Looks up a fitted model's tables by name, like the ``read`` method of a stored table set."""

_OVERALL = "overall"
_PARAMETERS = "parameters"
_INTERCEPT = "intercept"
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class FeatureGroup:
    """A grouping of examples. Features refer to the group mean of column ``c`` as ``<name>_c``.

    Attributes:
        prior_rows: The smoothing weight of the prior mean, as a number of examples.
        within: The name of an earlier grouping that provides the prior mean.
    """

    name: str
    keys: tuple[str, ...]
    prior_rows: float
    within: str = _OVERALL


@dataclass(frozen=True)
class RegressionSpec:
    """The specification of a linear or logistic regression model.

    Attributes:
        label: The numeric column to predict; 0 or 1 for a logistic model.
        averaged: The columns to average per group, including the label.
        features: Named SQL expressions over an example's columns and its group means.
    """

    label: str
    averaged: tuple[str, ...]
    groupings: tuple[FeatureGroup, ...]
    features: Mapping[str, str]
    is_logistic: bool = False

    def fit(self, examples: DataFrame) -> dict[str, DataFrame]:
        """Fit the model and return its tables: each grouping's totals, and ``parameters``.

        ``examples`` is read several times and should be staged. If it is empty, all weights are 0.
        """
        spark = examples.sparkSession
        overall_means, *totals = run_concurrently(
            spark,
            examples.agg(
                *(F.avg(c).alias(f"{_OVERALL}_{c}") for c in self.averaged)
            ).first,
            *(
                partial(stage, self._totals(examples, group))
                for group in self.groupings
            ),
        )
        tables = {
            g.name: table for g, table in zip(self.groupings, totals, strict=True)
        }
        params = {
            name: mean
            for name, mean in overall_means.asDict().items()
            if mean is not None
        }
        if params:
            encoded = self._with_averages(
                examples, tables.__getitem__, params, in_totals=True
            )
            params |= self._weights(encoded)
        param_table = pa.table({"name": list(params), "value": list(params.values())})
        return tables | {
            _PARAMETERS: spark.createDataFrame(param_table, "name string, value double")
        }

    def predict(self, model: FittedModel, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's prediction as ``output_col``. The averaged columns are not required."""
        params = dict(model(_PARAMETERS).collect())
        terms = (
            F.expr(sql) * params.get(name, 0.0) for name, sql in self.features.items()
        )
        score = sum(terms, F.lit(params.get(_INTERCEPT, 0.0)))
        prediction = 1 / (1 + F.exp(-score)) if self.is_logistic else score
        encoded = self._with_averages(df, model, params, in_totals=False)
        return encoded.select(*df.columns, prediction.alias(output_col))

    def _totals(self, examples: DataFrame, group: FeatureGroup) -> DataFrame:
        sums = (F.sum(column).alias(f"total_{column}") for column in self.averaged)
        return examples.groupBy(*group.keys).agg(F.count("*").alias("examples"), *sums)

    def _with_averages(
        self,
        df: DataFrame,
        model: FittedModel,
        params: Mapping[str, float],
        in_totals: bool,
    ) -> DataFrame:
        """Add smoothed group means, using leave-one-out means if the rows are ``in_totals``."""
        overall_cols = (f"{_OVERALL}_{column}" for column in self.averaged)
        df = df.withColumns(
            {name: F.lit(params.get(name, 0.0)) for name in overall_cols}
        )
        example_count = F.zeroifnull("examples") - int(in_totals)
        for group in self.groupings:
            means = []
            for column in self.averaged:
                total = F.zeroifnull(f"total_{column}") - (
                    F.col(column) if in_totals else 0
                )
                prior = F.col(f"{group.within}_{column}") * group.prior_rows
                mean = (total + prior) / (example_count + group.prior_rows)
                means.append(mean.alias(f"{group.name}_{column}"))
            joined = join_null_safe(df, model(group.name), group.keys, "left")
            df = joined.select(*df.columns, *means)
        return df

    def _weights(self, encoded: DataFrame) -> dict[str, float]:
        label = F.col(self.label).cast("double").alias("label")
        feature_cols = (F.expr(sql).alias(name) for name, sql in self.features.items())
        # MLlib evaluates its input three times, so stage it to avoid recomputing the joins.
        training_data = stage_if_large(
            encoded.select(label, *feature_cols), COMPACT_WRITE_OPTIONS
        )
        features = array_to_vector(F.array(*self.features)).alias("features")
        vectors = training_data.select("label", features)
        # A leave-one-out mean shifts slightly away from the example's own label. Standardising
        # the features would let the model amplify this target leakage.
        estimator = LogisticRegression if self.is_logistic else LinearRegression
        model = estimator(regParam=_RIDGE_PENALTY, tol=1e-4, standardization=False).fit(
            vectors
        )
        weights = zip(self.features, model.coefficients.toArray().tolist(), strict=True)
        return {_INTERCEPT: model.intercept, **dict(weights)}
