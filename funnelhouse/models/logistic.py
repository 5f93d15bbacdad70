"""Logistic regression with features defined as column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.session import materialise

# Numeric or boolean expressions keyed by feature name; nulls are treated as 0.
Features = Mapping[str, Column]

# Round weights so that scores do not depend on task completion order.
WEIGHT_DECIMALS = 5


def _as_number(feature: Column) -> Column:
    return F.zeroifnull(feature.cast("double"))


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Features,
        label: Column,
        penalty: float = 1.0,
    ) -> LogisticModel:
        """Fit with MLlib. ``penalty`` is the L2 prior's precision, whose effect shrinks as the training set grows.

        Identical examples are aggregated into weighted rows, so with coarse features each iteration scans few rows.
        If either class is absent, return an intercept-only model that predicts the smoothed base rate.
        """
        vector = F.array(*map(_as_number, features.values())).alias("vector")
        weighted_examples = materialise(
            examples.groupBy(vector, label.cast("int").alias("label")).count(),
            "examples",
        )
        class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            return cls(
                math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)),
                {},
            )

        model = LogisticRegression(
            weightCol="count",
            regParam=penalty / sum(class_counts.values()),
            standardization=False,
            maxIter=50,
        ).fit(weighted_examples.withColumn("features", array_to_vector("vector")))
        weights = [
            round(float(weight), WEIGHT_DECIMALS)
            for weight in model.coefficients.toArray()
        ]
        return cls(
            round(model.intercept, WEIGHT_DECIMALS), dict(zip(features, weights))
        )

    def probability(self, features: Features, offset: Column | float = 0.0) -> Column:
        """Return the probability as a streaming-compatible column expression. ``offset`` is added to the log odds."""
        terms = (
            _as_number(features[name]) * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept) + offset)))
