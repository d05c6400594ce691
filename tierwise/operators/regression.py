"""Generalised linear models, trained with MLlib and applied as plain SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from math import log
from typing import ClassVar

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.sources import files
from tierwise.sources.scratch import cached

# The L2 penalty is divided by the row count, so it keeps weights finite on small datasets and vanishes on large ones.
_RIDGE = 0.005

# Partial sums are merged in arbitrary order, adding floating-point noise. Rounding makes the weights reproducible.
_WEIGHT_DECIMALS = 6

# Keeps the link function finite when the mean label is at the boundary of its range.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """Base class for generalised linear models. ``weights`` maps feature SQL expressions to link-scale coefficients."""

    intercept: float
    weights: Mapping[str, float]

    family: ClassVar[str]
    file_name: ClassVar[str]
    mean_sql: ClassVar[str]

    @staticmethod
    def link(mean: float) -> float:
        """Apply the link function, mapping ``mean`` to the linear predictor."""
        raise NotImplementedError

    @classmethod
    def fit(cls, df: DataFrame, label: str, features: Sequence[str]) -> LinearModel:
        """Fit by iteratively reweighted least squares (IRLS), which takes a few passes over the data.

        ``label`` and ``features`` are SQL expressions. A constant label yields an intercept-only model.
        """
        with cached(build_training_set(df, label, features)) as training_df:
            stat_exprs = (
                "count(*)",
                "coalesce(avg(label), 0)",
                "min(label) <=> max(label)",
            )
            n_rows, label_mean, is_constant = training_df.selectExpr(
                *stat_exprs
            ).first()
            if is_constant:
                return cls(round(cls.link(label_mean), _WEIGHT_DECIMALS), {})
            reg_param = _RIDGE / n_rows
            glr = GeneralizedLinearRegression(
                family=cls.family, weightCol="weight", regParam=reg_param, tol=1e-5
            )
            # A uniform sample weight leaves the optimum unchanged but initializes the solver near the mean.
            model = glr.fit(training_df.withColumn("weight", sf.lit(1 / label_mean)))
        intercept, *weights = (
            round(float(w), _WEIGHT_DECIMALS)
            for w in (model.intercept, *model.coefficients)
        )
        return cls(intercept, dict(zip(features, weights)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearModel:
        """Load the model from ``model_dir``."""
        return cls(**json.loads(files.read_text(spark, f"{model_dir}/{cls.file_name}")))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any previous version."""
        files.write_text(
            spark, f"{model_dir}/{self.file_name}", json.dumps(asdict(self), indent=2)
        )

    def prediction(self) -> Column:
        """Return the prediction expression. The input must contain every column referenced by the features."""
        terms = [
            f"{weight!r}D * double({feature})"
            for feature, weight in self.weights.items()
        ]
        return sf.expr(
            self.mean_sql.format(" + ".join([f"{self.intercept!r}D", *terms]))
        )


class LogisticModel(LinearModel):
    """Logistic regression model for predicting probabilities."""

    family, file_name, mean_sql = (
        "binomial",
        "logistic_model.json",
        "1 / (1 + exp(-({})))",
    )

    @staticmethod
    def link(mean: float) -> float:
        return log((mean + _EPSILON) / (1 - mean + _EPSILON))


class CountModel(LinearModel):
    """Poisson regression model for predicting event counts."""

    family, file_name, mean_sql = "poisson", "count_model.json", "exp({})"

    @staticmethod
    def link(mean: float) -> float:
        return log(mean + _EPSILON)


def build_training_set(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Build the MLlib ``label`` and ``features`` columns from SQL expressions."""
    feature_array = sf.expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    return df.select(
        sf.expr(f"double({label}) AS label"),
        array_to_vector(feature_array).alias("features"),
    )
