"""Regression models fitted on pre-aggregated groups of similar rows (cells) instead of on individual rows.

A single aggregation reduces the input to a small weighted table, so MLlib's iterations never rescan
the source data. The fitted model is returned as a plain column expression.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, exp, expr, lit, nvl, raise_error

from mirante.workspace import materialize

# A small ridge penalty keeps the fit well defined when features are collinear or always zero.
REG_PARAM = 0.005


@dataclass(frozen=True)
class FeatureSpec:
    """The feature columns of a regression.

    ``categories`` are one-hot encoded over their listed codes; null and unlisted codes encode as all zeros.
    ``quantities`` are numeric features, with null treated as 0. Rows are grouped by the categories and by ``bands``,
    which should bucket each numeric feature into a few ranges, since only its mean per group is kept.
    """

    categories: Mapping[str, Iterable[int]]
    quantities: Sequence[str] = ()
    bands: Sequence[str] = ()

    @property
    def terms(self) -> list[str]:
        indicators = [
            f"double({name} <=> {code})"
            for name, codes in self.categories.items()
            for code in codes
        ]
        return indicators + [f"nvl({name}, 0D)" for name in self.quantities]

    def cells(self, df: DataFrame, label: Column, by_label: bool = False) -> DataFrame:
        aggregated_df = df.groupBy(
            *self.categories, *self.bands, *([label] if by_label else [])
        ).agg(
            count("*").alias("weight"),
            avg(label.cast("double")).alias("label"),
            *(avg(nvl(name, lit(0))).alias(name) for name in self.quantities),
        )
        return materialize(
            aggregated_df.selectExpr(
                "weight", "label", f"array({', '.join(self.terms)}) AS terms"
            ),
            "cells",
        )

    def fitted(
        self, estimator: LinearRegression | LogisticRegression, cells_df: DataFrame
    ) -> Column:
        model = estimator.fit(cells_df.withColumn("features", array_to_vector("terms")))
        weighted_terms = (
            f"{float(coef)}D * {term}"
            for coef, term in zip(model.coefficients, self.terms)
            if coef
        )
        return expr(" + ".join([f"{model.intercept}D", *weighted_terms]))


def _raise_untrained_error() -> Column:
    """Return a column that raises when evaluated, so that without training data only an empty result succeeds."""
    return raise_error("There are no rows to learn from.").cast("double")


def fit_linear_regression(
    df: DataFrame, feature_spec: FeatureSpec, label: Column
) -> Column:
    """Fit a linear regression and return a column expression that predicts ``label``."""
    cells_df = feature_spec.cells(df, label)
    if cells_df.isEmpty():
        return _raise_untrained_error()
    return feature_spec.fitted(
        LinearRegression(weightCol="weight", regParam=REG_PARAM, solver="normal"),
        cells_df,
    )


def fit_logistic_regression(
    df: DataFrame, feature_spec: FeatureSpec, label: Column
) -> Column:
    """Fit a logistic regression and return a column expression for the probability that ``label`` is true."""
    cells_df = feature_spec.cells(df, label, by_label=True)
    min_label, max_label = cells_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return _raise_untrained_error() if min_label is None else lit(min_label)
    return 1 / (
        1
        + exp(
            -feature_spec.fitted(
                LogisticRegression(weightCol="weight", regParam=REG_PARAM, tol=1e-4),
                cells_df,
            )
        )
    )
