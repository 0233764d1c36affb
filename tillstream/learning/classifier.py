"""Logistic regression helpers for training on one DataFrame and scoring another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, greatest, lit, log1p

from tillstream.session import materialize


def log_scale(value: Column | str) -> Column:
    """Apply a log1p transform to a count or amount, treating null and negative values as zero."""
    return log1p(greatest(value, lit(0)))


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression of `label` on non-null `features` and return a probability expression.

    The expression can score any DataFrame on which the features are defined. If `train_df` doesn't contain
    both classes, fitting is skipped and every row gets the Laplace-smoothed positive rate.
    """
    features_df = materialize(
        train_df.select(
            array(*features).cast("array<double>").alias("x"), label.alias("y")
        )
    )
    row_count, positive_count = features_df.agg(count("*"), count_if("y")).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    vectorized_df = features_df.select(
        array_to_vector(col("x")).alias("features"),
        col("y").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(vectorized_df)
    margin = sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-margin))
