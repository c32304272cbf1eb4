"""Generalised linear models, fitted by MLlib on weighted cells and applied as column expressions.

A cell aggregates `weight` observations with identical features, and `label` is their mean outcome.
Features are SQL expressions, which must also be valid on the rows being scored.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

from membermix.functions.numbers import clamp
from membermix.runtime import checkpoint_eagerly

_FIT_OPTIONS = {"weightCol": "weight", "regParam": 1e-3, "tol": 1e-4}

# Keeps predictions finite, and probabilities strictly between 0 and 1.
_LINEAR_PREDICTOR_LIMIT = 12.0


def fit_logistic(cells: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression to the cells' success rates and return the predicted probability."""
    # LogisticRegression's line search converges even if one cell's weight dominates, whereas the
    # IRLS solver in GeneralizedLinearRegression can diverge. It requires binary labels.
    binary_outcomes = _build_training_data(cells, features).selectExpr(
        "features",
        "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)",
    )
    return 1 / (
        1
        + exp(
            -_fit_linear_predictor(
                LogisticRegression(**_FIT_OPTIONS), binary_outcomes, features
            )
        )
    )


def fit_poisson(cells: DataFrame, features: Sequence[str]) -> Column:
    """Fit a Poisson regression to the cells' non-negative means and return the predicted mean."""
    estimator = GeneralizedLinearRegression(family="poisson", **_FIT_OPTIONS)
    return exp(
        _fit_linear_predictor(
            estimator, _build_training_data(cells, features), features
        )
    )


def _build_training_data(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    terms = ", ".join(f"double({feature})" for feature in features)
    observations = cells.selectExpr(
        f"array({terms}) AS terms", "double(label)", "double(weight)"
    )
    # A low-weight neutral pseudo-observation keeps the fit defined on empty or single-class input.
    prior = cells.sparkSession.sql(
        f"SELECT array_repeat(0D, {len(features)}), 0.5D, 0.01D"
    )
    return checkpoint_eagerly(observations.union(prior)).withColumn(
        "features", array_to_vector("terms")
    )


def _fit_linear_predictor(
    estimator: Estimator, training_data: DataFrame, features: Sequence[str]
) -> Column:
    model = estimator.fit(training_data)
    # Round the coefficients, since their last digits vary with task completion order.
    terms = [
        f"{coefficient:.6f}D * ({feature})"
        for coefficient, feature in zip(model.coefficients, features)
    ]
    predictor = expr(" + ".join([f"{model.intercept:.6f}D", *terms]))
    return clamp(predictor, -_LINEAR_PREDICTOR_LIMIT, _LINEAR_PREDICTOR_LIMIT)
