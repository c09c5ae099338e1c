"""Helpers for using MLlib linear models with column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import array, lit

# Round coefficients to this precision so results do not depend on task completion order.
_DECIMALS = 6


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the ``features`` vector column that MLlib trains on."""
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def linear_score(
    model: GeneralizedLinearRegressionModel, features: Sequence[Column]
) -> Column:
    """Return a fitted model's linear predictor as an expression, avoiding a vector per row."""
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, lit(round(model.intercept, _DECIMALS)))
