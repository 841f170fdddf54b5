"""Shared helpers for the train/holdout split and for fitting linear models."""

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, right

# Rows whose id ends in one of these are excluded from training (3/16 of hexadecimal ids).
HELD_OUT_ID_SUFFIXES = ("0", "1", "2")


def is_held_out(id_column: str) -> Column:
    """Return whether a row is held out. Uses only the id, so the split is stable as data grows."""
    return right(id_column, lit(1)).isin(*HELD_OUT_ID_SUFFIXES)


def clamp(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp ``value`` between ``lower`` and ``upper``. Null maps to ``upper``."""
    return greatest(least(value, lit(upper)), lit(lower))


def fit_linear(estimator: Estimator, df: DataFrame) -> Column:
    """Fit a linear MLlib model to the rows that have a ``label``, and return its linear score.

    ``features`` is an array of doubles. The score is a native column expression, so prediction
    stays in whole-stage codegen and the model is not serialised to the executors.
    """
    labelled = df.where(col("label").isNotNull())
    features = col("features")
    model = estimator.fit(
        labelled.select("label", array_to_vector(features).alias("features"))
    )
    weights = model.coefficients.toArray().tolist()
    terms = (features[i] * weight for i, weight in enumerate(weights))
    return sum(terms, lit(model.intercept))
