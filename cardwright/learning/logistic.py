"""Logistic regression stored as a scorecard: a table with one weight per feature.

This keeps the model auditable and lets scoring run as a plain column expression.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    least,
    lit,
    log,
    struct,
)

from cardwright.plans.basics import create_lookup_table, materialize

INTERCEPT = "(intercept)"
MAX_ITERATIONS = 100


def to_feature_struct(features: Mapping[str, Column]) -> Column:
    """Build a ``features`` struct of doubles. Booleans become 1 or 0, and nulls become 0."""
    feature_cols = (
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in features.items()
    )
    return struct(*feature_cols).alias("features")


def fit_scorecard(examples: DataFrame, label_col: str, reg_param: float) -> DataFrame:
    """Fit a logistic regression on ``features`` and a boolean label, and return ``(feature, weight)`` rows.

    Empty or single-class input produces an intercept-only scorecard that predicts the smoothed base rate.
    """
    feature_names = examples.schema["features"].dataType.names
    vector = array_to_vector(array(*(col("features")[name] for name in feature_names)))
    training = materialize(
        examples.select(
            vector.alias("features"), col(label_col).cast("double").alias("label")
        )
    )
    positives = count_if(col("label") == 1)
    negatives = count_if(col("label") == 0)
    smoothed_odds = (positives + 1) / (negatives + 1)
    has_both_classes, log_odds = training.agg(
        least(positives, negatives) > 0, log(smoothed_odds)
    ).first()
    weights = {INTERCEPT: log_odds}
    if has_both_classes:
        model = LogisticRegression(regParam=reg_param, maxIter=MAX_ITERATIONS).fit(
            training
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_names, model.coefficients.toArray().tolist())),
        }
    return create_lookup_table(examples.sparkSession, weights, "feature", "weight")


def predict_probability(scorecard: DataFrame) -> Column:
    """Return a column expression that applies the scorecard to ``features`` to predict a probability."""
    weights = dict(sorted(scorecard.collect()))
    log_odds = lit(weights.pop(INTERCEPT))
    for name, weight in weights.items():
        log_odds = log_odds + weight * col("features")[name]
    return 1 / (1 + exp(-log_odds))
