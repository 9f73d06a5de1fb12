"""Logistic regression, trained with MLlib and scored with a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.reshape import create_literal_df

INTERCEPT = "intercept"


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit a logistic regression and return a `weight` for each `term`: the numeric features and the intercept.

    Two low-weight synthetic examples, one per class, keep the coefficients finite when the training
    data has only one class or is empty.
    """
    train_df = examples.select(
        F.array(*feature_cols).cast("array<double>"),
        F.col(label_col).cast("double"),
        F.lit(1.0),
    )
    zeros = [0.0] * len(feature_cols)
    schema = "features array<double>, label double, weight double"
    synthetic_df = create_literal_df(
        examples.sparkSession, [(zeros, 0.0, 0.01), (zeros, 1.0, 0.01)], schema
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.01, tol=1e-4
    )
    model = estimator.fit(
        synthetic_df.union(train_df).withColumn(
            "features", array_to_vector(F.col("features"))
        )
    )
    weights = [
        (INTERCEPT, model.intercept),
        *zip(feature_cols, model.coefficients.toArray().tolist(), strict=True),
    ]
    return create_literal_df(
        examples.sparkSession, weights, "term string, weight double"
    )


def predict_probability(model: DataFrame) -> Column:
    """Return an expression for the probability that a `fit_logistic` model predicts from a row's feature columns."""
    weights = dict(model.collect())
    log_odds = F.lit(weights.pop(INTERCEPT)) + sum(
        F.col(feature) * weight for feature, weight in weights.items()
    )
    return 1 / (1 + F.exp(-log_odds))
