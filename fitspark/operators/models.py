"""Fitting and scoring of linear and logistic models with Spark MLlib.

Features arrive as an ``array<double>`` column (see :mod:`fitspark.operators.encode`)
and are turned into an MLlib vector here. Fitted coefficients come back as a
``(term, coefficient)`` DataFrame; only model-sized data reaches the driver.

Penalties follow MLlib: with ``standardization`` the penalty applies to
coefficients on the standardised scale, and for least squares the L2 part is
divided by the label's standard deviation. So ridge solves
``(C + (reg / sd_y) * diag(C)) b = cov(X, y)`` with population moments.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VECTOR = "_features_vec"


def with_vector(df: DataFrame, features: str = "features") -> DataFrame:
    """Add the MLlib vector form of an ``array<double>`` features column."""
    return df.withColumn(VECTOR, array_to_vector(F.col(features)))


def linear_regression(
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    label: str = "label",
    solver: str = "auto",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> LinearRegression:
    """A least-squares estimator with an intercept over the ``features`` array column."""
    return LinearRegression(
        featuresCol=VECTOR,
        labelCol=label,
        predictionCol="prediction",
        regParam=float(reg_param),
        elasticNetParam=float(elastic_net),
        standardization=True,
        fitIntercept=True,
        solver=solver,
        maxIter=max_iter,
        tol=tol,
    )


def logistic_regression(
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    label: str = "label",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> LogisticRegression:
    """A binary logistic estimator with an unpenalised intercept; threshold 0.5."""
    return LogisticRegression(
        featuresCol=VECTOR,
        labelCol=label,
        predictionCol="prediction",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        regParam=float(reg_param),
        elasticNetParam=float(elastic_net),
        standardization=True,
        fitIntercept=True,
        family="binomial",
        maxIter=max_iter,
        tol=tol,
        threshold=0.5,
    )


def fit_moments(spark: SparkSession, estimator: LinearRegression, gram: np.ndarray) -> np.ndarray:
    """Coefficients and intercept of a least-squares model from sums instead of rows.

    ``gram`` holds the sums of products of the features, the label and a constant 1, in this
    order. Least squares sees no more of its rows than these sums, so the estimator
    is fitted on a few weighted rows that have the same ones.
    """
    rows, mean = float(gram[-1, -1]), gram[-1, :-1] / gram[-1, -1]
    spread = gram[:-1, :-1] / rows - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))
    varied = np.flatnonzero(scale > 1e-7 * np.sqrt(np.diag(gram)[:-1] / rows))
    found = np.zeros(len(mean))
    found[-1] = mean[-1]
    if len(mean) - 1 not in varied or len(varied) == 1:
        return found
    mean, scale = mean[varied], scale[varied]
    value, axis = np.linalg.eigh(spread[np.ix_(varied, varied)] / np.outer(scale, scale))
    steps = (scale[:, None] * axis * np.sqrt(np.maximum(value, 0) * len(value))).T
    made = [(float(r[-1]), Vectors.dense(r[:-1]), rows / (2 * len(steps))) for r in (*(mean + steps), *(mean - steps))]
    model = estimator.setWeightCol("weight").fit(spark.createDataFrame(made, ["label", VECTOR, "weight"]))
    found[varied[:-1]] = model.coefficients.toArray()
    found[-1] = model.intercept
    return found


def fit(estimator, df: DataFrame, features: str = "features"):
    """Fit ``estimator`` on rows with an ``array<double>`` features column."""
    return estimator.fit(with_vector(df, features))


def terms(
    spark: SparkSession,
    model: LinearRegressionModel | LogisticRegressionModel,
    names: Sequence[str],
) -> DataFrame:
    """``(term, coefficient)``: the intercept first, then one row per feature name."""
    coefs = [float(v) for v in model.coefficients.toArray()]
    if len(coefs) != len(names):
        raise ValueError(f"{len(names)} feature names for {len(coefs)} coefficients")
    rows = [("intercept", float(model.intercept))] + list(zip(names, coefs))
    return spark.createDataFrame(rows, "term string, coefficient double")


def linear_prediction(model, features: str = "features") -> Column:
    """``intercept + coefficients . features`` as a native expression."""
    coefs = F.array(*[F.lit(float(v)) for v in model.coefficients.toArray()])
    dot = F.aggregate(
        F.zip_with(F.col(features), coefs, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
    return F.lit(float(model.intercept)) + dot


def score_linear(model: LinearRegressionModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Append ``prediction`` from a fitted linear model."""
    return df.withColumn("prediction", linear_prediction(model, features))


def score_logistic(model: LogisticRegressionModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Append ``margin``, ``probability`` (of label 1) and ``prediction`` (1 when above 0.5)."""
    margin = linear_prediction(model, features)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return (
        df.withColumn("margin", margin)
        .withColumn("probability", prob)
        .withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))
    )


def probability_of_one(column: str) -> Column:
    """Second entry of an MLlib probability vector: the probability of label 1."""
    return vector_to_array(F.col(column))[1]
