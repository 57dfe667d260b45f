"""Model evaluation: regression fit, accuracy, confusion counts and class rates.

Each metric is one aggregation over ``(label, prediction)``; the holdout is
scored once and every metric read from the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``(rows, r2, rmse)``.

    ``r2 = 1 - SSE / SST`` and ``rmse = sqrt(SSE / rows)``, so
    ``rmse^2 = (1 - r2) * var_pop(label)``. r2 is NULL for a constant label.
    """
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(label).cast("double")).alias("_var"),
    )
    return agg.select(
        "rows",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("rows"))).alias("r2"),
        F.sqrt(F.try_divide(F.col("_sse"), F.col("rows").cast("double"))).alias("rmse"),
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``(rows, correct, accuracy)``; accuracy is NULL on no rows."""
    hit = F.col(label).cast("double") == F.col(prediction).cast("double")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("correct"))
    return agg.select(
        "rows", "correct", F.try_divide(F.col("correct"), F.col("rows").cast("double")).alias("accuracy")
    )


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, rows)`` for every pair that occurs; empty cells are absent."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def class_rates(cells: DataFrame) -> DataFrame:
    """``(label, tpr, fpr, precision)`` per label present, from confusion cells.

    For label L: tpr = hits / rows labelled L; fpr = rows of other labels
    predicted L / rows of other labels; precision = hits / rows predicted L.
    Each is NULL on a zero divisor. With two classes fpr(0) = 1 - tpr(1), so
    ``tpr(1) / (tpr(1) + fpr(0))`` is recall, not precision.

    ``cells`` has one row per (label, prediction) pair, so this works on a table
    whose size is the square of the number of classes.
    """
    by_label = cells.groupBy("label").agg(
        F.sum("rows").alias("n_label"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).alias("hits"),
    )
    by_pred = cells.groupBy(F.col("prediction").alias("label")).agg(F.sum("rows").alias("n_pred"))
    joined = by_label.join(by_pred, "label", "left").withColumn(
        "total", F.sum("n_label").over(Window.partitionBy())
    )
    negatives = F.col("total") - F.col("n_label")
    predicted = F.coalesce(F.col("n_pred"), F.lit(0))
    return joined.select(
        "label",
        F.try_divide(F.col("hits"), F.col("n_label").cast("double")).alias("tpr"),
        F.try_divide((predicted - F.col("hits")).cast("double"), negatives.cast("double")).alias("fpr"),
        F.try_divide(F.col("hits").cast("double"), predicted.cast("double")).alias("precision"),
    )


def binary_summary(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row of binary counts and rates: rows, tp, fp, fn, tn, accuracy, recall, precision."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
    )
    return agg.select(
        "rows", "tp", "fp", "fn", "tn",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("rows").cast("double")).alias("accuracy"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
    )
