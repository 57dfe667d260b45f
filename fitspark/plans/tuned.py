"""The tuned-model workflow shared by the price, engagement and inactivity jobs.

1. Hash every row's key while it is scanned and hold out a seeded share of keys.
2. Learn category dictionaries from the training rows only, so the holdout
   never influences encoding; a holdout value unseen in training gets no
   indicator.
3. Search the penalty grid on an inner hash split of the training rows.
4. Refit the best grid point on all training rows and score both splits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.operators import metrics, models
from fitspark.operators.encode import assemble, fit_dictionaries, indicator_names, indicators, sparse_features
from fitspark.operators.penalties import logistic_grid
from fitspark.operators.split import ROW_KEY, add_content_key, split_parts
from fitspark.operators.tuning import SearchResult, grid_search, penalty_grid


@dataclass
class FeatureSpec:
    """Numeric columns followed by one indicator block per category column.

    ``handle_invalid`` says what a category value unseen in training does when
    the model is applied: ``'keep'`` gives it no indicator (an all-zero block),
    ``'error'`` refuses to score and names the column.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]
    drop_last: bool = True
    handle_invalid: str = "keep"

    def fit(self, rows: DataFrame) -> "Features":
        dictionaries = fit_dictionaries(rows, self.categorical) if self.categorical else {}
        return Features(self, dictionaries)


@dataclass
class Features:
    """A feature spec with the dictionaries learned from training rows."""

    spec: FeatureSpec
    dictionaries: dict[str, list[str]]

    def save(self, path: str, spark: SparkSession) -> None:
        """Write the spec and the dictionaries to the new folder ``path``."""
        schema = "numeric array<string>, categorical array<string>, drop_last boolean, handle_invalid string"
        spec = (list(self.spec.numeric), list(self.spec.categorical), self.spec.drop_last, self.spec.handle_invalid)
        spark.createDataFrame([spec], schema).write.parquet(f"{path}/columns")
        rows = [(c, i, v) for c, values in self.dictionaries.items() for i, v in enumerate(values)]
        spark.createDataFrame(rows, "column string, index int, value string").write.parquet(f"{path}/categories")

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> "Features":
        """Read what :meth:`save` wrote: the same columns in the same order."""
        spec = FeatureSpec(**spark.read.parquet(f"{path}/columns").head().asDict())
        dictionaries: dict[str, list[str]] = {c: [] for c in spec.categorical}
        for row in spark.read.parquet(f"{path}/categories").orderBy("column", "index").collect():
            dictionaries[row["column"]].append(row["value"])
        return cls(spec, dictionaries)

    def column(self):
        """The features as an ``array<double>`` column (dense)."""
        blocks = [indicators(c, self.dictionaries[c], self.spec.drop_last) for c in self.spec.categorical]
        return assemble(list(self.spec.numeric), blocks)

    def vectors(self, df: DataFrame) -> DataFrame:
        """``df`` plus the same features as a sparse MLlib vector, the models' input."""
        return sparse_features(
            df, self.spec.numeric, self.dictionaries, self.spec.categorical, models.VECTOR, self.spec.drop_last
        )

    def check_seen(self, df: DataFrame) -> None:
        """Raise if ``df`` holds a non-NULL category value missing from the dictionaries."""
        if not self.spec.categorical:
            return
        unseen = [
            F.count_if(F.col(c).isNotNull() & ~F.col(c).cast("string").isin(*self.dictionaries[c])).alias(c)
            for c in self.spec.categorical
        ]
        counts = df.agg(*unseen).head()
        bad = [c for c in self.spec.categorical if counts[c]]
        if bad:
            raise ValueError(f"values unseen in training in column(s) {', '.join(bad)}")

    def names(self) -> list[str]:
        out = list(self.spec.numeric)
        for c in self.spec.categorical:
            out += indicator_names(c, self.dictionaries[c], self.spec.drop_last)
        return out


@dataclass
class TunedRun:
    """The search, the encodings, and the refit model's scored training and holdout rows."""

    search: SearchResult
    features: Features
    train: DataFrame  # scored training rows
    holdout: DataFrame  # scored holdout rows

    @property
    def model(self):
        return self.search.model

    @property
    def reg_param(self) -> float:
        return self.search.best.reg_param

    @property
    def elastic_net(self) -> float:
        return self.search.best.elastic_net


def _r2(model, valid: DataFrame) -> float | None:
    return metrics.regression_metrics(model.transform(valid)).head()["r2"]


def _accuracy(model, valid: DataFrame) -> float | None:
    return metrics.accuracy(model.transform(valid)).head()["accuracy"]


def _count_score(counts: np.ndarray, selection: str | None) -> float | None:
    """Accuracy, or R2 of the 0/1 predictions, from counts by label and prediction."""
    rows, wrong = int(counts.sum()), int(counts[0, 1] + counts[1, 0])
    if selection == "r2":
        negative, positive = (int(n) for n in counts.sum(axis=1))
        return 1 - wrong * rows / (negative * positive) if negative and positive else None
    return (rows - wrong) / rows if rows else None


def _score_linear(model, df: DataFrame) -> DataFrame:
    return model.transform(df)


def _score_logistic(model, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn("margin", vector_to_array(F.col("_raw"))[1]).withColumn(
        "probability", vector_to_array(F.col("_probability"))[1]
    ).drop("_raw", "_probability")


def run_tuned(
    rows: DataFrame,
    spec: FeatureSpec,
    kind: str,
    reg_params: Sequence[float],
    elastic_nets: Sequence[float],
    holdout: float,
    validation: float,
    seed: int,
    parallelism: int = 4,
    key_columns: Sequence[str] | None = None,
    selection: str | None = None,
) -> TunedRun:
    """Split, encode, tune and refit; ``kind`` is ``'linear'`` or ``'logistic'``.

    Grid points are compared by ``selection`` on the validation part: R2 for
    linear models; accuracy (default) or R2 of the 0/1 predictions for logistic
    ones.

    ``rows`` carries ``label`` and the spec's columns plus any pass-through
    columns. Scored frames keep every input column and add ``prediction``
    (and ``margin``, ``probability`` for logistic models). Models read the
    features as sparse vectors; only key, label and vector of the training rows are
    persisted, once for all fits, and released at the end.

    Rows equal in ``key_columns`` (by default in all columns) are copies and stay
    on one side of both splits.
    """
    keyed = add_content_key(rows, list(key_columns) if key_columns else None)
    train, hold = split_parts(keyed, holdout, seed, salt="holdout")
    features = spec.fit(train)
    if spec.handle_invalid == "error":
        features.check_seen(hold)
    train_f, hold_f = features.vectors(train), features.vectors(hold)
    inputs = train_f.select(ROW_KEY, "label", models.VECTOR).persist(StorageLevel.MEMORY_AND_DISK)

    grid, score_all = penalty_grid(reg_params, elastic_nets), None
    if kind == "linear":
        def make(r: float, a: float):
            return models.linear_regression(r, a)

        score_fn: Callable = _r2
        scorer = _score_linear
    elif kind == "logistic":
        def make(r: float, a: float):
            return models.logistic_regression(r, a)

        def score_all(fit: DataFrame, valid: DataFrame) -> list[float | None]:
            sizes = len(spec.numeric), len(spec.categorical)
            return [_count_score(c, selection) for c in logistic_grid(fit, valid, grid, models.VECTOR, *sizes)]

        score_fn = _r2 if selection == "r2" else _accuracy
        scorer = _score_logistic
    else:
        raise ValueError("kind must be 'linear' or 'logistic'")

    try:
        search = grid_search(
            inputs,
            make,
            lambda est, df: est.fit(df),
            score_fn,
            grid,
            validation,
            seed,
            parallelism,
            score_all,
        )
    finally:
        inputs.unpersist()
    return TunedRun(
        search,
        features,
        scorer(search.model, train_f).drop(ROW_KEY, models.VECTOR),
        scorer(search.model, hold_f).drop(ROW_KEY, models.VECTOR),
    )


def fit_report(run: TunedRun) -> DataFrame:
    """``(split, rows, r2, rmse, reg_param, elastic_net)`` for the refit model."""
    parts = [
        metrics.regression_metrics(df).select(F.lit(name).alias("split"), "*")
        for name, df in (("train", run.train), ("holdout", run.holdout))
    ]
    return parts[0].unionByName(parts[1]).select(
        "split", "rows", "r2", "rmse",
        F.lit(run.reg_param).alias("reg_param"), F.lit(run.elastic_net).alias("elastic_net"),
    )


def terms_report(spark: SparkSession, run: TunedRun) -> DataFrame:
    """``(term, coefficient, reg_param, elastic_net)`` of the refit model."""
    return models.terms(spark, run.model, run.features.names()).select(
        "term", "coefficient",
        F.lit(run.reg_param).alias("reg_param"), F.lit(run.elastic_net).alias("elastic_net"),
    )
