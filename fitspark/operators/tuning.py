"""Grid search on one train/validation split, then a refit of the winner.

This is ``TrainValidationSplit`` with a reproducible split: the validation part
is chosen by the hash of each row's key (see :mod:`fitspark.operators.split`),
so it does not change with partitioning. Callers persist the training rows; grid
points read both parts from there, ``parallelism`` fits at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from fitspark.operators.split import split_parts


@dataclass
class GridResult:
    """One grid point and its validation score (higher is better)."""

    reg_param: float
    elastic_net: float
    score: float | None


@dataclass
class SearchResult:
    """Every grid point's score, the winner, and the winner refitted on all rows."""

    grid: list[GridResult]
    best: GridResult
    model: object


def penalty_grid(reg_params: Sequence[float], elastic_nets: Sequence[float]) -> list[tuple[float, float]]:
    """Every (reg_param, elastic_net) combination, reg_param outermost."""
    return [(float(r), float(a)) for r, a in product(reg_params, elastic_nets)]


def grid_search(
    train: DataFrame,
    make_estimator: Callable[[float, float], object],
    fit_fn: Callable[[object, DataFrame], object],
    score_fn: Callable[[object, DataFrame], float | None],
    grid: Sequence[tuple[float, float]],
    validation: float,
    seed: int,
    parallelism: int = 4,
    score_all: Callable[[DataFrame, DataFrame], Sequence[float | None]] | None = None,
) -> SearchResult:
    """Fit every grid point on ``1 - validation`` of ``train``, score on the rest, refit the best.

    ``train`` must carry ``_row_key``. ``score_fn`` returns a number where
    higher is better (R2, accuracy). Ties go to the first grid point. ``score_all``
    may fit and score all points together, from the fitting and the validation part.
    """
    fit_part, valid_part = split_parts(train, validation, seed, salt="validation")

    def run(point: tuple[float, float]) -> GridResult:
        model = fit_fn(make_estimator(*point), fit_part)
        return GridResult(point[0], point[1], score_fn(model, valid_part))

    if score_all:
        scores = score_all(fit_part, valid_part)
        results = [GridResult(*point, score) for point, score in zip(grid, scores, strict=True)]
    else:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(run, grid))
    best = results[0]
    for r in results[1:]:
        if r.score is not None and (best.score is None or r.score > best.score):
            best = r
    model = fit_fn(make_estimator(best.reg_param, best.elastic_net), train)
    return SearchResult(results, best, model)


def grid_table(spark: SparkSession, result: SearchResult, score_name: str) -> DataFrame:
    """``(reg_param, elastic_net, <score_name>, is_best)``, one row per grid point."""
    rows = [
        (g.reg_param, g.elastic_net, g.score, g is result.best) for g in result.grid
    ]
    return spark.createDataFrame(
        rows, f"reg_param double, elastic_net double, {score_name} double, is_best boolean"
    )
