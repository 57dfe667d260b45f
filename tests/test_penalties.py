"""Logistic models fitted for a whole grid of penalties at once."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fitspark.operators import models, packed
from fitspark.operators.penalties import logistic_grid
from fitspark.operators.tuning import penalty_grid
from fitspark.plans import retention, subscribers
from fitspark.sources.tables import read_table


def made_rows(spark, size, seed=3):
    """Two numbers and two blocks of indicators, some rows without one."""
    rng = random.Random(seed)
    rows = []
    for _ in range(size):
        x, z, a, b = rng.gauss(50, 9), rng.random(), rng.randrange(5), rng.randrange(4)
        found = {0: x, 1: z} | ({2 + a: 1.0} if a < 4 else {}) | ({6 + b: 1.0} if b < 3 else {})
        chance = 1 / (1 + np.exp(-((x - 50) / 6 + a - 2 - 2 * (b == 1))))
        rows.append((float(rng.random() < chance), Vectors.sparse(9, found)))
    return spark.createDataFrame(rows, ["label", "v"]).withColumnRenamed("v", models.VECTOR)


def jobs_of(spark, work):
    """Number of Spark jobs that ``work`` ran."""
    def last():
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=-1)

    before = last()
    work()
    return last() - before


def test_grid_predicts_as_single_fits(spark, monkeypatch):
    monkeypatch.setattr(packed, "BLOCK_ROWS", 300)
    fit, valid = made_rows(spark, 3000).cache(), made_rows(spark, 900, 4).cache()
    grid = penalty_grid([0.01, 0.1, 0.5], [0.0, 0.5, 1.0])
    got = logistic_grid(fit, valid, grid, models.VECTOR, 2, 2)
    for point, counts in zip(grid, got, strict=True):
        scored = models.logistic_regression(*point, tol=1e-10).fit(fit).transform(valid)
        want = np.zeros((2, 2), int)
        for r in scored.groupBy("label", F.col("prediction").alias("p")).count().collect():
            want[int(r.label), int(r.p)] = r["count"]
        assert np.abs(counts - want).sum() <= 2, point


def test_rows_are_not_read_for_each_penalty(spark):
    fit, valid = made_rows(spark, 400).cache(), made_rows(spark, 100, 4).cache()
    jobs = []
    for size in (2, 40):
        grid = penalty_grid(np.linspace(0.1, 0.5, size), [0.5])
        jobs.append(jobs_of(spark, lambda: logistic_grid(fit, valid, grid, models.VECTOR, 2, 2)))
    assert 0 < jobs[1] < 2 * jobs[0]


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_one_class_is_always_predicted(spark, label):
    rows = made_rows(spark, 50).withColumn("label", F.lit(label))
    (counts,) = logistic_grid(rows, rows, [(0.1, 0.5)], models.VECTOR, 2, 2)
    assert counts[int(label), int(label)] == counts.sum() == 50


def test_classifier_runs_no_fit_for_each_penalty(spark, small):
    views = read_table(spark, small, "subscriber_views")
    few, many = (
        jobs_of(spark, lambda: subscribers.inactivity_model(views, reg_params=np.linspace(0.1, 0.9, n), elastic_nets=[0.5]))
        for n in (1, 12)
    )
    assert 0 < many < 2 * few


def test_calibration_runs_no_fit_for_each_penalty(spark, small):
    views = read_table(spark, small, "subscriber_views")
    few, many = (
        jobs_of(spark, lambda: retention.calibration(views, reg_params=np.linspace(0.1, 0.9, n), elastic_nets=[0.5]))
        for n in (1, 12)
    )
    assert 0 < many < 2 * few
