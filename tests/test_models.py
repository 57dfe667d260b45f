"""Linear and logistic fits checked against closed forms and optimality conditions."""

import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fitspark.operators import models
from fitspark.plans import houses, subscribers


def test_exact_line_is_recovered(spark):
    df = spark.createDataFrame([(float(3 + 2 * x), [float(x)]) for x in range(20)], "label double, features array<double>")
    model = models.fit(models.linear_regression(0.0, 0.0, solver="normal"), df)
    terms = {r.term: r.coefficient for r in models.terms(spark, model, ["x"]).collect()}
    assert terms["intercept"] == pytest.approx(3.0) and terms["x"] == pytest.approx(2.0)


def _house_matrix(spark, folder):
    rows, _ = houses.fit_numeric_price_model(houses._sales(spark, folder), 0.0, 0.0)
    data = rows.select("label", "features").collect()
    y = np.array([r.label for r in data])
    x = np.array([r.features for r in data])
    return x, y


def test_ridge_solves_standardised_normal_equations(spark, small):
    x, y = _house_matrix(spark, small)
    c = np.cov(x, rowvar=False, bias=True)
    cy = np.array([np.mean((x[:, j] - x[:, j].mean()) * (y - y.mean())) for j in range(x.shape[1])])
    sy = y.std()
    b = np.linalg.solve(c + (0.1 / sy) * np.diag(np.diag(c)), cy)
    got = {r.term: r.coefficient for r in houses.house_ridge_fit(spark, small).collect()}
    for j, name in enumerate(houses.PRICE_FEATURES):
        assert got[name] == pytest.approx(b[j], rel=1e-6)
    assert got["intercept"] == pytest.approx(y.mean() - b @ x.mean(axis=0), rel=1e-6)


def test_ridge_scores_average_to_the_label(spark, small):
    s = houses.house_ridge_scores(spark, small).agg(F.avg("label"), F.avg("prediction")).head()
    assert s[0] == pytest.approx(s[1], rel=1e-9)


def test_elastic_net_meets_its_optimality_conditions(spark, small):
    x, y = _house_matrix(spark, small)
    got = {r.term: r.coefficient for r in houses.house_elastic_net_fit(spark, small).collect()}
    b = np.array([got[n] for n in houses.PRICE_FEATURES])
    lam, a = 0.1, 0.5
    c = np.cov(x, rowvar=False, bias=True)
    cy = np.array([np.mean((x[:, j] - x[:, j].mean()) * (y - y.mean())) for j in range(x.shape[1])])
    s = x.std(axis=0, ddof=1)
    sy = y.std(ddof=1)
    g = c @ b - cy
    for j in range(len(b)):
        l1 = lam * a * s[j]
        if b[j] != 0:
            residual = g[j] + lam * (1 - a) / sy * s[j] ** 2 * b[j] + l1 * np.sign(b[j])
            assert abs(residual) <= 1e-3 * max(abs(g[j]), l1, abs(cy[j]))
        else:
            assert abs(g[j]) <= l1 * (1 + 1e-3)


def test_logistic_fit_zeroes_the_penalised_gradient(spark, small):
    views = spark.read.parquet(os.path.join(small, "subscriber_views.parquet"))
    rows, model = subscribers.logistic_numeric(views)
    data = rows.collect()
    x = np.array([r.features for r in data])
    y = np.array([r.label for r in data], float)
    b = model.coefficients.toArray()
    p = 1 / (1 + np.exp(-(model.intercept + x @ b)))
    v = x.var(axis=0, ddof=1)
    assert abs(np.mean(p - y)) < 1e-6
    grad = (p - y) @ x / len(y) + 0.01 * v * b
    assert np.all(np.abs(grad) < 1e-5 * (1 + np.abs(x).mean(axis=0)))


def test_price_slips_flag_inflated_prices(spark):
    # Sales made up for the test: price follows the features, two rows keyed ten times too large.
    rows = []
    for i in range(200):
        bed, bath, living, floors = 1 + i % 5, 1.0 + (i % 4) * 0.5, 800 + 13 * i, 1.0 + (i % 3) * 0.5
        price = 20000 * bed + 15000 * bath + 150 * living + 5000 * floors + (i % 7) * 1000
        rows.append((i, "20210101T000000", float(price), bed, bath, living, living - 100 * (i % 3), floors))
    rows[10] = rows[10][:2] + (rows[10][2] * 10,) + rows[10][3:]
    rows[77] = rows[77][:2] + (rows[77][2] * 10,) + rows[77][3:]
    sales = spark.createDataFrame(
        rows, "id long, date string, price double, bedrooms int, bathrooms double, sqft_living int, sqft_above int, floors double"
    )
    flagged = sorted(r.id for r in houses.price_slips(sales).collect())
    assert flagged == [10, 77]


def test_fit_from_sums_equals_fit_on_rows(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(40, 3, 200), rng.integers(0, 2, 200), np.full(200, 3.0)])
    y = x @ [0.7, -2, 0] + rng.normal(size=200)
    rows = spark.createDataFrame([(float(b), Vectors.dense(a)) for a, b in zip(x, y)], ["label", models.VECTOR])
    columns = np.column_stack([x, y, np.ones(200)])
    for penalty in ((0.1, 0.0), (0.1, 0.5), (0.3, 1.0)):
        want = models.linear_regression(*penalty).fit(rows)
        got = models.fit_moments(spark, models.linear_regression(*penalty), columns.T @ columns)
        assert got == pytest.approx([*want.coefficients, want.intercept], abs=1e-4)
