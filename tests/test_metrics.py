"""Evaluation operators on hand-made predictions."""

import pytest

from fitspark.operators import metrics


def _binary(spark):
    # TP 3, FN 1, FP 2, TN 4.
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    return spark.createDataFrame(rows, "label int, prediction int")


def test_binary_summary(spark):
    s = metrics.binary_summary(_binary(spark)).head()
    assert (s.tp, s.fn, s.fp, s.tn) == (3, 1, 2, 4)
    assert s.recall == pytest.approx(0.75) and s.precision == pytest.approx(0.6)
    assert s.accuracy == pytest.approx(0.7)


def test_confusion_and_rates(spark):
    cells = metrics.confusion(_binary(spark))
    assert sum(r.rows for r in cells.collect()) == 10
    rates = {r.label: r for r in metrics.class_rates(cells).collect()}
    assert rates[1].tpr == pytest.approx(0.75) and rates[1].precision == pytest.approx(0.6)
    assert rates[0].fpr == pytest.approx(1 - rates[1].tpr)
    # The ratio tpr(1) / (tpr(1) + fpr(0)) is the recall, not the precision.
    assert rates[1].tpr / (rates[1].tpr + rates[0].fpr) == pytest.approx(rates[1].tpr / 1.0)


def test_absent_cells_are_absent(spark):
    df = spark.createDataFrame([(1, 1), (1, 1)], "label int, prediction int")
    assert metrics.confusion(df).count() == 1
    rates = metrics.class_rates(metrics.confusion(df)).head()
    assert rates.tpr == 1.0 and rates.fpr is None and rates.precision == 1.0


def test_accuracy_and_regression_metrics(spark):
    acc = metrics.accuracy(_binary(spark)).head()
    assert (acc.rows, acc.correct) == (10, 7)
    exact = spark.createDataFrame([(float(3 + 2 * x), float(3 + 2 * x)) for x in range(10)], "label double, prediction double")
    m = metrics.regression_metrics(exact).head()
    assert m.r2 == pytest.approx(1.0) and m.rmse == pytest.approx(0.0)
