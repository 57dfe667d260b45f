"""Trees and forests: rules reproduce predictions and cover every row once."""

import os

import pytest
from pyspark.sql import functions as F

from fitspark import session
from fitspark.operators import trees
from fitspark.plans import trials


@pytest.fixture(scope="module")
def fitted(spark, small):
    rows = trials.training_rows(spark.read.parquet(os.path.join(small, "free_trials.parquet")))
    return rows, trials.fit_tree_and_forest(rows)


def test_tree_rules_reproduce_predictions(spark, fitted):
    rows, fits = fitted
    rules = trees.tree_rules(spark, fits.tree, fits.inputs.data, fits.inputs.feature_names, fits.inputs.categories, "tree")
    scored = trials.scored(fits.tree, fits.inputs.data)
    leaves = rules.collect()
    assert len(leaves) <= 8 and all(r.rule.count(" AND ") <= 2 for r in leaves)
    assert sum(r.rows for r in leaves) == rows.count()
    for leaf in leaves:
        covered = scored.where(leaf.rule)
        assert covered.count() == leaf.rows
        assert covered.where(F.col("prediction") != leaf.prediction).count() == 0


def test_forest_rules_partition_the_rows_in_every_tree(spark, fitted):
    rows, fits = fitted
    rules = trees.tree_rules(spark, fits.forest, fits.inputs.data, fits.inputs.feature_names, fits.inputs.categories, "forest")
    per_tree = rules.groupBy("tree").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("leaves")).collect()
    n = rows.count()
    assert len(per_tree) == 20
    assert all(r.rows == n and r.leaves <= 8 for r in per_tree)


def test_tree_probabilities_sum_to_the_labels(spark, fitted):
    _, fits = fitted
    s = trials.scored(fits.tree, fits.inputs.data).agg(F.sum("probability"), F.sum("label")).head()
    assert s[0] == pytest.approx(s[1], rel=1e-9)


def test_holdout_models_score_the_same_rows(spark, small):
    run = trials.conversion_holdout(spark.read.parquet(os.path.join(small, "free_trials.parquet")))
    acc = {r.model: r for r in trials.holdout_accuracy(run).collect()}
    assert acc["tree"].holdout_rows == acc["forest"].holdout_rows > 0
    preds = trials.holdout_predictions(run)
    assert preds.where(~F.col("prediction").isin(0.0, 1.0)).count() == 0


def test_many_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    rows = spark.range(0, 950, 1, 1).selectExpr("'a' kind", "id size")
    data = trees.prepare_tree_inputs(rows, ["kind"], ["size"]).data
    sizes = [r["count"] for r in data.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and sum(sizes) == 950 and max(sizes) <= 100
