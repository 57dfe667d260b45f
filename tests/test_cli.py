"""The command line runs a workflow and writes its tables."""

import os
import tempfile

from pyspark.sql import functions as F

from fitspark.__main__ import main
from fitspark.plans import courses


def test_gym_workflow_writes_predictions_terms_and_fit(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="fitspark-cli-"), "gym")
    main(["gym-reps", "--input", os.path.join(small, "gym_competitors.parquet"), "--output", out])
    assert sorted(os.listdir(out)) == ["fit", "predictions", "terms"]
    terms = spark.read.parquet(os.path.join(out, "terms"))
    assert terms.where("term = 'intercept'").count() == 1


def test_price_workflow_takes_columns_and_grid(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="fitspark-cli-"), "price")
    main([
        "house-price", "--input", os.path.join(small, "house_sales.parquet"), "--output", out,
        "--reg-params", "0.1", "--elastic-nets", "0", "--numeric", "bedrooms,sqft_living",
        "--categorical", "grade", "--seed", "7",
    ])
    grid = spark.read.parquet(os.path.join(out, "grid")).collect()
    assert [(g.reg_param, g.elastic_net, g.is_best) for g in grid] == [(0.1, 0.0, True)]
    names = {r.term for r in spark.read.parquet(os.path.join(out, "terms")).collect()}
    assert {"intercept", "bedrooms", "sqft_living"} <= names
    assert all(n.startswith("grade=") for n in names - {"intercept", "bedrooms", "sqft_living"})


def test_trial_workflow_takes_columns_and_tree_settings(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="fitspark-cli-"), "trials")
    main([
        "trial-trees", "--input", os.path.join(small, "free_trials.parquet"), "--output", out,
        "--numeric", "seconds_watched", "--max-depth", "1", "--trees", "2",
    ])
    rules = spark.read.parquet(os.path.join(out, "rules"))
    assert rules.where("model = 'tree'").count() <= 2
    assert rules.where("rule like '%chapter_access_count%'").count() == 0


def test_inactivity_is_trained_and_scored_apart(spark, small):
    folder = tempfile.mkdtemp(prefix="fitspark-cli-")
    views, model, out = os.path.join(small, "subscriber_views.parquet"), f"{folder}/model", f"{folder}/out"
    main([
        "inactivity-train", "--input", views, "--output", model, "--reg-params", "0.1", "--elastic-nets", "0",
        "--numeric", "last_month_views,age", "--categorical", "rebill_period_in_months",
    ])
    main(["inactivity-score", "--input", views, "--output", out, "--model", model])
    ranked = spark.read.parquet(f"{out}/watchlist").orderBy("risk_rank").collect()
    assert [r.risk_rank for r in ranked] == list(range(1, len(ranked) + 1))
    # The saved model scores with its own columns: who watched much last month is at less risk.
    watched = {r.subscriber_id: r.last_month_views or 0 for r in spark.read.parquet(views).where(
        F.col("observation_date") == F.lit(ranked[0].observation_date)).collect()}
    half = len(ranked) // 2
    mean = lambda rows: sum(watched[r.subscriber_id] for r in rows) / len(rows)
    assert mean(ranked[:half]) < mean(ranked[half:])


def test_course_workflow_takes_user_blocks(spark, small, monkeypatch):
    blocks = []
    fit = courses.fit_als
    monkeypatch.setattr(courses, "fit_als", lambda *a, **k: blocks.append(k["user_blocks"]) or fit(*a, **k))
    out = os.path.join(tempfile.mkdtemp(prefix="fitspark-cli-"), "recs")
    views = os.path.join(small, "course_views.parquet")
    main(["course-recs", "--input", views, "--output", out, "--user-blocks", "3", "--iterations", "1", "--k", "2"])
    assert spark.read.parquet(f"{out}/recommendations").agg(F.max("rank")).head()[0] == 2
    rows = spark.read.parquet(views)
    for job in (courses.als_factors, courses.als_holdout, courses.recommendations_preview):
        assert job(rows, user_blocks=3).count() > 0
    assert blocks == [3] * 4
