"""Laws of the end-to-end jobs on the smallest sample tables."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitspark.plans import courses, gym, houses, subscribers, trials
from fitspark.plans.tuned import fit_report


def test_least_squares_residuals_are_orthogonal(spark, small):
    entrants = spark.read.parquet(os.path.join(small, "gym_competitors.parquet"))
    fitted = gym.fit_reps_model(entrants)
    rows = gym.reps_predictions(fitted).join(fitted.data.select("CompetitorID", "features"), "CompetitorID").collect()
    r = np.array([x.label - x.prediction for x in rows])
    x = np.array([x.features for x in rows])
    assert abs(r.sum()) < 1e-6 * len(r)
    for j in range(x.shape[1]):
        assert abs(np.cov(r, x[:, j], bias=True)[0, 1]) < 1e-6 * (1 + np.abs(x[:, j]).mean())
    terms = {t.term: t.coefficient for t in gym.gym_least_squares_terms(spark, small).collect()}
    b = np.array([terms[n] for n in fitted.names])
    assert np.allclose(terms["intercept"] + x @ b, [x_.prediction for x_ in rows], atol=1e-6)


def test_fit_metrics_laws(spark, small):
    m = gym.gym_reps_fit_metrics(spark, small).head()
    preds = gym.gym_reps_regression(spark, small)
    var = preds.agg(F.var_pop("label")).head()[0]
    assert 0 <= m.r2 <= 1
    assert m.rmse ** 2 == pytest.approx((1 - m.r2) * var, rel=1e-9)


def test_engagement_report_laws(spark, small):
    views = spark.read.parquet(os.path.join(small, "subscriber_views.parquet"))
    run = subscribers.engagement_model(views, reg_params=(0.1, 1.0), elastic_nets=(0.0, 0.5))
    report = {r.split: r for r in fit_report(run).collect()}
    active = views.where(~F.col("is_cancelled")).count()
    assert report["train"].rows + report["holdout"].rows == active
    for split, df in (("train", run.train), ("holdout", run.holdout)):
        var = df.agg(F.var_pop("label")).head()[0]
        r = report[split]
        assert r.rmse ** 2 == pytest.approx((1 - r.r2) * var, rel=1e-9)
    assert sum(g is run.search.best for g in run.search.grid) == 1
    assert run.search.best.score == max(g.score for g in run.search.grid)


def test_classifier_report_laws(spark, small):
    views = spark.read.parquet(os.path.join(small, "subscriber_views.parquet"))
    run = subscribers.inactivity_model(views, reg_params=(0.01, 0.5), elastic_nets=(0.0,))
    m = {(r.split, r.metric): r.value for r in subscribers.classifier_report(run).collect()}
    for split in ("train", "holdout"):
        tp, fp, fn, tn, rows = (m[(split, k)] for k in ("tp", "fp", "fn", "tn", "rows"))
        assert tp + fp + fn + tn == rows
        assert m[(split, "accuracy")] == pytest.approx((tp + tn) / rows)


def test_logistic_scores_laws(spark, small):
    scores = subscribers.inactivity_logistic_scores(spark, small)
    assert scores.where((F.col("prediction") == 1) != (F.col("margin") > 0)).count() == 0
    s = scores.agg(F.avg("probability"), F.avg("label")).head()
    assert s[0] == pytest.approx(s[1], abs=1e-6)


def test_holdout_split_size(spark, small):
    out = houses.house_holdout_split(spark, small)
    n = out.count()
    held = out.where(F.col("split") == "holdout").count()
    assert abs(held - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_encoder_vectors_have_fixed_width(spark, small):
    out = houses.house_encoder_fit_apply(spark, small)
    for c in ("condition_vec", "grade_vec", "zipcode_vec"):
        widths = {r[0] for r in out.select(F.size(c)).distinct().collect()}
        assert len(widths) == 1
        assert out.where(F.aggregate(c, F.lit(0.0), lambda a, x: a + x) > 1).count() == 0


def test_tree_outputs_depend_only_on_features(spark, small):
    df = trials.trial_decision_tree(spark, small)
    keys = ["country_group", "rebill_period", "chapter_access_count", "seconds_watched"]
    assert df.groupBy(*keys).agg(F.countDistinct("probability").alias("n")).where("n > 1").count() == 0
    assert df.select("probability").distinct().count() <= 8
    regression = trials.trial_regression_tree(spark, small)
    s = regression.agg(F.sum("prediction"), F.sum("label")).head()
    assert s[0] == pytest.approx(s[1], rel=1e-9)


def test_kmeans_sizes_cover_the_rows(spark, small):
    kept = gym.complete_entrants(spark.read.parquet(os.path.join(small, "gym_competitors.parquet"))).count()
    centers = gym.gym_kmeans_centers(spark, small)
    sizes = {r.cluster: r.size for r in centers.select("cluster", "size").distinct().collect()}
    assert sum(sizes.values()) == kept
    sweep = gym.gym_segment_sweep(spark, small)
    for r in sweep.groupBy("k").agg(F.sum("size").alias("n"), F.max("cluster").alias("top")).collect():
        assert r.n == kept and r.top < r.k


def test_recommendation_laws(spark, small):
    recs = courses.course_recommendations(spark, small)
    rows = recs.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.userId, []).append(r)
    for u, rs in by_user.items():
        rs.sort(key=lambda r: r["rank"])
        scores = [r.score for r in rs]
        assert scores == sorted(scores, reverse=True)
        assert len({r.courseId for r in rs}) == len(rs) <= 5
        assert len({tuple(r.watched) for r in rs}) == 1


def test_als_holdout_cold_rows_are_nan(spark, small):
    out = courses.course_als_holdout_predict(spark, small)
    bad = out.where(F.isnan("prediction") != F.col("cold")).count()
    assert bad == 0


def test_models_beat_a_constant_on_held_out_rows(spark, medium):
    views = spark.read.parquet(os.path.join(medium, "subscriber_views.parquet"))
    clf = subscribers.inactivity_model(views, reg_params=(0.01,), elastic_nets=(0.0,))
    held = clf.holdout.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("rate"),
    ).head()
    assert held.acc > max(held.rate, 1 - held.rate)

    reg = subscribers.engagement_model(views, reg_params=(0.01,), elastic_nets=(0.0,))
    assert {r.split: r for r in fit_report(reg).collect()}["holdout"].r2 > 0

    run = trials.conversion_holdout(spark.read.parquet(os.path.join(medium, "free_trials.parquet")))
    base = run.holdout.agg(F.avg("label")).head()[0]
    for r in trials.holdout_accuracy(run).collect():
        assert r.accuracy > max(base, 1 - base)


def test_gender_cleaning_merges_categories(spark, small):
    out = {r.variant: r for r in gym.gym_gender_cleaning_effect(spark, small).collect()}
    assert out["raw"].rows == out["cleaned"].rows
    assert out["cleaned"].categories <= out["raw"].categories
    assert 0 <= out["cleaned"].r2 <= 1 and 0 <= out["raw"].r2 <= 1


def test_preview_laws(spark, small):
    views = spark.read.parquet(os.path.join(small, "course_views.parquet"))
    rows = courses.course_recs_preview(spark, small).collect()
    assert len(rows) <= 25
    users = sorted({r.userId for r in rows})
    rated = sorted(r[0] for r in views.where(F.col("proportionWatched").isNotNull()).select("userId").distinct().collect())
    assert users == rated[:5]
    for u in users:
        history = {tuple(h) for r in rows if r.userId == u for h in [tuple(x) for x in r.history]}
        mine = views.where(F.col("userId") == u).count()
        lengths = {len(r.history) for r in rows if r.userId == u}
        assert lengths == {mine} and len(history) <= mine


def test_house_split_is_the_same_under_repartitioning(spark, small):
    from fitspark.operators.split import hash_split

    sales = spark.read.parquet(os.path.join(small, "house_sales.parquet"))
    a = houses.house_holdout_split(spark, small)
    b = hash_split(sales.repartition(7).sortWithinPartitions(F.rand(5)), holdout=0.2, seed=42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = hash_split(sales, holdout=0.2, seed=43)
    assert a.exceptAll(c).count() > 0


def test_zipcode_prices(spark, small):
    sales = spark.read.parquet(os.path.join(small, "house_sales.parquet"))
    out = {r.zipcode: r for r in houses.house_zipcode_prices(spark, small).collect()}
    prices = {}
    for r in sales.select("zipcode", "price").collect():
        prices.setdefault(r.zipcode, []).append(r.price)
    assert set(out) == set(prices)
    for z, ps in prices.items():
        ps.sort()
        assert out[z].sales == len(ps)
        assert out[z].mean_price == pytest.approx(sum(ps) / len(ps))
        # The sketch returns an observed value whose rank is within the error bound of the middle.
        rank = ps.index(out[z].median_price)
        assert abs(rank - (len(ps) - 1) / 2) <= 1 + len(ps) / 10000


def test_copies_of_a_snapshot_stay_on_one_side(spark, small):
    views = spark.read.parquet(os.path.join(small, "subscriber_views.parquet"))
    run = subscribers.engagement_model(views.union(views), reg_params=[0.1], elastic_nets=[0.0])
    key = ["subscriber_id", "observation_date"]
    assert run.holdout.count() > 0
    assert run.holdout.join(run.train, key, "left_semi").count() == 0


def test_als_blocks_do_not_follow_partitions(spark, small):
    views = spark.read.parquet(os.path.join(small, "course_views.parquet")).repartition(300)
    model = courses.fit_als(courses.ratings(views, keep_nulls=False), max_iter=1)
    assert model.userFactors.rdd.getNumPartitions() <= 10


def test_pairs_count_once_in_recommendations(spark, small):
    views = spark.read.parquet(os.path.join(small, "course_views.parquet"))
    once = courses.pair_ratings(views).where("rating is not null")
    twice = courses.pair_ratings(views.union(views)).where("rating is not null")
    assert once.count() == twice.count() == once.select("userId", "courseId").distinct().count()
    recs = courses.course_recommendations_pairs(spark, small)
    assert recs.groupBy("userId").agg(F.max("rank").alias("n")).where("n > 5").count() == 0
    assert recs.select("userId").distinct().count() == once.select("userId").distinct().count()


def test_entrants_go_to_the_nearest_center(spark, small):
    entrants = gym.gym_kmeans_assign(spark, small).collect()
    centers = np.array(sorted({tuple(r.center) for r in entrants}))
    assert 1 < len(centers) <= 4
    rows = spark.read.parquet(os.path.join(small, "gym_competitors.parquet")).collect()
    measures = {r.CompetitorID: [r.Age, r.Height, r.Weight, r.NoOfReps] for r in rows}
    for r in entrants:
        # The gender indicators add at most 2 to a squared distance.
        others = ((centers[:, -4:] - measures[r.CompetitorID]) ** 2).sum(axis=1)
        own = ((np.array(r.center[-4:]) - measures[r.CompetitorID]) ** 2).sum()
        assert own <= r.sq_distance + 1e-6 <= own + 2 + 1e-5
        assert r.sq_distance <= others.min() + 2 + 1e-6


def test_course_matrix_holds_every_share(spark, small):
    matrix = courses.course_user_pivot(spark, small).collect()
    views = spark.read.parquet(os.path.join(small, "course_views.parquet"))
    sums = views.groupBy("userId", "courseId").agg(F.sum("proportionWatched").alias("total")).collect()
    want = {(r.userId, r.courseId): r.total for r in sums if r.total is not None}
    got = {
        (row.userId, int(name)): value
        for row in matrix
        for name, value in row.asDict().items()
        if name != "userId" and value is not None
    }
    assert got == pytest.approx(want)


def test_feature_vectors_have_one_layout(spark, small):
    vectors = subscribers.subscriber_feature_vectors(spark, small).collect()
    views = spark.read.parquet(os.path.join(small, "subscriber_views.parquet"))
    assert len(vectors) == subscribers.active_rows(views).count()
    assert len({len(r.features) for r in vectors}) == 1
    ages = {(r.subscriber_id, r.observation_date): r.age for r in views.collect()}
    assert all(ages[r.subscriber_id, r.observation_date] in r.features for r in vectors)


def test_grid_lists_every_penalty_once_with_one_winner(spark, small):
    grid = subscribers.inactivity_grid_scores(spark, small).collect()
    points = {(r.reg_param, r.elastic_net) for r in grid}
    assert len(grid) == len(points) == len(subscribers.REG_PARAMS) * len(subscribers.ELASTIC_NETS)
    best = [r for r in grid if r.is_best]
    assert len(best) == 1
    assert best[0].validation_accuracy == max(r.validation_accuracy for r in grid)


def test_user_course_matrix_keeps_no_empty_cells_in_memory(spark):
    views = spark.createDataFrame(
        [(1, 7, 0.5), (1, 7, 0.25), (1, 9, None), (2, 8, 1.0)], "userId int, courseId int, proportionWatched double"
    )
    matrix = courses.user_course_matrix(views)
    assert matrix.columns == ["userId", "7", "8", "9"]
    assert sorted(map(tuple, matrix.collect())) == [(1, 0.75, None, None), (2, None, 1.0, None)]
    assert "pivotfirst" not in matrix._jdf.queryExecution().optimizedPlan().toString().lower()


def test_held_out_ratings_are_not_stored(spark, monkeypatch):
    monkeypatch.setattr(courses, "durable", lambda df: pytest.fail("the keyed ratings were stored"))
    views = spark.createDataFrame([(u, i, 0.5) for u in range(40) for i in range(5)], "userId int, courseId int, proportionWatched double")
    scored = courses.als_holdout(views)
    assert 0 < scored.count() < 60
