"""ALS factors satisfy their normal equations; top-k lists equal a full sort."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitspark.operators import recommend
from fitspark.plans import courses


@pytest.fixture(scope="module")
def ratings(spark):
    rng = np.random.default_rng(4)
    rows = []
    for u in range(1, 41):
        for c in rng.choice(30, size=8, replace=False):
            rows.append((u, int(c) + 1, float(rng.uniform(0, 100))))
    rows.append((1, 5, 40.0))  # a repeated (user, course) pair
    rows.append((1, 5, 60.0))
    return spark.createDataFrame(rows, "userId int, courseId int, rating double")


def test_user_factors_solve_the_regularised_normal_equations(spark, ratings):
    model = recommend.als(seed=3).fit(ratings)
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    for u in (1, 2, 17):
        mine = [(r.courseId, r.rating) for r in ratings.where(F.col("userId") == u).collect()]
        y = np.array([items[c] for c, _ in mine])
        r = np.array([v for _, v in mine])
        a = y.T @ y + 0.1 * len(mine) * np.eye(10)
        x = np.linalg.solve(a, y.T @ r)
        assert np.allclose(users[u], x, rtol=1e-3, atol=1e-3)


def test_top_k_equals_a_full_sort(spark, ratings):
    model = recommend.als(seed=3).fit(ratings)
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    recs = recommend.top_k(model, 5).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.userId, []).append(r)
    for u, rows in by_user.items():
        rows.sort(key=lambda r: r.rank)
        scores = sorted((float(users[u] @ f) for f in items.values()), reverse=True)[:5]
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in rows], scores, rtol=1e-4)


def test_lists_are_scored_without_a_shuffle(spark, ratings):
    lists = recommend.top_k(recommend.als(seed=3).fit(ratings), 5)
    assert "Exchange" not in lists._jdf.queryExecution().executedPlan().toString()


def test_history_join_marks_watched_courses(spark, ratings):
    recs = spark.createDataFrame([(1, 1, 5), (1, 2, 999), (77, 1, 5)], "userId int, rank int, courseId int")
    out = {(r.userId, r.courseId): r for r in recommend.with_history(recs, ratings).collect()}
    assert out[(1, 5)].already_watched is True
    assert out[(1, 999)].already_watched is False
    assert out[(1, 5)].watched == sorted(set(out[(1, 5)].watched))
    assert out[(77, 5)].watched is None and out[(77, 5)].already_watched is False


def test_more_ratings_make_more_blocks_of_users(spark, ratings, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK_RATINGS", 20)
    model = recommend.als(seed=3, max_iter=1, user_blocks=2).fit(ratings)
    assert model.userFactors.rdd.getNumPartitions() == ratings.count() // 20
    assert model.userFactors.count() == 40


def test_one_rating_for_each_pair_is_the_mean_of_its_rows(spark):
    rows = [(u, i, float(10 * u + i + c)) for u in range(1, 9) for i in range(1, 7) if (u + i) % 3 for c in range(1 + u % 3)]
    ratings = spark.createDataFrame(rows, "userId int, courseId int, rating double")
    means = ratings.groupBy("userId", "courseId").agg(F.avg("rating").alias("rating"))
    lists = [
        recommend.top_k(recommend.als(seed=3, one_each=one_each).fit(df), 3).orderBy("userId", "rank").collect()
        for one_each, df in ((True, ratings), (False, means))
    ]
    assert [(r.userId, r.courseId, r.watched) for r in lists[0]] == [(r.userId, r.courseId, r.watched) for r in lists[1]]
    assert all(r.watched == sorted({i for u, i, _ in rows if u == r.userId}) for r in lists[0])


def test_lists_and_rated_items_need_no_shuffle_after_the_fit(spark, capsys):
    views = spark.createDataFrame([(u, i, 0.5) for u in range(9) for i in range(4)], "userId int, courseId int, proportionWatched double")
    for recommended in (courses.recommendations, courses.pair_recommendations):
        recommended(views).explain()
        assert "Exchange" not in capsys.readouterr().out


def test_preview_deals_many_ratings_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK_RATINGS", 3)
    models, fit = [], courses.fit_als
    monkeypatch.setattr(courses, "fit_als", lambda *a, **b: models.append(fit(*a, **b)) or models[0])
    views = spark.createDataFrame([(u, i, 0.5) for u in range(20) for i in range(4)], "userId int, courseId int, proportionWatched double")
    courses.recommendations_preview(views)
    assert models[0].userFactors.rdd.getNumPartitions() == 80 // 3
