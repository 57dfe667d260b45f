"""Recommendations for new viewers against the least squares they solve."""

import tempfile

import numpy as np
import pytest

from fitspark.plans import newcomers

SCHEMA = "userId int, courseId int, rating double"


def test_scores_minimise_the_penalised_error(spark):
    rng = np.random.default_rng(3)
    factors = {c: rng.normal(size=3) for c in range(10, 22)}
    path = f"{tempfile.mkdtemp(prefix='factors-')}/courses"
    rows = [(c, [float(x) for x in f]) for c, f in factors.items()]
    spark.createDataFrame(rows, "courseId int, features array<float>").write.parquet(path)
    rated = [(u, int(c), float(rng.uniform(0, 100))) for u in range(8) for c in rng.integers(10, 26, 9)]
    rated += rated[:9] + [(90, 25, 50.0)]  # nobody knows course 25
    got = newcomers.recommend_to_new(spark.createDataFrame(rated, SCHEMA), path).collect()
    assert {r.userId for r in got} == set(range(8))
    for user in range(8):
        mine = [(factors[c], r) for u, c, r in rated if u == user and c in factors]
        y, r = np.array([f for f, _ in mine]), np.array([r for _, r in mine])
        # Penalised least squares as plain least squares with extra rows.
        more = np.sqrt(0.1 * len(r)) * np.eye(3)
        x = np.linalg.lstsq(np.vstack((y, more)), np.append(r, [0, 0, 0]), rcond=None)[0]
        want = sorted(((-float(f @ x), c) for c, f in factors.items()))[:5]
        rows = sorted((r.rank, r.courseId, r.score, r.watched) for r in got if r.userId == user)
        assert [c for _, c, *_ in rows] == [c for _, c in want]
        assert [s for *_, s, _ in rows] == pytest.approx([-s for s, _ in want], rel=1e-4)
        assert rows[0][3] == sorted({c for u, c, _ in rated if u == user})


def test_saved_factors_serve_new_viewers(spark, small):
    recs = newcomers.course_recs_new_viewers(spark, small).collect()
    users = {r.userId for r in recs}
    assert users and len(recs) == 5 * len(users)


def test_ratings_of_new_viewers_are_read_from_the_table(spark, tmp_path, capsys):
    rows = [(u, i, 0.1 * (i % 7)) for u in range(60) for i in range(4)]
    spark.createDataFrame(rows, "userId int, courseId int, proportionWatched double").write.parquet(f"{tmp_path}/course_views.parquet")
    newcomers.course_recs_new_viewers(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan
