"""Course recommendations for viewers who came after the recommender was fitted."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.operators.split import unit_hash
from fitspark.plans.courses import TOP_K, fit_als, ratings
from fitspark.session import shared_folder
from fitspark.sources.tables import read_table

#: Penalty per rating, the same in the fit and for new viewers.
REG_PARAM = 0.1


def save_course_factors(rated: DataFrame, path: str, seed: int = 42, **params) -> None:
    """Fit the recommender on rating rows and write its courses' factors to the new folder ``path``.

    ``params`` go to :func:`fitspark.operators.recommend.als`.
    """
    model = fit_als(rated, seed, reg_param=REG_PARAM, **params)
    model.itemFactors.select(F.col("id").alias("courseId"), "features").write.parquet(path)


def recommend_to_new(rated: DataFrame, path: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-scoring courses for viewers whom the saved factors don't know.

    A viewer's own factors are the least squares fit of their ratings to the factors of the
    courses, with the penalty of the recommender, so nothing is fitted again and no viewer
    affects another. Returns ``userId``, ``rank``, ``courseId``, ``score`` (ties go to the smaller course)
    and ``watched``, the rated courses. Viewers without a rating of a known course are left out.

    Ratings are summed per viewer and course first, so the catalogue bounds each viewer's row.
    The factors, one short vector for each course, go to all tasks.
    """
    saved = rated.sparkSession.read.parquet(path).orderBy("courseId").toPandas()
    known = {course: i for i, course in enumerate(saved["courseId"])}
    factors = np.array(saved["features"].tolist(), np.float64)

    def serve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        courses = np.array(list(known), np.int32)
        for part in parts:
            rows = []
            for user, rated in zip(part["userId"], part["rated"]):
                mine = [(known[r["courseId"]], r["n"], r["total"]) for r in rated if r["courseId"] in known]
                if not mine:
                    continue
                at, n, total = (np.array(values) for values in zip(*mine))
                squares = (factors[at].T * n) @ factors[at] + REG_PARAM * n.sum() * np.eye(factors.shape[1])
                scores = (factors @ np.linalg.solve(squares, factors[at].T @ total)).astype(np.float32)
                best = np.lexsort((courses, -scores))[:k]
                watched = sorted(r["courseId"] for r in rated)
                rows += [(user, rank, courses[c], scores[c], watched) for rank, c in enumerate(best, 1)]
            yield pd.DataFrame(rows, columns=["userId", "rank", "courseId", "score", "watched"])

    viewers = (
        rated.groupBy("userId", "courseId")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        .groupBy("userId")
        .agg(F.collect_list(F.struct("courseId", "n", "total")).alias("rated"))
    )
    return viewers.mapInPandas(serve, "userId int, rank int, courseId int, score float, watched array<int>")


def course_recs_new_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Five courses for about a tenth of the viewers, from a recommender fitted on the others.

    The courses' factors are saved under the cluster's shared checkpoint folder and read again.
    """
    rated = ratings(read_table(spark, folder, "course_views"), keep_nulls=False)
    new = unit_hash("userId", 42, "new viewers") < 0.1
    shared = shared_folder(spark)
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{shared}/course-factors-{uuid.uuid4().hex}"
    save_course_factors(rated.where(~new), path)
    return recommend_to_new(rated.where(new), path)
