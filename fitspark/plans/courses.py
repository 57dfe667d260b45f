"""Course views: popularity, watch histories and ALS course recommendations.

Input ``course_views`` (userId, courseId, proportionWatched). A (user, course)
pair can repeat and one introductory course holds a large share of all rows.
A rating is ``proportionWatched * factor`` (default 100, applied once); rows
with a NULL share are not ratings, and every other row is one rating, repeats
included.

Jobs: rating scale, one rating per (user, course) pair, course popularity,
per-user watch history, the user x course matrix, courses with the same viewers,
ALS factors, an ALS holdout evaluation, top-5 recommendations beside each
user's history, their test against popular courses, and a five-user preview.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitspark.functions.columns import scaled
from fitspark.operators import recommend
from fitspark.operators.split import add_content_key, add_row_key, split_parts
from fitspark.session import durable
from fitspark.sources.tables import read_table

RATING_FACTOR = 100.0
TOP_K = 5

# Reference SQL (DuckDB, over a view named course_views) for the deterministic jobs.
COURSE_RATING_SCALE_SQL = """
SELECT userId, courseId, proportionWatched * 100.0 AS rating FROM course_views
"""
COURSE_POPULARITY_SQL = """
SELECT courseId, count(*) AS views, count(DISTINCT userId) AS viewers,
       avg(proportionWatched) AS mean_watched,
       count(*)::DOUBLE / (SELECT count(*) FROM course_views) AS share
FROM course_views GROUP BY courseId
"""
COURSE_PAIR_RATINGS_SQL = """
SELECT userId, courseId, count(*) AS rows, count(proportionWatched) AS rated_rows,
       avg(proportionWatched) * 100.0 AS rating
FROM course_views GROUP BY userId, courseId
"""
COURSE_WATCH_HISTORY_SQL = """
SELECT userId, list_sort(list_distinct(list(courseId))) AS courses,
       count(DISTINCT courseId)::INTEGER AS courses_count, count(*) AS views,
       sum(proportionWatched) AS watched_sum
FROM course_views GROUP BY userId
"""
COURSE_ALSO_WATCHED_SQL = """
WITH v AS (SELECT DISTINCT userId, courseId FROM course_views),
n AS (SELECT courseId, count(*) AS viewers FROM v GROUP BY courseId),
p AS (
  SELECT a.courseId, b.courseId AS also_watched, count(*) AS common
  FROM v a JOIN v b ON a.userId = b.userId AND a.courseId <> b.courseId GROUP BY ALL
),
s AS (
  SELECT p.*, common / (x.viewers + y.viewers - common)::DOUBLE AS similarity
  FROM p JOIN n x ON x.courseId = p.courseId JOIN n y ON y.courseId = p.also_watched
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY courseId ORDER BY similarity DESC, also_watched
  )::INTEGER AS rank
  FROM s
)
SELECT courseId, rank, also_watched, common, similarity FROM r WHERE rank <= 5
"""


def ratings(
    views: DataFrame,
    factor: float = RATING_FACTOR,
    keep_nulls: bool = True,
    user: str = "userId",
    item: str = "courseId",
    share: str = "proportionWatched",
) -> DataFrame:
    """``(user, item, rating)`` with ``rating = share * factor``; NULL shares dropped on request."""
    out = views.select(user, item, scaled(share, factor).alias("rating"))
    return out if keep_nulls else out.where(F.col("rating").isNotNull())


def pair_ratings(views: DataFrame, factor: float = RATING_FACTOR) -> DataFrame:
    """One rating per (user, course): the mean watched share of its rows times ``factor``.

    ``rows`` counts the pair's rows (repeats included) and ``rated_rows`` those
    with a share; a pair with only NULL shares has a NULL rating.
    """
    return views.groupBy("userId", "courseId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("proportionWatched").alias("rated_rows"),
        (F.avg("proportionWatched") * F.lit(float(factor))).alias("rating"),
    )


def popularity(views: DataFrame) -> DataFrame:
    """``(courseId, views, viewers, mean_watched, share)`` per course.

    The distinct-viewer count is planned as an aggregation on (course, user)
    first, so a hot course is spread over many tasks before its final count.
    """
    per_course = views.groupBy("courseId").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("userId").alias("viewers"),
        F.avg("proportionWatched").alias("mean_watched"),
    )
    # One row per course: the total is a window over the (catalogue-sized) result.
    total = F.sum("views").over(Window.partitionBy())
    return per_course.withColumn("share", F.col("views") / total)


def watch_history(views: DataFrame) -> DataFrame:
    """``(userId, courses, courses_count, views, watched_sum)`` per user."""
    return views.groupBy("userId").agg(
        F.array_sort(F.collect_set("courseId")).alias("courses"),
        F.count(F.lit(1)).alias("views"),
        F.sum("proportionWatched").alias("watched_sum"),
    ).select(
        "userId", "courses", F.size("courses").alias("courses_count"), "views", "watched_sum"
    )


def user_course_matrix(views: DataFrame) -> DataFrame:
    """One row per user, one column per course with the summed share; missing cells NULL.

    The course list is read first (the catalogue, not the data, sets its size). A user's
    sums stay a map of the courses watched until the row is returned, so memory does not hold empty cells.
    """
    courses = sorted(r[0] for r in views.select("courseId").distinct().collect())
    sums = views.repartition("userId").groupBy("userId", "courseId").agg(F.sum("proportionWatched").alias("share"))
    cells = F.map_from_entries(F.collect_list(F.struct("courseId", "share"))).alias("cells")
    watched = sums.groupBy("userId").agg(cells)
    return watched.select("userId", *[F.col("cells")[c].alias(str(c)) for c in courses])


def also_watched(views: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(courseId, rank, also_watched, common, similarity)``: courses with the most similar viewers.

    ``similarity`` is the share of both courses' viewers who watched both; ties go
    to the smaller course. Courses without a common viewer are not listed. Each
    user's courses meet in pairs, whose number the catalogue bounds, and the pairs
    are counted before they are shuffled.
    """
    per_user = views.where("userId is not null and courseId is not null").groupBy("userId").agg(
        F.array_sort(F.collect_set("courseId")).alias("courses")
    )
    pairs = per_user.select("courses", F.posexplode("courses").alias("at", "low")).select(
        "low", F.explode(F.expr("slice(courses, at + 1, size(courses))")).alias("high")
    )
    # A course paired with itself counts its viewers.
    counts = durable(pairs.groupBy("low", "high").agg(F.count(F.lit(1)).alias("common")))
    viewers = counts.where("low = high").select(F.col("low").alias("course"), F.col("common").alias("viewers"))
    other = counts.where("low <> high")
    both = other.select(F.col("low").alias("courseId"), F.col("high").alias("also_watched"), "common").unionByName(
        other.select(F.col("high").alias("courseId"), F.col("low").alias("also_watched"), "common")
    )
    either = F.col("a.viewers") + F.col("b.viewers") - F.col("common")
    similar = (
        both.join(viewers.alias("a"), F.col("courseId") == F.col("a.course"))
        .join(viewers.alias("b"), F.col("also_watched") == F.col("b.course"))
        .select("courseId", "also_watched", "common", (F.col("common") / either).alias("similarity"))
    )
    best = Window.partitionBy("courseId").orderBy(F.desc("similarity"), "also_watched")
    return (
        similar.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("courseId", "rank", "also_watched", "common", "similarity")
    )


def bundles(views: DataFrame, support: float = 0.01) -> DataFrame:
    """Sets of two or more courses that at least a ``support`` share of all viewers watched.

    Returns ``courses`` (ascending), ``viewers``, ``support`` and ``lift``: how much more often the set is
    watched than if its courses were chosen independently. There is no limit on a set's size: sets
    are counted size by size, as long as all parts of one more course's set are frequent. Only the sets
    and their counts leave the tasks.
    """
    watched = durable(
        recommend.watched_items(views.where("userId is not null and courseId is not null")).select("watched")
    )
    users = watched.count()
    courses = watched.select(F.explode("watched").alias("course")).distinct().collect()
    sets, found = [(c,) for c in sorted(r.course for r in courses)], {}
    while sets:
        counts = _viewers_of_sets(watched, sets)
        level = {s: int(n) for s, n in zip(sets, counts) if n >= support * (1 - 1e-12) * users}
        found |= level
        sets = _larger_sets(level)
    rows = [
        (list(s), n, n / users, n / users / math.prod(found[(c,)] / users for c in s)) for s, n in found.items() if len(s) > 1
    ]
    return views.sparkSession.createDataFrame(rows, "courses array<int>, viewers long, support double, lift double")


def _larger_sets(sets: Iterable[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Ascending sets of one more course whose every part is among ``sets``, which are ascending too."""
    known, last = set(sets), {}
    for s in sorted(known):
        last.setdefault(s[:-1], []).append(s[-1])
    larger = ((*start, *pair) for start, ends in last.items() for pair in combinations(ends, 2))
    return [s for s in larger if all(s[:i] + s[i + 1 :] in known for i in range(len(s) - 2))]


def _viewers_of_sets(watched: DataFrame, sets: list[tuple[int, ...]]) -> np.ndarray:
    """How many rows of ``watched`` hold each of some equally large sets of courses."""
    courses, at = np.unique(np.array(sets, np.int32), return_inverse=True)
    at = at.reshape(len(sets), -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sets), np.int64)
        for batch in batches:
            lists = batch["watched"]
            viewer = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            course = lists.flatten().to_numpy()
            row = np.minimum(np.searchsorted(courses, course), len(courses) - 1)
            known = courses[row] == course
            cells = np.zeros((len(courses), -(-len(lists) // 64) * 64), bool)
            cells[row[known], viewer[known]] = True
            # One bit for each viewer, so a set's viewers are found 64 at a time.
            bits = np.packbits(cells, axis=1).view(np.uint64)
            for start in range(0, len(sets), 1024):
                part = at[start : start + 1024]
                both = bits[part[:, 0]]
                for column in part.T[1:]:
                    both &= bits[column]
                total[start : start + 1024] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = watched.mapInArrow(count, "total binary").collect()
    return sum((np.frombuffer(r.total, np.int64) for r in parts), np.zeros(len(sets), np.int64))


def fit_als(rating_rows: DataFrame, seed: int = 42, size: int | None = None, **params):
    """Fit ALS on rating rows, ``size`` of them if known; ``params`` go to :func:`fitspark.operators.recommend.als`."""
    return recommend.als(seed=seed, **params).fit(rating_rows, size)


def als_factors(views: DataFrame, seed: int = 42, user_blocks: int = 10) -> DataFrame:
    """``(side, id, factors)`` for every user and course with a rating."""
    model = fit_als(ratings(views, keep_nulls=False), seed, user_blocks=user_blocks)
    return recommend.factor_table(model)


def als_holdout(
    views: DataFrame, seed: int = 42, holdout: float = 0.1, cold_start: str = "nan", user_blocks: int = 10
) -> DataFrame:
    """Held-out ratings (about 10%) with the prediction of a model fitted on the rest.

    ``cold`` marks rows whose user or course has no rating in the fitting part;
    their prediction is NaN, or with ``cold_start='drop'`` they are left out.
    """
    rated = ratings(views, keep_nulls=False)
    # Keys depend on the rows alone, so both parts are split anew from the table instead of being stored.
    train, hold = split_parts(add_row_key(rated), holdout, seed)
    model = fit_als(train.drop("_row_key"), seed, rated.count(), cold_start=cold_start, user_blocks=user_blocks)
    scored = model.transform(hold.drop("_row_key"))
    return scored.select(
        "userId", "courseId", "rating",
        F.isnan("prediction").alias("cold"), F.col("prediction").cast("float").alias("prediction"),
    )


def recommendations(
    views: DataFrame,
    seed: int = 42,
    k: int = TOP_K,
    user: str = "userId",
    item: str = "courseId",
    share: str = "proportionWatched",
    factor: float = RATING_FACTOR,
    rank: int = 10,
    max_iter: int = 10,
    reg_param: float = 0.1,
    user_blocks: int = 10,
) -> DataFrame:
    """``(user, rank, item, score, watched)`` for every user with a rating.

    Every non-NULL row is one rating (repeats included); the ``k`` best-scoring
    items are listed whether watched or not, beside the user's distinct items.
    """
    rated = ratings(views, factor, keep_nulls=False, user=user, item=item, share=share)
    return _recommended(
        rated, seed, k, user=user, item=item, rank=rank, max_iter=max_iter, reg_param=reg_param,
        user_blocks=user_blocks,
    )


def _recommended(rated: DataFrame, seed: int, k: int, user: str = "userId", item: str = "courseId", **params) -> DataFrame:
    model = fit_als(rated, seed, user=user, item=item, **params)
    return recommend.top_k(model, k, user=user, item=item)


def pair_recommendations(views: DataFrame, seed: int = 42, k: int = TOP_K, user_blocks: int = 10) -> DataFrame:
    """As :func:`recommendations`, but each (user, course) pair is one rating, the mean of its rows."""
    return _recommended(ratings(views, keep_nulls=False), seed, k, user_blocks=user_blocks, one_each=True)


def recommender_test(
    views: DataFrame, seed: int = 42, holdout: float = 0.1, k: int = TOP_K, user_blocks: int = 10
) -> DataFrame:
    """How often lists of ``k`` courses hold courses that the user watched but no fit saw.

    About ``holdout`` of the rated (user, course) pairs are held out. Users with
    pairs on both sides get two lists of courses new to them: ``'model'`` by ALS
    score and ``'popular'`` by the number of fitted pairs. Returns ``ranking``,
    ``users``, ``held_out`` (their held-out pairs), ``hits``, ``precision`` and ``recall``.
    """
    rated = pair_ratings(views).where("rating IS NOT NULL").select("userId", "courseId", "rating")
    keyed = durable(add_content_key(rated, ["userId", "courseId"]))
    fitted, held = (part.drop("_row_key") for part in split_parts(keyed, holdout, seed))
    tested = durable(
        recommend.watched_items(fitted)
        .withColumnRenamed("watched", "fitted")
        .join(recommend.watched_items(held).withColumnRenamed("watched", "held"), "userId")
    )
    by_count = fitted.groupBy("courseId").count().orderBy(F.desc("count"), "courseId")
    # The catalogue sets the length of this list, not the data.
    popular = F.array(*[F.lit(r.courseId) for r in by_count.collect()]).cast("array<int>")
    lists = tested.select("*", F.lit("popular").alias("ranking"), popular.alias("courses"))
    model = fit_als(fitted, seed, user_blocks=user_blocks)
    best = recommend.best_items(model, k, tested, without="fitted")
    scored = tested.join(best, "userId").select(*tested.columns, F.lit("model").alias("ranking"), F.col("best.item").alias("courses"))
    lists = lists.unionByName(scored)
    listed = F.slice(F.array_except("courses", "fitted"), 1, k)
    counts = lists.groupBy("ranking").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.size("held")).alias("held_out"),
        F.sum(F.size(F.array_intersect(listed, "held"))).alias("hits"),
    )
    rankings = views.sparkSession.createDataFrame([("model",), ("popular",)], "ranking string")
    return rankings.join(counts, "ranking", "left").fillna(0).select(
        "*",
        F.try_divide("hits", F.col("users") * k).alias("precision"),
        F.try_divide("hits", "held_out").alias("recall"),
    )


def recommendations_preview(
    views: DataFrame, seed: int = 42, users: int = 5, k: int = TOP_K, user_blocks: int = 10
) -> DataFrame:
    """Top-``k`` lists of the ``users`` smallest user ids, beside each one's raw rows.

    ``history`` lists the user's rows as (courseId, rating) pairs sorted by
    course then rating, repeats and NULL ratings kept. Only the chosen users are
    scored.
    """
    rated = ratings(views, keep_nulls=False)
    model = fit_als(rated, seed, user_blocks=user_blocks)
    chosen = rated.select("userId").distinct().orderBy("userId").limit(users)
    recs = recommend.top_k(model, k, users=chosen)
    history = (
        ratings(views)
        .join(chosen, "userId", "left_semi")
        .groupBy("userId")
        .agg(F.array_sort(F.collect_list(F.struct("courseId", "rating"))).alias("history"))
    )
    return recs.join(history, "userId").select("userId", "rank", "courseId", "score", "history")


# --- jobs over a folder of tables -------------------------------------------


def _views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "course_views")


def course_rating_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's watched share scaled to a rating out of 100."""
    return ratings(_views(spark, folder))


def course_pair_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One rating per user and course from the mean of its repeated rows."""
    return pair_ratings(_views(spark, folder))


def course_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Views, viewers, mean share and share of all views per course."""
    return popularity(_views(spark, folder))


def course_watch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Courses watched, row count and summed share per user."""
    return watch_history(_views(spark, folder))


def course_user_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """User x course matrix of summed watched shares."""
    return user_course_matrix(_views(spark, folder))


def course_als_factors(spark: SparkSession, folder: str) -> DataFrame:
    """ALS user and course factors."""
    return als_factors(_views(spark, folder))


def course_als_holdout_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for held-out ratings of a model fitted on the rest."""
    return als_holdout(_views(spark, folder))


def course_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's five best-scoring courses beside the courses already watched."""
    return recommendations(_views(spark, folder))


def course_recommendations_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Five courses per user from one rating per user and course."""
    return pair_recommendations(_views(spark, folder))


def course_also_watched(spark: SparkSession, folder: str) -> DataFrame:
    """The five courses whose viewers overlap most with each course's own."""
    return also_watched(_views(spark, folder))


def course_recommender_test(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the recommender's and of the most popular courses among held-out pairs."""
    return recommender_test(_views(spark, folder))


def course_recs_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Top-five lists of five users beside their raw rows."""
    return recommendations_preview(_views(spark, folder))


def course_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of courses that at least one viewer in a hundred has all watched."""
    return bundles(_views(spark, folder))
