"""Subscriber snapshots: next-month engagement forecast and inactivity classifier.

Input ``subscriber_views``: one row per subscriber and month-end snapshot.
View counts of zero often arrive as NULL, so the models read NULL firstSub and
view counts as 0. Only active snapshots (``is_cancelled = false``; NULL is
dropped) are modelled. Categories (payment method, country, rebill period)
are exact text; a NULL category gets no indicator.

Jobs: data profiling (NULL and zero counts, dictionaries, target
correlations, repeated deliveries), monthly activity and cohort retention,
training rows and feature vectors, the tuned penalised linear
forecast and the tuned penalised logistic classifier with their grids, terms
and scores, a plain ridge-logistic fit on the numeric features, a saved inactivity
model that ranks the newest month's subscribers by risk, and a month-by-month
backtest of the forecast.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitspark.functions.columns import fill_zero, inactive
from fitspark.operators import metrics, models, stats
from fitspark.operators.encode import category_counts
from fitspark.operators.packed import part_grams
from fitspark.operators.ranking import add_rank
from fitspark.operators.tuning import grid_table
from fitspark.plans.oracle_sql import category_index_sql, correlation_sql
from fitspark.plans.tuned import Features, FeatureSpec, TunedRun, fit_report, run_tuned, terms_report
from fitspark.session import shared_folder
from fitspark.sources.tables import read_table

FILLED = ("firstSub", "all_time_views", "last_month_views", "next_month_views")
NUMERIC = ("rebill_period_in_months", "firstSub", "age", "all_time_views", "last_month_views", "next_month_views")
CATEGORIES = ("payment_method_type", "country", "rebill_period_in_months")
NUMERIC_FEATURES = ("firstSub", "age", "all_time_views", "last_month_views")

# Rows equal in these columns are copies of one snapshot.
SNAPSHOT_KEY = ("subscriber_id", "observation_date")
REG_PARAMS = (0.01, 0.1, 0.3, 0.5, 0.7, 1.0)
ELASTIC_NETS = (0.0, 0.5, 1.0)

FEATURES = FeatureSpec(NUMERIC_FEATURES, CATEGORIES, drop_last=True)

# Reference SQL (DuckDB, over a view named subscriber_views) for the deterministic jobs.
SUBSCRIBER_FILL_NULLS_SQL = """
SELECT subscriber_id, observation_date, payment_method_type, country, rebill_period_in_months,
       coalesce(firstSub, 0) AS firstSub, age, coalesce(all_time_views, 0) AS all_time_views,
       coalesce(last_month_views, 0) AS last_month_views,
       coalesce(next_month_views, 0) AS next_month_views, is_cancelled
FROM subscriber_views
"""
SUBSCRIBER_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, (count(*) - count({c}))::BIGINT AS nulls, "
    + (f"count_if({c} = 0)::BIGINT" if c in NUMERIC else "NULL::BIGINT")
    + " AS zeros FROM subscriber_views"
    for c in (
        "subscriber_id", "observation_date", "payment_method_type", "country",
        "rebill_period_in_months", "firstSub", "age", "all_time_views", "last_month_views",
        "next_month_views", "is_cancelled",
    )
)
SUBSCRIBER_TRAINING_ROWS_SQL = """
SELECT subscriber_id, payment_method_type, country, rebill_period_in_months,
       coalesce(firstSub, 0) AS firstSub, age, coalesce(all_time_views, 0) AS all_time_views,
       coalesce(last_month_views, 0) AS last_month_views, coalesce(next_month_views, 0) AS label,
       CASE WHEN next_month_views > 0 THEN 0 ELSE 1 END AS inactive
FROM subscriber_views WHERE is_cancelled = false
"""
SUBSCRIBER_MONTHLY_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscriber_views)
SELECT observation_date, count(*) AS subscribers, count_if(is_cancelled) AS cancelled,
       count_if(is_cancelled = false AND coalesce(next_month_views, 0) <= 0) AS inactive_next,
       avg(coalesce(last_month_views, 0)) AS mean_last_month_views
FROM d GROUP BY observation_date
"""
SUBSCRIBER_SNAPSHOT_COPIES_SQL = """
SELECT observation_date, count(*) AS snapshots, sum(n - 1)::BIGINT AS extra_copies
FROM (SELECT subscriber_id, observation_date, count(*) AS n FROM subscriber_views GROUP BY 1, 2)
GROUP BY observation_date
"""
SUBSCRIBER_COHORT_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT subscriber_id, observation_date FROM subscriber_views),
c AS (SELECT subscriber_id, min(observation_date) AS cohort FROM d GROUP BY subscriber_id),
m AS (
  SELECT c.cohort, d.observation_date, count(*) AS subscribers
  FROM d JOIN c ON d.subscriber_id = c.subscriber_id GROUP BY c.cohort, d.observation_date
)
SELECT cohort, date_diff('month', cohort, observation_date)::INTEGER AS months_since, subscribers,
       subscribers / first_value(subscribers) OVER (PARTITION BY cohort ORDER BY observation_date) AS retention
FROM m
"""
SUBSCRIBER_CATEGORY_INDEX_SQL = category_index_sql("subscriber_views", CATEGORIES)
SUBSCRIBER_TARGET_CORRELATION_SQL = (
    "SELECT col_b AS \"column\", corr FROM ("
    + correlation_sql("subscriber_views", [("next_month_views", c) for c in NUMERIC])
    + ")"
)


def monthly_activity(views: DataFrame) -> DataFrame:
    """Per month-end: subscribers, cancellations, next-month inactivity and mean views.

    Files delivered twice repeat whole snapshots, so snapshots are first made
    unique on (subscriber_id, observation_date); the counts are then one
    aggregation per month.
    """
    unique = views.dropDuplicates(["subscriber_id", "observation_date"])
    active = F.col("is_cancelled") == F.lit(False)
    return unique.groupBy("observation_date").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
        F.count_if(active & (F.coalesce(F.col("next_month_views"), F.lit(0)) <= 0)).alias("inactive_next"),
        F.avg(F.coalesce(F.col("last_month_views"), F.lit(0))).alias("mean_last_month_views"),
    )


def snapshot_copies(views: DataFrame) -> DataFrame:
    """``(observation_date, snapshots, extra_copies)``: repeated deliveries per month.

    ``snapshots`` counts distinct (subscriber, month) snapshots and
    ``extra_copies`` the rows beyond the first of each; copies are merged by a
    partial aggregation, so a snapshot delivered very many times costs nothing
    extra.
    """
    per_snapshot = views.groupBy("subscriber_id", "observation_date").agg(F.count(F.lit(1)).alias("_n"))
    return per_snapshot.groupBy("observation_date").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum(F.col("_n") - 1).alias("extra_copies"),
    )


def cohort_retention(views: DataFrame) -> DataFrame:
    """``(cohort, months_since, subscribers, retention)``: who is still present N months on.

    A subscriber's cohort is the month-end of their first snapshot. Snapshots
    are made unique first (double deliveries), then each month counts the
    cohort's subscribers holding a snapshot; retention divides by the cohort's
    size. The per-subscriber first month is a partial aggregate joined back on
    the subscriber key; the result has one row per (cohort, month).
    """
    unique = views.select("subscriber_id", "observation_date").dropDuplicates()
    first = unique.groupBy("subscriber_id").agg(F.min("observation_date").alias("cohort"))
    counts = (
        unique.join(first, "subscriber_id")
        .groupBy("cohort", "observation_date")
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )

    def month(c):
        # Months since year 0, so differences count calendar months.
        return F.year(c) * 12 + F.month(c)

    # One row per (cohort, month): the window runs over the cohort grid, not the rows.
    size = F.first("subscribers").over(Window.partitionBy("cohort").orderBy("observation_date"))
    return counts.select(
        "cohort",
        (month(F.col("observation_date")) - month(F.col("cohort"))).cast("int").alias("months_since"),
        "subscribers",
        (F.col("subscribers") / size).alias("retention"),
    )


def active_rows(views: DataFrame, exclude_cancelled: bool = True) -> DataFrame:
    """Active snapshots with zero fills and both labels.

    Keeps every source column (next_month_views filled) and adds ``label``
    (next month's views, NULL as 0) and ``inactive`` (1 when next month's views
    are NULL or not above 0). With ``exclude_cancelled=False`` cancelled
    snapshots are kept too, so models also learn from subscribers who left.
    """
    active = views.where(F.col("is_cancelled") == F.lit(False)) if exclude_cancelled else views
    return fill_zero(
        active.withColumn("inactive", inactive("next_month_views")), FILLED
    ).withColumn("label", F.col("next_month_views"))


def training_rows(views: DataFrame) -> DataFrame:
    """Active snapshots as modelling rows, labelled for both models."""
    return active_rows(views).select(
        "subscriber_id", "payment_method_type", "country", "rebill_period_in_months",
        "firstSub", "age", "all_time_views", "last_month_views",
        F.col("label").cast("int").alias("label"), F.col("inactive").cast("int").alias("inactive"),
    )


def feature_vectors(views: DataFrame) -> DataFrame:
    """``(subscriber_id, observation_date, label, features)`` per active snapshot.

    Dictionaries are learned from the active rows; each category block drops
    its last value. The vector is built by the sparse encoder the models use
    and only then expanded to an array, so the plan does not grow with the
    number of categories.
    """
    rows = active_rows(views)
    features = FEATURES.fit(rows)
    return features.vectors(rows).select(
        "subscriber_id", "observation_date", F.col("label").cast("double").alias("label"),
        vector_to_array(F.col(models.VECTOR)).alias("features"),
    )


def target_correlation(views: DataFrame, target: str = "next_month_views", columns: Sequence[str] = NUMERIC) -> DataFrame:
    """``(column, corr)``: correlation of ``target`` with each column, NULL read as 0."""
    return stats.correlations(views, [(target, c) for c in columns]).select(
        F.col("col_b").alias("column"), "corr"
    )


def engagement_model(
    views: DataFrame,
    seed: int = 42,
    holdout: float = 0.1,
    validation: float = 0.1,
    reg_params: Sequence[float] = REG_PARAMS,
    elastic_nets: Sequence[float] = ELASTIC_NETS,
    parallelism: int = 4,
    exclude_cancelled: bool = True,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORIES,
) -> TunedRun:
    """Tuned penalised least squares of next month's views on active snapshots."""
    rows = active_rows(views, exclude_cancelled).withColumn("label", F.col("label").cast("double"))
    return run_tuned(
        rows, FeatureSpec(list(numeric), list(categorical)), "linear", reg_params, elastic_nets, holdout, validation, seed, parallelism,
        key_columns=SNAPSHOT_KEY,
    )


def inactivity_model(
    views: DataFrame,
    seed: int = 42,
    holdout: float = 0.1,
    validation: float = 0.1,
    reg_params: Sequence[float] = REG_PARAMS,
    elastic_nets: Sequence[float] = ELASTIC_NETS,
    parallelism: int = 4,
    exclude_cancelled: bool = True,
    selection: str = "accuracy",
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORIES,
) -> TunedRun:
    """Tuned penalised logistic model of inactivity next month.

    Grid points are compared by validation ``selection``: ``'accuracy'`` or
    ``'r2'`` of the 0/1 predictions, which ranks like accuracy when both
    classes occur.
    """
    rows = active_rows(views, exclude_cancelled).withColumn("label", F.col("inactive").cast("double"))
    return run_tuned(
        rows, FeatureSpec(list(numeric), list(categorical)), "logistic", reg_params, elastic_nets, holdout, validation, seed, parallelism,
        key_columns=SNAPSHOT_KEY, selection=selection,
    )


def classifier_report(run: TunedRun) -> DataFrame:
    """``(split, metric, value)``: counts, accuracy, recall, precision and the chosen penalty."""
    names = ("rows", "tp", "fp", "fn", "tn", "accuracy", "recall", "precision")
    parts = []
    for split, df in (("train", run.train), ("holdout", run.holdout)):
        summary = metrics.binary_summary(df)
        cells = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]
        cells.append(F.struct(F.lit("reg_param").alias("metric"), F.lit(run.reg_param).alias("value")))
        cells.append(F.struct(F.lit("elastic_net").alias("metric"), F.lit(run.elastic_net).alias("value")))
        parts.append(
            summary.select(F.explode(F.array(*cells)).alias("m")).select(
                F.lit(split).alias("split"), "m.metric", "m.value"
            )
        )
    return parts[0].unionByName(parts[1])


def logistic_numeric(views: DataFrame, reg_param: float = 0.01, elastic_net: float = 0.0):
    """Ridge-logistic model of inactivity on the four numeric features, all active rows."""
    rows = training_rows(views).select(
        "subscriber_id", F.col("inactive").alias("label"),
        F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES]).alias("features"),
    )
    est = models.logistic_regression(reg_param, elastic_net, max_iter=200, tol=1e-10)
    return rows, models.fit(est, rows.withColumn("label", F.col("label").cast("double")))


def newest_month(views: DataFrame) -> datetime.date | None:
    """The latest month with an active snapshot."""
    return active_rows(views).agg(F.max("observation_date")).head()[0]


def train_inactivity(views: DataFrame, path: str, seed: int = 42, **options) -> None:
    """Fit the tuned inactivity model on all months before the newest and save it.

    The new folder ``path`` gets the model with its columns and category encodings; ``options`` go
    to :func:`inactivity_model`.
    """
    past = views.where(F.col("observation_date") < F.lit(newest_month(views)))
    run = inactivity_model(past, seed, holdout=0.0, **options)
    run.model.save(f"{path}/model")
    run.features.save(f"{path}/features", views.sparkSession)


def watchlist(views: DataFrame, path: str) -> DataFrame:
    """``(subscriber_id, observation_date, probability, risk_rank)`` of the newest month.

    Loads the model saved in ``path`` and ranks active subscribers by their
    probability of watching nothing next month, ties by the smaller id. Views of the
    next month are not read. A subscriber whose rows differ counts with the highest
    probability.
    """
    spark = views.sparkSession
    model = LogisticRegressionModel.load(f"{path}/model")
    features = Features.load(f"{path}/features", spark)
    newest = active_rows(views).where(F.col("observation_date") == F.lit(newest_month(views)))
    scored = model.transform(features.vectors(newest))
    risks = scored.groupBy("subscriber_id", "observation_date").agg(
        F.max(models.probability_of_one("_probability")).alias("probability")
    )
    return add_rank(risks, [F.desc("probability"), F.asc("subscriber_id")], "risk_rank").select(
        "subscriber_id", "observation_date", "probability", F.col("risk_rank").cast("long")
    )


def backtest(views: DataFrame, first_months: int = 12, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Forecast every month after the first ones with a model of all earlier months.

    The penalty is searched once, over the first ``first_months`` months. Returns
    ``observation_date``, ``train_rows``, ``rows``, ``rmse`` of the forecasts,
    ``naive_rmse`` of repeating last month's views, ``reg_param`` and ``elastic_net``.
    """
    columns = {*SNAPSHOT_KEY, *NUMERIC_FEATURES, *CATEGORIES, "next_month_views", "is_cancelled"}
    active = views.select(*columns).where("is_cancelled = false").persist(StorageLevel.MEMORY_AND_DISK)
    rows = active_rows(active).withColumn("label", F.col("label").cast("double"))
    months = sorted(r[0] for r in active.select("observation_date").distinct().collect())
    schema = (
        "observation_date date, train_rows long, rows long, rmse double, naive_rmse double, "
        "reg_param double, elastic_net double"
    )
    tested = months[first_months:]
    if not tested:
        return views.sparkSession.createDataFrame([], schema)
    date = F.col("observation_date")
    best = engagement_model(active.where(date < F.lit(tested[0])), seed, holdout=0.0).search.best

    # One pass adds up every month; sums of months are all that the fits and errors need.
    every = FeatureSpec(list(NUMERIC_FEATURES), list(CATEGORIES), drop_last=False).fit(rows)
    names, numbers = every.names(), len(NUMERIC_FEATURES)
    number = F.array_position(F.array(*[F.lit(m) for m in months]), date).cast("int").alias("part")
    grams = part_grams(
        every.vectors(rows).select(number, "label", models.VECTOR), numbers, len(names) - numbers, len(CATEGORIES)
    )
    active.unpersist()
    # The sums have the label after the numbers.
    place = {name: i + (i >= numbers) for i, name in enumerate(names)}

    def test(at: int) -> tuple:
        past, now = sum(grams[i] for i in range(1, at)), grams[at]
        columns = list(range(numbers))
        for c in CATEGORIES:
            # The past's own encoding: its most frequent categories first, without the last.
            seen = [(-past[-1, place[f"{c}={v}"]], v) for v in every.dictionaries[c]]
            columns += [place[f"{c}={v}"] for count, v in sorted(seen) if count][:-1]
        columns += [numbers, -1]
        estimator = models.linear_regression(best.reg_param, best.elastic_net)
        found = models.fit_moments(views.sparkSession, estimator, past[np.ix_(columns, columns)])
        error, naive = np.zeros((2, len(now)))
        error[columns] = [*found[:-1], -1, found[-1]]
        naive[[NUMERIC_FEATURES.index("last_month_views"), numbers]] = 1, -1
        errors = [float(np.sqrt(max(e @ now @ e, 0) / now[-1, -1])) for e in (error, naive)]
        return (months[at - 1], int(past[-1, -1]), int(now[-1, -1]), *errors, best.reg_param, best.elastic_net)

    with ThreadPoolExecutor(parallelism) as pool:
        results = list(pool.map(test, range(first_months + 1, len(months) + 1)))
    return views.sparkSession.createDataFrame(results, schema)


# --- jobs over a folder of tables -------------------------------------------


def _views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscriber_views")


def subscriber_fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot with NULL view counts and firstSub replaced by 0."""
    return fill_zero(_views(spark, folder), FILLED)


def subscriber_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and zero counts per column."""
    return stats.null_and_zero_counts(_views(spark, folder), NUMERIC)


def subscriber_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Active snapshots with zero fills and both labels."""
    return training_rows(_views(spark, folder))


def subscriber_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency dictionaries of payment method, country and rebill period."""
    return category_counts(_views(spark, folder), CATEGORIES)


def subscriber_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric feature vector of every active snapshot."""
    return feature_vectors(_views(spark, folder))


def subscriber_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of next month's views with each numeric column."""
    return target_correlation(_views(spark, folder))


def subscriber_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers, cancellations, inactivity and mean views per month."""
    return monthly_activity(_views(spark, folder))


def subscriber_snapshot_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct snapshots and repeated deliveries per month."""
    return snapshot_copies(_views(spark, folder))


def subscriber_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each sign-up cohort still subscribed N months later."""
    return cohort_retention(_views(spark, folder))


def engagement_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fit of the tuned views forecast on training and holdout rows."""
    return fit_report(engagement_model(_views(spark, folder)))


def engagement_grid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Validation R2 of every grid point of the views forecast search."""
    return grid_table(spark, engagement_model(_views(spark, folder)).search, "validation_r2")


def engagement_model_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept, coefficients and chosen penalty of the tuned views forecast."""
    return terms_report(spark, engagement_model(_views(spark, folder)))


def engagement_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned forecast for every active snapshot, with its split."""
    run = engagement_model(_views(spark, folder))
    cols = ["subscriber_id", "observation_date", "label", "prediction"]
    return run.train.select(*cols, F.lit("train").alias("split")).unionByName(
        run.holdout.select(*cols, F.lit("holdout").alias("split"))
    )


def inactivity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rates of the tuned inactivity classifier on both splits."""
    return classifier_report(inactivity_model(_views(spark, folder)))


def inactivity_grid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Validation accuracy of every grid point of the classifier search."""
    return grid_table(spark, inactivity_model(_views(spark, folder)).search, "validation_accuracy")


def inactivity_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of the ridge-logistic inactivity model on numeric features."""
    _, model = logistic_numeric(_views(spark, folder))
    return models.terms(spark, model, list(NUMERIC_FEATURES))


def inactivity_logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, probability and class of the ridge-logistic model per active snapshot."""
    rows, model = logistic_numeric(_views(spark, folder))
    return models.score_logistic(model, rows).select(
        "subscriber_id", F.col("label").cast("int").alias("label"), "margin", "probability",
        F.col("prediction").cast("int").alias("prediction"),
    )


def inactivity_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """The newest month's active subscribers by their risk of watching nothing next month.

    The model is saved to a new folder under the cluster's shared checkpoint folder.
    """
    shared = shared_folder(spark)
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{shared}/inactivity-{uuid.uuid4().hex}"
    train_inactivity(_views(spark, folder), path)
    return watchlist(_views(spark, folder), path)


def engagement_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The views forecast tested month by month against repeating last month's views."""
    return backtest(_views(spark, folder))
