"""Gym contest entrants: a least-squares repetitions model and k-means segments.

Input ``gym_competitors``: CompetitorID, Gender, Age, Height, Weight, NoOfReps.
Gender is a category compared as exact text ('M', 'm' and 'M ' differ). Rows
with a NULL in any modelled column are left out of the models.

Jobs:

* :func:`gym_reps_regression` -- least squares of NoOfReps on Age, Height, Weight
  and Gender indicators over all entrants; fitted values per entrant.
* :func:`gym_least_squares_terms`, :func:`gym_reps_fit_metrics` -- its terms and fit.
* :func:`gym_gender_cleaning_effect` -- the same fit with Gender as typed and cleaned.
* :func:`gym_gender_one_hot` -- the Gender dictionary and indicator vectors.
* :func:`gym_kmeans_assign`, :func:`gym_kmeans_centers` -- one k-means fit (k = 4).
* :func:`gym_segment_sweep` -- k-means for k = 2..8 with sizes, SSE and silhouette.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.operators import clustering, metrics, models
from fitspark.operators.encode import assemble, category_index, fit_dictionaries, indicator_names, indicators
from fitspark.sources.tables import read_table

MEASURES = ("Age", "Height", "Weight")
MODEL_COLUMNS = ("Gender", "Age", "Height", "Weight", "NoOfReps")
CLUSTER_MEASURES = ("Age", "Height", "Weight", "NoOfReps")

# Reference SQL (DuckDB, over a view named gym_competitors) for the Gender encoding.
GYM_GENDER_ONE_HOT_SQL = """
WITH d AS (SELECT Gender, count(*) AS n FROM gym_competitors WHERE Gender IS NOT NULL GROUP BY Gender),
i AS (SELECT Gender, row_number() OVER (ORDER BY n DESC, Gender) - 1 AS idx, count(*) OVER () AS k FROM d)
SELECT g.CompetitorID, g.Gender, i.idx::DOUBLE AS gender_index,
       [CASE WHEN x = i.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END FOR x IN range(i.k - 1)] AS gender_vector
FROM gym_competitors g JOIN i ON g.Gender = i.Gender
"""


def complete_entrants(df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """Entrants with no NULL in ``columns``."""
    return df.dropna(subset=list(columns))


@dataclass
class RepsModel:
    """The fitted repetitions model, its rows and its feature names."""

    data: DataFrame  # CompetitorID, label, features
    model: object
    names: list[str]


def fit_reps_model(entrants: DataFrame, label: str = "NoOfReps", measures: Sequence[str] = MEASURES) -> RepsModel:
    """Ordinary least squares (no penalty) of ``label`` on measures and Gender indicators.

    Gender values are indexed by descending count (ties by text) and every value
    but the last gets an indicator, so an indicator's coefficient is that value's
    offset from the last one. The normal-equation solver makes one pass over the
    rows and solves the small system on the driver.
    """
    rows = complete_entrants(entrants, ["Gender", *measures, label])
    genders = fit_dictionaries(rows, ["Gender"])["Gender"]
    data = rows.select(
        "CompetitorID",
        F.col(label).cast("double").alias("label"),
        assemble(list(measures), [indicators("Gender", genders)]).alias("features"),
    )
    model = models.fit(models.linear_regression(0.0, 0.0, solver="normal"), data)
    return RepsModel(data, model, list(measures) + indicator_names("Gender", genders))


def reps_predictions(fitted: RepsModel) -> DataFrame:
    """``(CompetitorID, label, prediction)`` for every fitted entrant."""
    return models.score_linear(fitted.model, fitted.data).select("CompetitorID", "label", "prediction")


def gender_cleaning_effect(entrants: DataFrame) -> DataFrame:
    """``(variant, rows, categories, r2, rmse)`` of the repetitions model on raw and cleaned Gender.

    ``raw`` keeps Gender as typed ('M', 'm', ' F' are distinct categories);
    ``cleaned`` trims and upper-cases it first. Both fits use the same rows
    (Gender and the measures present), so the difference is the encoding alone.
    """
    cleaned = entrants.withColumn("Gender", F.upper(F.trim(F.col("Gender"))))
    parts = []
    for variant, rows in (("raw", entrants), ("cleaned", cleaned)):
        fitted = fit_reps_model(rows)
        categories = len([n for n in fitted.names if n.startswith("Gender=")]) + 1
        parts.append(
            metrics.regression_metrics(reps_predictions(fitted)).select(
                F.lit(variant).alias("variant"), "rows", F.lit(categories).cast("int").alias("categories"),
                "r2", "rmse",
            )
        )
    return parts[0].unionByName(parts[1])


def gender_one_hot(entrants: DataFrame) -> DataFrame:
    """``(CompetitorID, Gender, gender_index, gender_vector)`` for entrants with a Gender.

    The vector has one entry per Gender value except the least frequent, which
    is all zeros.
    """
    rows = entrants.where(F.col("Gender").isNotNull())
    genders = fit_dictionaries(rows, ["Gender"])["Gender"]
    return rows.select(
        "CompetitorID",
        "Gender",
        category_index("Gender", genders).alias("gender_index"),
        indicators("Gender", genders).alias("gender_vector"),
    )


@dataclass
class ClusterInput:
    """Entrants' unscaled feature vectors and the name of each coordinate."""

    data: DataFrame  # CompetitorID, features
    names: list[str]


def cluster_input(entrants: DataFrame, measures: Sequence[str] = CLUSTER_MEASURES) -> ClusterInput:
    """Unscaled vectors: Gender indicators (all but the last value), then the measures."""
    rows = complete_entrants(entrants, ["Gender", *measures])
    genders = fit_dictionaries(rows, ["Gender"])["Gender"]
    data = rows.select(
        "CompetitorID",
        F.concat(indicators("Gender", genders), assemble(list(measures))).alias("features"),
    )
    return ClusterInput(data, indicator_names("Gender", genders) + list(measures))


def kmeans_assignments(inp: ClusterInput, k: int = 4, seed: int = 42) -> DataFrame:
    """``(CompetitorID, cluster, center, sq_distance)`` from one seeded k-means fit."""
    model = clustering.fit_kmeans(inp.data, k, seed)
    return clustering.assign(model, inp.data).select("CompetitorID", "cluster", "center", "sq_distance")


def kmeans_centers(spark: SparkSession, inp: ClusterInput, k: int = 4, seed: int = 42) -> DataFrame:
    """``(cluster, feature, value, size)``: each centre coordinate by feature name."""
    model = clustering.fit_kmeans(inp.data, k, seed)
    rows = [
        (c, name, float(v))
        for c, center in enumerate(model.clusterCenters())
        for name, v in zip(inp.names, center)
    ]
    coords = spark.createDataFrame(rows, "cluster int, feature string, value double")
    sizes = clustering.assign(model, inp.data).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return coords.join(sizes, "cluster", "left").select(
        "cluster", "feature", "value", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size")
    )


def segment_sweep(
    spark: SparkSession,
    inp: ClusterInput,
    ks: Sequence[int] = range(2, 9),
    seed: int = 42,
    parallelism: int | None = None,
) -> DataFrame:
    """``(k, cluster, center, size, sse, silhouette)`` for every k and cluster holding rows.

    The feature table is persisted once and the fits run concurrently, by
    default all k at once (``parallelism`` jobs in flight). Each k
    costs its fit plus two passes (per-cluster statistics with the squared
    distances to the centres, then the mean silhouette); no pairwise distances
    are formed.
    """
    data = inp.data.persist(StorageLevel.MEMORY_AND_DISK)
    dim = len(inp.names)

    def one(k: int) -> list[tuple]:
        model = clustering.fit_kmeans(data, k, seed)
        assigned = clustering.assign(model, data)
        stats = clustering.cluster_stats(
            assigned, "cluster", dim, extra=(F.sum("sq_distance").alias("_d"),)
        ).collect()
        sse = float(sum(r["_d"] for r in stats))
        sil = assigned.agg(F.avg(clustering.silhouette_from_stats(assigned, "cluster", stats))).head()[0]
        centers = model.clusterCenters()
        return [
            (k, int(r["cluster"]), [float(v) for v in centers[int(r["cluster"])]], int(r["n"]), sse, sil)
            for r in sorted(stats, key=lambda r: r["cluster"])
        ]

    try:
        ks = list(ks)
        with ThreadPoolExecutor(max_workers=max(1, parallelism or len(ks))) as pool:
            rows = [row for part in pool.map(one, ks) for row in part]
    finally:
        data.unpersist()
    return spark.createDataFrame(
        rows, "k int, cluster int, center array<double>, size bigint, sse double, silhouette double"
    )


# --- jobs over a folder of tables -------------------------------------------


def gym_reps_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted repetitions per entrant: ``(CompetitorID, label, prediction)``."""
    return reps_predictions(fit_reps_model(read_table(spark, folder, "gym_competitors")))


def gym_least_squares_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and coefficients of the repetitions model: ``(term, coefficient)``."""
    fitted = fit_reps_model(read_table(spark, folder, "gym_competitors"))
    return models.terms(spark, fitted.model, fitted.names)


def gym_reps_fit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """R2 and RMSE of the repetitions model on its own rows: ``(rows, r2, rmse)``."""
    return metrics.regression_metrics(
        reps_predictions(fit_reps_model(read_table(spark, folder, "gym_competitors")))
    )


def gym_gender_cleaning_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Fit of the repetitions model with Gender as typed and with Gender cleaned."""
    return gender_cleaning_effect(read_table(spark, folder, "gym_competitors"))


def gym_gender_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Gender index and indicator vector per entrant."""
    return gender_one_hot(read_table(spark, folder, "gym_competitors"))


def gym_kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of four k-means centres per entrant."""
    return kmeans_assignments(cluster_input(read_table(spark, folder, "gym_competitors")))


def gym_kmeans_centers(spark: SparkSession, folder: str) -> DataFrame:
    """The four k-means centres, coordinate by coordinate, with cluster sizes."""
    return kmeans_centers(spark, cluster_input(read_table(spark, folder, "gym_competitors")))


def gym_segment_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """K-means for k = 2..8 with sizes, centres, SSE and silhouette."""
    return segment_sweep(spark, cluster_input(read_table(spark, folder, "gym_competitors")))
