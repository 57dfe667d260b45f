"""K-means clustering and cluster quality (SSE and silhouette).

K-means is MLlib's, Euclidean, on the features as given: nothing is scaled, so
large-valued features (height, weight) dominate small ones (a 0/1 indicator).

Quality measures never build pairs of rows. For squared Euclidean distance the
mean distance from a point x to the rows of cluster k is
``|x|^2 - 2 x.S_k / N_k + Q_k / N_k`` with ``N_k`` rows, vector sum ``S_k`` and
sum of squared norms ``Q_k``; those per-cluster statistics are one aggregation
and are sized by the number of clusters times the dimension. The silhouette is
then one more pass over the rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitspark.operators.models import VECTOR


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def _dot(a: Column, b: Column) -> Column:
    return _sum(F.zip_with(a, b, lambda x, y: x * y))


def sq_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two ``array<double>`` columns."""
    return _sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def kmeans(k: int, seed: int = 42, max_iter: int = 20) -> KMeans:
    """A Euclidean k-means estimator (k-means|| initialisation) on the features array."""
    return KMeans(featuresCol=VECTOR, predictionCol="cluster", k=k, seed=seed, maxIter=max_iter)


def fit_kmeans(df: DataFrame, k: int, seed: int = 42, features: str = "features") -> KMeansModel:
    """Fit seeded k-means on an ``array<double>`` features column."""
    return kmeans(k, seed).fit(df.withColumn(VECTOR, array_to_vector(F.col(features))))


def centers_array(model: KMeansModel) -> Column:
    """The fitted centres as a literal ``array<array<double>>`` indexed by cluster."""
    return F.array(
        *[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()]
    )


def assign(model: KMeansModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Append ``cluster`` (nearest centre), ``center`` and ``sq_distance`` to each row."""
    scored = model.transform(df.withColumn(VECTOR, array_to_vector(F.col(features)))).drop(VECTOR)
    centers = centers_array(model)
    return scored.withColumn("cluster", F.col("cluster").cast("int")).withColumn(
        "center", F.element_at(centers, F.col("cluster") + 1)
    ).withColumn("sq_distance", sq_distance(F.col(features), F.col("center")))


def cluster_stats(
    df: DataFrame, cluster: str, dim: int, features: str = "features", extra: tuple[Column, ...] = ()
) -> DataFrame:
    """Per cluster: ``n``, vector sum ``s``, sum of squared norms ``q`` and ``sse`` to its mean.

    ``dim`` is the length of the features array. Sums are taken coordinate by
    coordinate; ``sse`` uses population variances, which is exact and stable.
    ``extra`` aggregates are computed in the same pass.
    """
    x = F.col(features)
    empty = F.array().cast("array<double>")
    agg = df.groupBy(F.col(cluster).alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.array(*[F.sum(x[i]) for i in range(dim)]) if dim else empty).alias("s"),
        F.sum(_dot(x, x)).alias("q"),
        (_sum(F.array(*[F.var_pop(x[i]) for i in range(dim)])) if dim else F.lit(0.0)).alias("_var_sum"),
        *extra,
    )
    return agg.withColumn("sse", F.col("_var_sum") * F.col("n")).drop("_var_sum")


def silhouette_from_stats(df: DataFrame, cluster: str, stats: list, features: str = "features") -> Column:
    """Per-row silhouette ``(b - a) / max(a, b)`` under squared Euclidean distance.

    ``a`` is the mean distance to the other rows of the row's own cluster and
    ``b`` the smallest mean distance to another cluster's rows. A row alone in
    its cluster, or with ``a = b``, scores 0. ``stats`` are the collected rows of
    :func:`cluster_stats` (one per cluster).
    """
    x = F.col(features)
    xx = _dot(x, x)
    own = None
    others = []
    for r in stats:
        s = F.array(*[F.lit(float(v)) for v in r["s"]])
        n = float(r["n"])
        total = F.lit(n) * xx - F.lit(2.0) * _dot(x, s) + F.lit(float(r["q"]))
        is_own = F.col(cluster) == F.lit(r["cluster"])
        own_a = F.when(F.lit(n) > 1, total / F.lit(max(n - 1.0, 1.0))).otherwise(F.lit(None))
        own = F.when(is_own, own_a) if own is None else own.when(is_own, own_a)
        others.append(F.when(~is_own, total / F.lit(n)))
    if own is None:
        return F.lit(None).cast("double")
    a = own
    b = F.least(*others) if len(others) > 1 else others[0]
    lone = a.isNull()
    score = F.when(lone | b.isNull(), F.lit(0.0)).when(a < b, F.lit(1.0) - a / b).when(
        a > b, b / a - F.lit(1.0)
    ).otherwise(F.lit(0.0))
    return score


def cluster_quality(
    df: DataFrame, cluster: str, dim: int, features: str = "features"
) -> DataFrame:
    """One row ``(rows, clusters, sse, silhouette)`` for a given assignment.

    ``sse`` is the total squared distance of rows to their cluster mean; the
    silhouette is the mean of :func:`silhouette_from_stats` over rows.
    """
    stats_df = cluster_stats(df, cluster, dim, features)
    stats = stats_df.collect()
    sse = float(sum(r["sse"] for r in stats)) if stats else None
    sil = silhouette_from_stats(df, cluster, stats, features)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(stats)).cast("bigint").alias("clusters"),
        F.lit(sse).cast("double").alias("sse"),
        F.avg(sil).alias("silhouette"),
    )
