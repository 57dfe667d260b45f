"""Column statistics: correlations, typed descriptions and NULL / zero counts.

Every function here aggregates the input without shuffling its rows (partial
aggregation on the executors, then a small merge) in a fixed number of passes,
and reshapes the model-sized result into a long table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _long_table(agg_row: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into a long table by exploding an array of structs."""
    return agg_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _moment_matrix(df: DataFrame, parts: list[Column]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Means, sample standard deviations and correlation matrix of ``parts``, plus the row count.

    MLlib's ``Correlation`` centres the columns first and accumulates the
    Gramian with BLAS in one tree aggregation, so the cost per row is one small
    dense outer product and nothing but the d x d result leaves the executors.
    """
    vec = df.select(array_to_vector(F.array(*parts)).alias("v"))
    summary = vec.select(Summarizer.metrics("mean", "std", "count").summary(F.col("v")).alias("s")).head()["s"]
    n = int(summary["count"])
    means = summary["mean"].toArray()
    stds = np.nan_to_num(summary["std"].toArray())  # one row has no sample deviation
    if n < 2:
        return means, stds, np.full((len(parts), len(parts)), np.nan), n
    corr = Correlation.corr(vec, "v", "pearson").head()[0].toArray()
    return means, stds, corr, n


def _raw_second_moments(means: np.ndarray, stds: np.ndarray, corr: np.ndarray, n: int) -> np.ndarray:
    """E[x y] over rows for every pair of components (population moments)."""
    cov = np.where(np.isnan(corr), 0.0, corr) * np.outer(stds, stds) * ((n - 1) / n)
    return cov + np.outer(means, means)


def _pearson(cov: float, va: float, vb: float, scale_a: float, scale_b: float) -> float | None:
    # A variance that is rounding noise against the second moment means a constant column.
    if va <= 1e-12 * max(scale_a, 1e-300) or vb <= 1e-12 * max(scale_b, 1e-300):
        return None
    return float(min(1.0, max(-1.0, cov / math.sqrt(va * vb))))


def correlations(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    nulls: str = "zero",
    with_rows: bool = False,
    tags: Sequence[str] | None = None,
    tag_column: str = "stage",
) -> DataFrame:
    """Pearson correlation for each ordered pair ``(col_a, col_b)``.

    ``nulls='zero'`` reads NULL as 0 over all rows. ``nulls='pairwise'`` uses
    only the rows where both values are present, taking both means and standard
    deviations over exactly those rows, and is NULL with fewer than 2 rows.
    Either way the result is NULL when a column is constant. ``with_rows`` adds
    the number of rows used; ``tags``, one per pair, fill a leading
    ``tag_column``.

    The work is a fixed number of passes whatever the number of columns: row
    count and means, then MLlib's ``Summarizer`` and ``Correlation`` over one
    vector per row. For
    ``'pairwise'`` the vector holds each column centred by its mean (0 when
    NULL), its square, and a presence flag, so every masked count, sum, sum of
    squares and cross product is an entry of the one moment matrix. The p x p
    result is assembled on the driver.
    """
    if nulls not in ("zero", "pairwise"):
        raise ValueError("nulls must be 'zero' or 'pairwise'")
    spark = df.sparkSession
    columns = sorted({c for p in pairs for c in p})
    pos = {c: i for i, c in enumerate(columns)}
    p = len(columns)
    results: dict[tuple[str, str], tuple[int, float | None]] = {}
    # Row count and column means: a small first pass that also spares the
    # moment pass on an empty input.
    first = df.agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in columns]
    ).head()
    total = int(first["_n"])
    if total == 0:
        for a, b in pairs:
            results[(a, b)] = (0, None)
    elif nulls == "zero":
        parts = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]
        means, stds, corr, n = _moment_matrix(df, parts)
        for a, b in pairs:
            i, j = pos[a], pos[b]
            ok = n >= 2 and stds[i] > 0 and stds[j] > 0 and not np.isnan(corr[i, j])
            value = (1.0 if i == j else float(min(1.0, max(-1.0, corr[i, j])))) if ok else None
            results[(a, b)] = (n, value)
    else:
        shifted = [
            F.coalesce(F.col(c).cast("double") - F.lit(float(first[c] or 0.0)), F.lit(0.0)) for c in columns
        ]
        squares = [x * x for x in shifted]
        present = [F.col(c).isNotNull().cast("double") for c in columns]
        means, stds, corr, n = _moment_matrix(df, shifted + squares + present)
        m = _raw_second_moments(means, stds, corr, n)
        for a, b in pairs:
            i, j = pos[a], pos[b]
            u_i, u_j, w_i, w_j, m_i, m_j = i, j, p + i, p + j, 2 * p + i, 2 * p + j
            count = int(round(n * m[m_i, m_j]))
            value = None
            if count >= 2:
                f = n / count  # turns row means into means over the masked rows
                sa, sb = m[u_i, m_j] * f, m[u_j, m_i] * f
                qa, qb = m[w_i, m_j] * f, m[w_j, m_i] * f
                va, vb = qa - sa * sa, qb - sb * sb
                cov = m[u_i, u_j] * f - sa * sb
                value = _pearson(cov, va, vb, qa, qb)
                if value is not None and i == j:
                    value = 1.0
            results[(a, b)] = (count, value)
    rows = []
    for t, (a, b) in enumerate(pairs):
        count, value = results[(a, b)]
        row = ([tags[t]] if tags is not None else []) + [a, b]
        row += [count] if with_rows else []
        rows.append(tuple(row + [value]))
    schema = (f"{tag_column} string, " if tags is not None else "") + "col_a string, col_b string, "
    schema += ("rows bigint, " if with_rows else "") + "corr double"
    return spark.createDataFrame(rows, schema)


def all_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Every ordered pair of ``columns``, diagonal included, row-major."""
    return [(a, b) for a in columns for b in columns]


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, count, mean, stddev, min, max)`` per column, numbers as doubles.

    ``stddev`` is the sample standard deviation (NULL below two values); mean,
    min and max are NULL when a column has no value. Unlike
    ``DataFrame.describe`` the result is typed, not text.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            ).alias(c)
        )
    one = df.agg(*aggs)
    return _long_table(
        one,
        [
            F.struct(
                F.lit(c).alias("column"),
                F.col(c)["count"].cast("bigint").alias("count"),
                F.col(c)["mean"].alias("mean"),
                F.col(c)["stddev"].alias("stddev"),
                F.col(c)["min"].alias("min"),
                F.col(c)["max"].alias("max"),
            )
            for c in columns
        ],
    )


def null_and_zero_counts(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """``(column, rows, nulls, zeros)`` for every column of ``df``.

    ``zeros`` counts values equal to 0 in the ``numeric`` columns and is NULL for
    the others.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        parts = [F.count_if(F.col(c).isNull()).alias("nulls")]
        if c in numeric:
            parts.append(F.count_if(F.col(c) == F.lit(0)).alias("zeros"))
        else:
            parts.append(F.lit(None).cast("bigint").alias("zeros"))
        aggs.append(F.struct(*parts).alias(c))
    one = df.agg(*aggs)
    return _long_table(
        one,
        [
            F.struct(
                F.lit(c).alias("column"),
                F.col("_rows").alias("rows"),
                F.col(c)["nulls"].alias("nulls"),
                F.col(c)["zeros"].alias("zeros"),
            )
            for c in df.columns
        ],
    )


def value_counts(df: DataFrame, column: str, name: str = "rows") -> DataFrame:
    """Rows per distinct value of ``column``; NULL is one value of its own.

    A hot value is pre-aggregated on every executor before the shuffle, so skew
    costs nothing.
    """
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
