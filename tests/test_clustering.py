"""Cluster quality against brute force and k-means on separated groups."""

import random

import numpy as np
import pytest

from fitspark.operators import clustering


def _points(spark, seed=3):
    rnd = random.Random(seed)
    rows = []
    for g, (cx, cy) in enumerate([(0, 0), (10, 10), (0, 12)]):
        for _ in range(25 if g else 1 + 24 * (seed % 2)):
            rows.append((f"g{g}", [cx + rnd.gauss(0, 1), cy + rnd.gauss(0, 1)]))
    rows.append(("lone", [5.0, 5.0]))  # a cluster of one row
    return spark.createDataFrame(rows, "cluster string, features array<double>"), rows


def _brute(rows):
    x = np.array([r[1] for r in rows])
    lab = [r[0] for r in rows]
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    labels = sorted(set(lab))
    scores = []
    for i, li in enumerate(lab):
        own = [j for j, lj in enumerate(lab) if lj == li and j != i]
        if not own:
            scores.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, [j for j, lj in enumerate(lab) if lj == other]].mean() for other in labels if other != li)
        scores.append(0.0 if a == b else (b - a) / max(a, b))
    sse = sum(((x[[k for k, l in enumerate(lab) if l == c]] - x[[k for k, l in enumerate(lab) if l == c]].mean(0)) ** 2).sum() for c in labels)
    return float(np.mean(scores)), float(sse)


@pytest.mark.parametrize("seed", [3, 4])
def test_quality_matches_brute_force(spark, seed):
    df, rows = _points(spark, seed)
    q = clustering.cluster_quality(df, "cluster", 2).head()
    sil, sse = _brute(rows)
    assert q.rows == len(rows) and q.clusters == len({r[0] for r in rows})
    assert q.silhouette == pytest.approx(sil, abs=1e-9)
    assert q.sse == pytest.approx(sse, rel=1e-9)


def test_kmeans_recovers_separated_groups(spark):
    rows = [([0.0 + i * 0.01, 0.0],) for i in range(20)] + [([100.0 + i * 0.01, 100.0],) for i in range(20)]
    df = spark.createDataFrame(rows, "features array<double>")
    model = clustering.fit_kmeans(df, 2, seed=1)
    out = clustering.assign(model, df).collect()
    first = {r.cluster for r in out[:20]}
    second = {r.cluster for r in out[20:]}
    assert len(first) == 1 and len(second) == 1 and first != second
    assert sum(r.sq_distance for r in out) == pytest.approx(model.summary.trainingCost, rel=1e-9)
