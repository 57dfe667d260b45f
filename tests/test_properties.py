"""Property-based checks of the split and the correlations on generated frames."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitspark.operators import stats
from fitspark.operators.split import hash_split

rows_strategy = st.lists(
    st.tuples(st.integers(0, 5), st.one_of(st.none(), st.sampled_from(["a", "b", " a"]))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5), seed=st.integers(0, 1000))
def test_split_ignores_partitioning(spark, rows, parts, seed):
    df = spark.createDataFrame(rows, "k int, t string")
    one = hash_split(df.coalesce(1), holdout=0.3, seed=seed)
    many = hash_split(df.repartition(parts), holdout=0.3, seed=seed)

    def counts(x):
        return sorted((tuple(r) for r in x.groupBy("k", "t", "split").count().collect()), key=str)

    assert counts(one) == counts(many)
    assert one.count() == len(rows)


values = st.one_of(st.none(), st.integers(-50, 50).map(float))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(values, values, values), min_size=0, max_size=40))
def test_correlations_match_numpy(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double")
    cols = ["a", "b", "c"]
    for nulls in ("zero", "pairwise"):
        out = {(r.col_a, r.col_b): r.corr for r in stats.correlations(df, stats.all_pairs(cols), nulls).collect()}
        for i, a in enumerate(cols):
            for j, b in enumerate(cols):
                if nulls == "zero":
                    x = np.array([r[i] or 0.0 for r in rows])
                    y = np.array([r[j] or 0.0 for r in rows])
                else:
                    kept = [r for r in rows if r[i] is not None and r[j] is not None]
                    x = np.array([r[i] for r in kept])
                    y = np.array([r[j] for r in kept])
                if len(x) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
                    assert out[(a, b)] is None
                else:
                    want = float(np.corrcoef(x, y)[0, 1])
                    assert out[(a, b)] == pytest.approx(want, abs=1e-9), (nulls, a, b)
                    assert -1.0 <= out[(a, b)] <= 1.0
                    assert not math.isnan(out[(a, b)])


points = st.lists(
    st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(-5, 5), st.integers(-5, 5)), min_size=1, max_size=30
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=points)
def test_cluster_quality_matches_brute_force(spark, rows):
    from fitspark.operators.clustering import cluster_quality

    df = spark.createDataFrame([(c, [float(a), float(b)]) for c, a, b in rows], "cluster string, features array<double>")
    got = cluster_quality(df, "cluster", 2).head()
    x = np.array([[a, b] for _, a, b in rows], float)
    lab = [c for c, _, _ in rows]
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    labels = sorted(set(lab))
    scores = []
    for i, li in enumerate(lab):
        own = [j for j, lj in enumerate(lab) if lj == li and j != i]
        others = [np.mean([d[i, j] for j, lj in enumerate(lab) if lj == o]) for o in labels if o != li]
        if not own or not others:
            scores.append(0.0)
            continue
        a, b = float(np.mean(d[i, own])), float(min(others))
        scores.append(0.0 if a == b else (b - a) / max(a, b))
    sse = sum(float(((x[[k for k, l in enumerate(lab) if l == c]] - x[[k for k, l in enumerate(lab) if l == c]].mean(0)) ** 2).sum()) for c in labels)
    assert got.rows == len(rows) and got.clusters == len(labels)
    assert got.sse == pytest.approx(sse, abs=1e-7)
    assert got.silhouette == pytest.approx(float(np.mean(scores)), abs=1e-7)


labels = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2)), min_size=1, max_size=40)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=labels)
def test_class_rates_match_brute_force(spark, pairs):
    from fitspark.operators import metrics

    df = spark.createDataFrame(pairs, "label int, prediction int")
    rates = {r.label: r for r in metrics.class_rates(metrics.confusion(df)).collect()}
    assert set(rates) == {y for y, _ in pairs}
    for c, r in rates.items():
        pos = [p for y, p in pairs if y == c]
        neg = [p for y, p in pairs if y != c]
        predicted = [y for y, p in pairs if p == c]
        tpr = sum(p == c for p in pos) / len(pos)
        fpr = sum(p == c for p in neg) / len(neg) if neg else None
        prec = sum(y == c for y in predicted) / len(predicted) if predicted else None
        assert r.tpr == pytest.approx(tpr)
        assert (r.fpr is None and fpr is None) or r.fpr == pytest.approx(fpr)
        assert (r.precision is None and prec is None) or r.precision == pytest.approx(prec)
    acc = metrics.accuracy(df).head()
    assert acc.correct == sum(y == p for y, p in pairs)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.sampled_from(["9", "10", "2", "b", "B", " b"])), max_size=40))
def test_dictionary_matches_counting(spark, values):
    from collections import Counter

    from fitspark.operators.encode import category_counts

    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = sorted((r["value"], r["rows"], r["index"]) for r in category_counts(df, ["c"]).collect())
    counts = Counter(v for v in values if v is not None)
    order = sorted(counts, key=lambda v: (-counts[v], v))
    want = sorted((v, counts[v], i) for i, v in enumerate(order))
    assert got == want


trial_rows = st.lists(
    st.tuples(st.sampled_from(["GB", "US", "OTHER", "EUROPE"]), st.sampled_from([1, 6, 12]), st.integers(0, 9), st.integers(0, 1)),
    min_size=2,
    max_size=40,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trial_rows)
def test_tree_rules_partition_any_input(spark, rows):
    from fitspark.operators import trees

    df = spark.createDataFrame(rows, "country_group string, rebill_period int, chapter_access_count int, label int")
    inputs = trees.prepare_tree_inputs(df, ["country_group"], ["rebill_period", "chapter_access_count"])
    model = trees.decision_tree().fit(inputs.data)
    rules = trees.tree_rules(spark, model, inputs.data, inputs.feature_names, inputs.categories, "tree").collect()
    assert sum(r.rows for r in rules) == len(rows)
    scored = trees.classify(model, inputs.data)
    for r in rules:
        covered = scored.where(r.rule)
        assert covered.count() == r.rows
        assert covered.where(F.col("prediction") != r.prediction).count() == 0
