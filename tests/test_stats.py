"""One-pass statistics checked against brute force."""

import math
import random

import numpy as np
import pytest

from fitspark.operators import stats


def _data(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        a = rnd.gauss(0, 1)
        b = 3 * a + rnd.gauss(0, 1) if i % 9 else None
        c = 7.0  # constant
        d = 1e9 + rnd.random() * 100 if i % 13 else None  # large offset
        rows.append((a, b, c, d))
    return spark.createDataFrame(rows, "a double, b double, c double, d double"), rows


def _pearson(xs, ys):
    x, y = np.array(xs, float), np.array(ys, float)
    if len(x) < 2 or x.std() == 0 or y.std() == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


@pytest.mark.parametrize("nulls", ["zero", "pairwise"])
def test_correlations_match_brute_force(spark, nulls):
    df, rows = _data(spark)
    cols = ["a", "b", "c", "d"]
    out = {(r.col_a, r.col_b): r for r in stats.correlations(df, stats.all_pairs(cols), nulls, with_rows=True).collect()}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if nulls == "zero":
                xs = [r[i] or 0.0 for r in rows]
                ys = [r[j] or 0.0 for r in rows]
            else:
                kept = [r for r in rows if r[i] is not None and r[j] is not None]
                xs, ys = [r[i] for r in kept], [r[j] for r in kept]
            want = _pearson(xs, ys)
            got = out[(a, b)]
            assert got.rows == len(xs)
            if want is None:
                assert got.corr is None
            else:
                assert got.corr == pytest.approx(want, abs=1e-9)


def test_null_modes_differ_on_a_column_with_nulls(spark):
    df, _ = _data(spark)
    zero = stats.correlations(df, [("a", "b")]).head().corr
    pairwise = stats.correlations(df, [("a", "b")], "pairwise").head().corr
    assert not math.isclose(zero, pairwise)


def test_describe_is_typed(spark):
    df = spark.createDataFrame([(1, None), (3, None), (None, None)], "x int, y int")
    rows = {r.column: r for r in stats.describe(df, ["x", "y"]).collect()}
    x, y = rows["x"].asDict(), rows["y"].asDict()
    assert x["count"] == 2 and x["mean"] == 2.0 and x["stddev"] == pytest.approx(math.sqrt(2))
    assert x["min"] == 1.0 and x["max"] == 3.0
    assert y["count"] == 0 and y["mean"] is None and y["stddev"] is None


def test_null_and_zero_counts(spark):
    df = spark.createDataFrame([(0, "a"), (None, None), (2, "b")], "n int, s string")
    rows = {r.column: r for r in stats.null_and_zero_counts(df, ["n"]).collect()}
    assert (rows["n"].rows, rows["n"].nulls, rows["n"].zeros) == (3, 1, 1)
    assert (rows["s"].nulls, rows["s"].zeros) == (1, None)
