"""Category dictionaries and indicator blocks."""

from fitspark.operators.encode import category_counts, fit_dictionaries, indicators


def test_ties_break_by_text_so_10_precedes_2(spark):
    df = spark.createDataFrame([(2,), (10,), (2,), (10,), (7,), (None,)], "c int")
    rows = category_counts(df, ["c"]).orderBy("index").collect()
    assert [(r["value"], r["rows"], r["index"]) for r in rows] == [("10", 2, 0), ("2", 2, 1), ("7", 1, 2)]


def test_case_and_spaces_are_distinct_categories(spark):
    df = spark.createDataFrame([("M",), ("M",), ("m",), ("M ",)], "g string")
    assert fit_dictionaries(df, ["g"])["g"] == ["M", "M ", "m"]


def test_indicators_drop_last_and_zero_for_unseen(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "g string")
    got = [r[0] for r in df.select(indicators("g", ["a", "b", "c"])).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0], [0.0, 0.0]]
    full = [r[0] for r in df.select(indicators("g", ["a", "b", "c"], drop_last=False)).collect()]
    assert full[2] == [0.0, 0.0, 1.0] and full[3] == [0.0, 0.0, 0.0]


def test_sparse_vectors_equal_the_dense_arrays(spark):
    from pyspark.ml.functions import vector_to_array

    from fitspark.operators.encode import assemble, sparse_features

    df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", None), (3, "c", "y"), (4, "zz", "x")], "n int, g string, h string"
    )
    dicts = {"g": ["a", "b", "c"], "h": ["x", "y"]}
    for drop_last in (True, False):
        dense = df.select(
            assemble(["n"], [indicators(c, dicts[c], drop_last) for c in ("g", "h")]).alias("d")
        ).collect()
        sparse = sparse_features(df, ["n"], dicts, ["g", "h"], "v", drop_last)
        got = sparse.select(vector_to_array("v").alias("d")).collect()
        assert [r.d for r in got] == [r.d for r in dense]


def test_unseen_holdout_categories_can_be_refused(spark):
    import pytest

    from fitspark.plans.tuned import FeatureSpec

    train = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("a", 3.0)], "g string, x double")
    hold = spark.createDataFrame([("a", 1.0), ("new", 2.0), (None, 0.0)], "g string, x double")
    keep = FeatureSpec(["x"], ["g"], handle_invalid="keep").fit(train)
    keep.check_seen(train)
    with pytest.raises(ValueError, match="g"):
        keep.check_seen(hold)
