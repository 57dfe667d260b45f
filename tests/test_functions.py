"""Column expressions: country grouping, safe ratio, zero fills and labels."""

import math

from fitspark.functions import (
    at_least,
    country_group,
    fill_zero,
    inactive,
    register_country_group,
    safe_ratio,
    scaled,
)


def test_country_group_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame(
        [("GB",), ("EL",), ("GR",), ("gb",), (" GB",), (None,), ("EU",), ("UNKNOWN",), ("US",)], "country string"
    )
    got = [r[0] for r in df.select(country_group("country")).collect()]
    assert got == ["GB", "EUROPE", "OTHER", "OTHER", "OTHER", "OTHER", "EUROPE", "UNKNOWN", "US"]


def test_sql_function_agrees_with_column_expression(spark):
    df = spark.createDataFrame([("GB",), ("FR",), ("gr",), (None,), ("IN",)], "country string")
    name = register_country_group(spark, "country_group_test")
    df.createOrReplaceTempView("countries_test")
    via_sql = spark.sql(f"SELECT country, {name}(country) AS g FROM countries_test")
    via_col = df.select("country", country_group("country").alias("g"))
    assert sorted(via_sql.collect(), key=str) == sorted(via_col.collect(), key=str)


def test_safe_ratio_is_null_on_zero_or_null(spark):
    df = spark.createDataFrame([(5, 10), (3, 0), (None, 4), (2, None)], "a int, b int")
    got = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    assert got == [0.5, None, None, None]


def test_fill_zero_keeps_nan_and_type(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), 3), (1.5, None)], "x double, n int")
    out = fill_zero(df, ["x", "n"])
    assert dict(out.dtypes) == {"x": "double", "n": "int"}
    rows = out.collect()
    assert rows[0]["x"] == 0.0 and rows[0]["n"] == 0
    assert math.isnan(rows[1]["x"]) and rows[1]["n"] == 3
    assert rows[2]["x"] == 1.5 and rows[2]["n"] == 0


def test_labels_treat_null_as_not_converted_and_inactive(spark):
    df = spark.createDataFrame([(None,), (0,), (1,)], "v int")
    got = df.select(at_least("v", 1).alias("paid"), inactive("v").alias("idle")).collect()
    assert [(r.paid, r.idle) for r in got] == [(0, 1), (0, 1), (1, 0)]


def test_scaling_twice_equals_scaling_by_product(spark):
    df = spark.createDataFrame([(0.25,), (None,), (1.04,)], "p double")
    twice = df.select(scaled(scaled("p", 100), 100).alias("r")).collect()
    once = df.select(scaled("p", 10000).alias("r")).collect()
    for a, b in zip(twice, once):
        assert (a.r is None and b.r is None) or math.isclose(a.r, b.r)
