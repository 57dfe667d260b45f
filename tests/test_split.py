"""Hash splits: complete, disjoint, sized, and independent of partitioning."""

import math

from pyspark.sql import functions as F

from fitspark.operators.split import add_row_key, hash_split


def _rows(spark, n=6000, copies=3000):
    # Distinct rows plus one row repeated many times (a double-loaded record).
    data = [(i, f"r{i % 17}", float(i) / 3) for i in range(n)] + [(-1, "hot", 0.5)] * copies
    return spark.createDataFrame(data, "id long, tag string, x double")


def _assignment(df):
    return sorted(tuple(r) for r in df.groupBy("id", "tag", "x", "split").count().collect())


def test_split_is_complete_and_sized(spark):
    df = _rows(spark)
    out = hash_split(df, holdout=0.2, seed=7)
    n = df.count()
    assert out.count() == n
    assert out.drop("split").exceptAll(df).count() == 0 and df.exceptAll(out.drop("split")).count() == 0
    held = out.where(F.col("split") == "holdout").count()
    assert abs(held - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_copies_are_spread_over_both_sides(spark):
    out = hash_split(_rows(spark), holdout=0.2, seed=7)
    hot = out.where(F.col("id") == -1)
    share = hot.where(F.col("split") == "holdout").count() / hot.count()
    assert 0.15 < share < 0.25


def test_same_seed_same_assignment_whatever_the_partitioning(spark):
    df = _rows(spark)
    a = _assignment(hash_split(df.repartition(1), holdout=0.2, seed=11))
    b = _assignment(hash_split(df.repartition(5).orderBy(F.rand(3)), holdout=0.2, seed=11))
    assert a == b


def test_another_seed_changes_the_assignment(spark):
    df = _rows(spark)
    assert _assignment(hash_split(df, seed=1)) != _assignment(hash_split(df, seed=2))


def test_row_keys_are_unique(spark):
    keyed = add_row_key(_rows(spark))
    assert keyed.select("_row_key").distinct().count() == keyed.count()


def test_split_by_a_key_keeps_every_row(spark, medium):
    sales = spark.read.parquet(f"{medium}/house_sales.parquet").dropDuplicates(["id", "date"])
    out = hash_split(sales, columns=["id", "date"])
    assert len(out.collect()) == len(sales.collect())
    copies = hash_split(sales.union(sales), columns=["id", "date"])
    sides = copies.groupBy("id", "date").agg(F.count_distinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_row_keys_keep_odd_numbers_and_every_copy(spark):
    rows = [(0.0, None), (-0.0, None), (float("nan"), 1), (None, 1)] * 3 + [(1.5, 2)] * 25_000
    keyed = add_row_key(spark.createDataFrame(rows, "x double, n int"))
    texts = {r[0]: r[1] for r in keyed.groupBy(F.col("x").cast("string")).count().collect()}
    assert texts == {"0.0": 3, "-0.0": 3, "NaN": 3, None: 3, "1.5": 25_000}
    assert keyed.select("_row_key").distinct().count() == len(rows)
