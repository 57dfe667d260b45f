"""Comparable sales, price ranges and the resale index on rows made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fitspark.plans import market
from fitspark.sources.tables import read_table

SALE = "id long, date string, price double, lat double, long double, grade int, bedrooms int"


def brute_nearest(houses, k):
    def metres(a, b):
        p, q = ([math.radians(x) for x in h[3:5]] for h in (a, b))
        part = math.sin((q[0] - p[0]) / 2) ** 2 + math.cos(p[0]) * math.cos(q[0]) * math.sin((q[1] - p[1]) / 2) ** 2
        return round(2 * 6371000 * math.asin(math.sqrt(min(1, part))))

    found = set()
    for a in houses:
        near = sorted((metres(a, b), b[0], *b[1:3]) for b in houses if a[5:] == b[5:] and a[0] != b[0])
        found |= {(a[0], rank, i, m, date, price) for rank, (m, i, date, price) in enumerate(near[:k], 1)}
    return found


def test_comparables_equal_all_pairs_in_dense_and_empty_areas(spark):
    rng = random.Random(4)
    places = [(47.5 + rng.gauss(0, 0.001), -122.3 + rng.gauss(0, 0.001)) for _ in range(150)]
    places += [(rng.uniform(-90, 90), rng.choice([-179.99, 179.99, rng.uniform(-180, 180)])) for _ in range(60)]
    places += [(47.5, -122.3)] * 12 + [(90.0, 10.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0)]
    houses = [
        (i, "20210101", 1000.0 + i, *place, rng.choice([7, 8]), 3) for i, place in enumerate(places)
    ] + [(900, "20210101", 5.0, 1.0, 1.0, 9, 9), (901, "20210101", 5.0, 80.0, 1.0, 9, 9), (902, "20210101", 5.0, 1.0, 1.0, 1, 9)]
    older = [(i, "20200101", 9999.0, 0.0, 0.0, 7, 3) for i, *_ in houses[:50]]
    sales = spark.createDataFrame(houses + older + houses[:20], SALE)
    got = {tuple(r) for r in market.comparable_sales(sales).collect()}
    assert got == brute_nearest(houses, 5)
    assert market.comparable_sales(sales.limit(0)).count() == 0


def test_a_place_with_many_alike_houses_makes_no_pairs_of_them_all(spark):
    n = 30_000
    sales = spark.range(n).selectExpr(
        "id", "'20210101' date", "1.0 * id price", "47.5D lat", "-122.3D long", "7 grade", "3 bedrooms"
    )
    rows = market.comparable_sales(sales).groupBy("rank").agg(
        F.count("*").alias("n"), F.sum("comparable_id").alias("ids"), F.max("distance_m").alias("farthest")
    )
    # House i < 5 skips itself, so it and all after it in the list move up by one.
    expected = [(rank, n, (rank - 1) * n + rank, 0) for rank in range(1, 6)]
    assert [tuple(r) for r in rows.orderBy("rank").collect()] == expected


def test_ranges_hold_nine_of_ten_prices_at_every_level(spark, medium):
    sales = read_table(spark, medium, "house_sales")
    ranges = market.price_intervals(sales, reg_params=[0.1], elastic_nets=[0.0])
    rows = sorted(ranges.collect(), key=lambda r: r.estimate)
    assert all(r.lower <= r.estimate <= r.upper for r in rows)
    assert len(rows) == pytest.approx(0.2 * sales.count(), rel=0.1)
    fifth = -(-len(rows) // 5)
    for part in [rows, *[rows[i : i + fifth] for i in range(0, len(rows), fifth)]]:
        held = sum(r.lower <= r.price <= r.upper for r in part) / len(part)
        assert abs(held - 0.9) <= 2 / math.sqrt(len(part))


def test_resales_recover_a_known_index(spark):
    rng = random.Random(9)
    months = ["202011", "202012", "202101", "202102", "202103"]
    level = dict(zip(months, [1.0, 1.1, 0.9, 1.3, 1.5]))
    sales = []
    for house in range(60):
        worth = rng.uniform(1e5, 1e6)
        for month in rng.sample(months, rng.randint(1, 3)):
            sales.append((house, f"{month}03T000000", worth * level[month]))
    # Two months that only each other's resales link, a price of nothing, and repeated rows.
    sales += [(900, "202201", 5.0), (900, "202202", 6.0), (901, "202101", 0.0), (901, "202103", 7.0)]
    frame = spark.createDataFrame(sales + sales[:30], "id long, date string, price double")
    index = {r.month: (r.resales, r.price_index) for r in market.resale_index(frame).collect()}
    for month in months:
        assert index[month][1] == pytest.approx(100 * level[month])
    assert index["202201"] == (0, None) and index["202202"] == (1, None)
    by_house = {}
    for house, date, price in sales:
        if price:
            by_house.setdefault(house, set()).add(date[:6])
    assert sum(n for n, _ in index.values()) == sum(len(m) - 1 for m in by_house.values())
    assert market.resale_index(frame.where(F.col("id") == 901)).count() == 0
