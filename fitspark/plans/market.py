"""What a house is worth beside others: comparable sales, price ranges and a resale index.

Input ``house_sales``, as described in :mod:`fitspark.plans.houses`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitspark.operators.split import ROW_KEY, add_content_key, split_parts
from fitspark.plans.houses import price_model
from fitspark.session import durable
from fitspark.sources.tables import read_table

EARTH_RADIUS_M = 6_371_000
#: Metres of the narrowest cubes, the factor to the next width, and alike houses in a cube, about.
FIRST_WIDTH, WIDTH_FACTOR, PER_CUBE = 16, 4, 1000

HOUSE_COMPARABLE_SALES_SQL = """
WITH h AS (
  SELECT id, unnest(max({'date': date, 'price': price, 'lat': lat, 'long': long, 'grade': grade, 'bedrooms': bedrooms}))
  FROM house_sales GROUP BY id
),
p AS (
  SELECT a.id, b.id AS comparable_id, b.date AS comparable_date, b.price AS comparable_price,
         round(2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ** 2))))::BIGINT AS distance_m
  FROM h a JOIN h b ON a.grade = b.grade AND a.bedrooms = b.bedrooms AND a.id <> b.id
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance_m, comparable_id)::INTEGER AS rank,
       comparable_id, distance_m, comparable_date, comparable_price
FROM p QUALIFY rank <= 5
"""


def latest_sales(sales: DataFrame) -> DataFrame:
    """One row per house: its greatest by date, price, location, grade and bedrooms."""
    columns = ["date", "price", "lat", "long", "grade", "bedrooms"]
    return sales.groupBy("id").agg(F.max(F.struct(*columns)).alias("_s")).select("id", "_s.*")


def _place() -> list[Column]:
    """The location as a point in space, in metres from the centre of the earth."""
    lat, long = F.radians("lat"), F.radians("long")
    point = F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat)
    return [(EARTH_RADIUS_M * c).alias(name) for c, name in zip(point, "xyz")]


def _cube(width: Column) -> list[Column]:
    """The cube of edge ``width`` that a point lies in."""
    return [F.floor(F.col(c) / width).alias("c" + c) for c in "xyz"]


def _widths(houses: DataFrame) -> DataFrame:
    """For each grade and bedrooms the widest cubes that hold ``PER_CUBE`` houses or fewer on average."""
    sizes = [FIRST_WIDTH * WIDTH_FACTOR**i for i in range(11)]
    cubes = [F.approx_count_distinct(F.struct(*_cube(F.lit(size)))).alias(str(size)) for size in sizes]
    counts = houses.groupBy("grade", "bedrooms").agg(F.count(F.lit(1)).alias("n"), *cubes)
    fitting = [F.when(F.col("n") <= PER_CUBE * F.col(str(size)), size) for size in sizes]
    width = F.coalesce(F.greatest(*fitting), F.lit(FIRST_WIDTH)).cast("double")
    return counts.select("grade", "bedrooms", width.alias("width"))


def _metres(a: pa.Table, b: pa.Table) -> np.ndarray:
    """Great-circle distance of the places in each two rows, rounded to metres."""
    (lat_a, long_a), (lat_b, long_b) = ([np.radians(t[c].to_numpy()) for c in ("lat", "long")] for t in (a, b))
    chord = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((long_b - long_a) / 2) ** 2
    return np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(chord, 1))) + 0.5).astype(np.int64)


def _nearest(asking: pa.Table, others: pa.Table, k: int) -> tuple[np.ndarray, pa.Table]:
    """The ``k`` nearest other houses of each one asking: its row, and the results in order."""
    # Of houses at one place only those with the smallest ids can be among the results.
    ids, lat, long = (others[c].to_numpy() for c in ("id", "lat", "long"))
    order = np.lexsort((ids, long, lat))
    new = np.append(True, (np.diff(lat[order]) != 0) | (np.diff(long[order]) != 0))[: len(order)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    others = others.take(order[np.arange(len(order)) - first <= k])
    ids, rows, found = others["id"].to_numpy(), [], []
    places, theirs = (np.stack([t[c].to_numpy() for c in "xyz"]) for t in (asking, others))
    at_once = max(1, 2**20 // max(1, len(ids)))
    for start in range(0, len(asking) if len(ids) else 0, at_once):
        part = slice(start, start + at_once)
        apart = sum((a[part, None] - b) ** 2 for a, b in zip(places, theirs))
        apart[asking["id"].to_numpy()[part, None] == ids] = np.inf
        last = min(k, len(ids)) - 1
        # Whole metres make ties of places that are nearly as far.
        limit = (np.sqrt(np.partition(apart, last, axis=1)[:, last]) + 2) ** 2
        row, other = np.nonzero((apart <= limit[:, None]) & (apart < np.inf))
        rows.append(row + start)
        found.append(other)
    row, other = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (rows, found))
    metres = _metres(asking.take(row), others.take(other))
    order = np.lexsort((ids[other], metres, row))
    row = row[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
    row, rank, order = (x[rank <= k] for x in (row, rank, order))
    chosen = others.take(other[order])
    columns = [asking["id"].take(row), rank.astype(np.int32), chosen["id"], metres[order], chosen["date"], chosen["price"]]
    return row, pa.table(columns, NEAREST_COLUMNS)


NEAREST_COLUMNS = ["id", "rank", "comparable_id", "distance_m", "comparable_date", "comparable_price"]


def _within_cubes(k: int, settled: bool) -> Callable[[pa.Table], pa.Table]:
    """Searches each cube by itself. Gives the results of houses with ``k`` nearer than the cube's
    border, or else the other houses with the ``radius`` that they have to search."""

    def search(cube: pa.Table) -> pa.Table:
        row, found = _nearest(cube, cube, k)
        width = cube["width"].to_numpy()
        radius, last = np.full(len(cube), np.inf), found["rank"].to_numpy() == k
        radius[row[last]] = found["distance_m"].to_numpy()[last] + 2.0
        inside = np.min([np.minimum(x % width, width - x % width) for x in (cube[c].to_numpy() for c in "xyz")], axis=0)
        sure = radius < inside
        if settled:
            return found.filter(pa.array(sure[row]))
        radius = np.where(radius < np.inf, radius, width)
        return cube.select(HOUSE_COLUMNS).append_column("radius", pa.array(radius)).filter(pa.array(~sure))

    return search


HOUSE_COLUMNS = ["id", "lat", "long", "grade", "bedrooms", "x", "y", "z", "width"]


def comparable_sales(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest houses of the same grade and bedrooms for every house, exactly.

    Each house counts with its latest sale. Returns ``id``, ``rank`` (by distance, ties by smaller
    id), ``comparable_id``, ``distance_m``, ``comparable_date`` and ``comparable_price``. Houses with fewer
    alike list all of them; those without a location, grade or bedrooms have none.

    Alike houses are dealt out by cubes in space, whose width fits their number. Most houses have their
    nearest in their own cube. The others visit all cubes within the distance that they know to be
    enough, or within one that grows up to the whole earth. Pairs of houses never leave a task.
    """
    needed = ["id", "lat", "long", "grade", "bedrooms"]
    houses = durable(latest_sales(sales).dropna(subset=needed).select("*", *_place()))
    houses = houses.join(F.broadcast(durable(_widths(houses))), ["grade", "bedrooms"])
    key = ["grade", "bedrooms", "cx", "cy", "cz"]
    cubes = houses.select("*", *_cube(F.col("width"))).groupBy(*key)
    kinds = dict(houses.dtypes)
    house = ", ".join(f"{c} {kinds[c]}" for c in HOUSE_COLUMNS)
    types = [kinds["id"], "int", kinds["id"], "long", kinds["date"], kinds["price"]]
    results = ", ".join(map(" ".join, zip(NEAREST_COLUMNS, types)))
    done = cubes.applyInArrow(_within_cubes(k, settled=True), results)
    waiting = durable(cubes.applyInArrow(_within_cubes(k, settled=False), f"{house}, radius double"))
    nearest, scale = Window.partitionBy("id").orderBy("distance_m", "comparable_id"), 1
    while not waiting.isEmpty():
        width = F.col("width") * scale
        visits = waiting
        for c in "xyz":
            reached = F.sequence(*[F.floor((F.col(c) + side * F.col("radius")) / width) for side in (-1, 1)])
            visits = visits.withColumn("c" + c, F.explode(reached))
        found = durable(
            visits.groupBy(*key)
            .cogroup(houses.select("*", *_cube(width)).groupBy(*key))
            .applyInArrow(lambda asking, others: _nearest(asking, others, k)[1], results)
            .withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= k)
        )
        enough = found.where(F.col("rank") == k).select("id", F.col("distance_m").alias("_farthest"))
        known = waiting.select("id", "radius").join(enough, "id", "left")
        sure = durable(known.where((F.col("_farthest") < F.col("radius")) | (F.col("radius") > 2 * EARTH_RADIUS_M)).select("id"))
        done = done.unionByName(found.join(sure, "id", "left_semi"))
        waiting = durable(waiting.join(sure, "id", "left_anti").withColumn("radius", F.col("radius") * WIDTH_FACTOR))
        scale *= WIDTH_FACTOR
    return done


def price_intervals(
    sales: DataFrame, seed: int = 42, coverage: float = 0.9, levels: int = 10, **options
) -> DataFrame:
    """A price range for about a fifth of the sales, none of which the model or the ranges have seen.

    Three fifths of the sales fit the price model (``options`` go to
    :func:`fitspark.plans.houses.price_model`), another fifth sets the ranges: its errors, taken
    apart at ``levels`` levels of the estimate, show how far prices stray to both sides. So cheap and
    dear houses are each covered with probability ``coverage``. Returns the sale's ``id``, ``date``
    and ``price`` with ``estimate``, ``lower`` and ``upper``.
    """
    run = price_model(sales, seed, holdout=0.4, **options)
    scored = run.holdout.select(*sales.columns, F.col("prediction").alias("estimate"))
    keyed = durable(add_content_key(scored, sales.columns))
    held, setting = (part.drop(ROW_KEY) for part in split_parts(keyed, 0.5, seed, salt="ranges"))
    cuts = [i / levels for i in range(1, levels)]
    edges = setting.agg(F.percentile_approx("estimate", cuts, 10_000)).head()[0] or []
    level = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: F.col("estimate") > edge)) if edges else F.lit(0)
    errors = setting.groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("price") - F.col("estimate"), _tails(coverage), 10_000).alias("error"),
    )
    ranges = {r.level: r.error for r in errors.collect()}
    side = lambda i: F.element_at(
        F.array(*[F.lit(ranges[at][i] if at in ranges else None).cast("double") for at in range(levels)]), level + 1
    )
    # A range holds its estimate even where all errors lie on one side.
    return held.select(
        "id",
        "date",
        "price",
        "estimate",
        (F.col("estimate") + F.least(side(0), F.lit(0.0))).alias("lower"),
        (F.col("estimate") + F.greatest(side(1), F.lit(0.0))).alias("upper"),
    )


def _tails(coverage: float) -> list[float]:
    return [(1 - coverage) / 2, (1 + coverage) / 2]


def resale_index(sales: DataFrame) -> DataFrame:
    """Price level per month from houses sold more than once, 100 in the earliest month.

    Least squares of the log price ratio of each two successive sales of a house on the
    difference of their months' levels; a resale after many months weighs less. Equal rows count
    once, and a house sold twice in a month counts with the mean price. Returns ``month``,
    ``resales`` (those ending in it) and ``price_index``, NULL where no chain of resales
    links the month to the earliest.

    Resales are summed per pair of months, so only months reach the solver.
    """
    priced = sales.where("price > 0").select(*sales.columns).distinct()
    monthly = priced.groupBy("id", F.substring("date", 1, 6).alias("month")).agg(F.avg("price").alias("price"))
    house = Window.partitionBy("id").orderBy("month")
    pairs = (
        monthly.select(F.lag("month").over(house).alias("earlier"), "month",
                       F.log(F.col("price") / F.lag("price").over(house)).alias("rise"))
        .where("earlier is not null")
        .groupBy("earlier", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rise").alias("rise"))
        .orderBy("earlier", "month")
        .collect()
    )
    rows = _month_levels([tuple(pair) for pair in pairs])
    return sales.sparkSession.createDataFrame(rows, "month string, resales long, price_index double")


def _month_levels(pairs: Sequence[tuple[str, str, int, float]]) -> list[tuple[str, int, float | None]]:
    months = sorted({month for pair in pairs for month in pair[:2]})
    linked, before = set(months[:1]), -1
    while len(linked) > before:
        before = len(linked)
        linked |= {month for pair in pairs if linked & set(pair[:2]) for month in pair[:2]}
    at = {month: i for i, month in enumerate(sorted(linked))}
    used = [pair for pair in pairs if pair[0] in linked]
    number = lambda month: int(month[:4]) * 12 + int(month[4:])
    design, rises = np.zeros((len(used), len(at))), np.zeros(len(used))
    for row, (earlier, month, n, rise) in enumerate(used):
        weight = math.sqrt(n / (number(month) - number(earlier)))
        design[row, at[month]], design[row, at[earlier]], rises[row] = weight, -weight, weight * rise
    # The earliest month's level is 0, so it has no column.
    levels = [0.0, *np.linalg.lstsq(design[:, 1:], rises, rcond=None)[0].tolist()] if used else []
    ending = {month: sum(n for _, last, n, _ in pairs if last == month) for month in months}
    return [(m, ending[m], 100 * math.exp(levels[at[m]]) if m in at else None) for m in months]


# --- jobs over a folder of tables -------------------------------------------


def house_comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest houses of the same grade and bedrooms with their latest sale."""
    return comparable_sales(read_table(spark, folder, "house_sales"))


def house_price_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges that hold nine of ten prices, for sales the price model has not seen."""
    return price_intervals(read_table(spark, folder, "house_sales"))


def house_resale_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price level from houses sold more than once."""
    return resale_index(read_table(spark, folder, "house_sales"))
