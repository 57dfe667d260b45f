"""Collaborative filtering with explicit-feedback ALS, top-k lists and watch history.

Every rating row counts, repeated (user, item) pairs included: each user's factors solve
``(sum y_i y_i^T + reg * n_u * I) x_u = sum r_ui y_i`` over the user's rows, and each
item's factors the same over the item's rows.

Scale notes: users may be many, items are a catalogue whose factors fit into every task.
Ratings are dealt out by user once and stay there; an iteration sends only the items'
factors to the tasks and sums of the items' equations back. So nothing is shuffled per
iteration, and an item that everybody rated is no larger than others. Top-k lists are
scored where the users' factors and rated items are. Time per user grows with the catalogue. Watch histories are one aggregation per user,
bounded by the size of the catalogue.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.session import durable


def _sums(factors: np.ndarray, n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Both sides of the equations of each row of ``n``, and its number of ratings.

    ``n`` and ``total`` hold the ratings and their sum for every row of ``factors``.
    """
    row, column = np.triu_indices(factors.shape[1])
    return np.hstack([n @ (factors[:, row] * factors[:, column]), total @ factors, n.sum(axis=1, keepdims=True)])


def _solve(sums: np.ndarray, rank: int, reg_param: float) -> np.ndarray:
    """The factors that solve the equations from :func:`_sums`."""
    row, column = np.triu_indices(rank)
    left = np.empty((len(sums), rank, rank))
    left[:, row, column] = left[:, column, row] = sums[:, : len(row)]
    left[:, range(rank), range(rank)] += reg_param * sums[:, -1:]
    return np.linalg.solve(left, sums[:, len(row) : -1, None])[..., 0]


def _summed(columns: list[np.ndarray]) -> list[np.ndarray]:
    """One row for each pair of user and item, from rows in the order of pairs."""
    user, item, n, total = columns
    first = np.flatnonzero(np.append(True, (user[1:] != user[:-1]) | (item[1:] != item[:-1]))[: len(user)])
    return [user[first], item[first], np.add.reduceat(n, first), np.add.reduceat(total, first)] if len(first) else columns


def _pack(batches: Iterator[pa.RecordBatch], one_each: bool) -> Iterator[pa.RecordBatch]:
    """Blocks of whole users with summed ratings, from ratings in the order of users and items.

    With ``one_each`` every pair of user and item is one rating, the mean of its rows.
    """

    def block(columns: list[np.ndarray]) -> pa.RecordBatch:
        user, item, n, total = columns
        if one_each:
            columns = [user, item, np.ones(len(n)), total / n]
        items = pa.array([np.unique(item)], pa.list_(pa.int32()))
        return pa.record_batch([items, *[pa.array([c.tobytes()], pa.binary()) for c in columns]], BLOCK)

    left = [np.empty(0, t) for t in TYPES]
    for batch in batches:
        user, item, rating = (c.to_numpy() for c in batch.columns)
        new = [user, item, np.ones(len(user)), rating]
        columns = _summed([np.concatenate(both) for both in zip(left, new)])
        # The last user's pairs may go on in the next batch.
        end = np.searchsorted(columns[0], columns[0][-1:])
        end = int(end[0]) if len(end) else 0
        if end:
            yield block([c[:end] for c in columns])
        left = [c[end:] for c in columns]
    if len(left[0]):
        yield block(left)


#: Types of a pair's user, item, number of ratings and their sum.
TYPES = (np.int32, np.int32, np.float64, np.float64)
#: Ratings that a task gets at most, about.
BLOCK_RATINGS = 4_000_000
BLOCK = ["items", "user", "item", "n", "total"]


def _matrices(batches: Iterator[pa.RecordBatch], items: np.ndarray, kind: type) -> Iterator[tuple[np.ndarray, ...]]:
    """Some users at a time, with their ratings and the ratings' sum for each item.

    The matrices are used again for the next users.
    """
    at_once = max(1, 2**18 // len(items))
    counts, totals = np.zeros((2, at_once, len(items)), kind)
    for batch in batches:
        for packed in zip(*[batch[c] for c in BLOCK[1:]]):
            user, item, n, total = (np.frombuffer(v.as_buffer(), t) for v, t in zip(packed, TYPES))
            users, row = np.unique(user, return_inverse=True)
            column = np.searchsorted(items, item)
            for start in range(0, len(users), at_once):
                some = slice(*np.searchsorted(row, [start, start + at_once]))
                cells, size = (row[some] - start, column[some]), min(at_once, len(users) - start)
                counts[cells], totals[cells] = n[some], total[some]
                yield users[start : start + size], counts[:size], totals[:size]
                counts[cells] = totals[cells] = 0


@dataclass(frozen=True)
class FactorModel:
    """Factors of every user and item with a rating, as ``(id, features)``."""

    userFactors: DataFrame
    itemFactors: DataFrame
    #: The users' factors with the items that each one rated, as ``(id, features, watched)``.
    users: DataFrame
    #: The items in ascending order and their factors.
    items: np.ndarray
    factors: np.ndarray
    user: str
    item: str
    cold_start: str

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``; pairs of an unknown user or item have NaN or are dropped."""
        users = self.userFactors.select(F.col("id").alias("_user"), F.col("features").alias("_x"))
        items = self.itemFactors.select(F.col("id").alias("_item"), F.col("features").alias("_y"))
        product = F.aggregate(F.zip_with("_x", "_y", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda a, b: a + b)
        scored = (
            pairs.join(F.broadcast(items), F.col(self.item) == F.col("_item"), "left")
            .join(users, F.col(self.user) == F.col("_user"), "left")
            .withColumn("prediction", F.coalesce(product.cast("float"), F.lit(float("nan")).cast("float")))
            .drop("_user", "_x", "_item", "_y")
        )
        return scored.where(~F.isnan("prediction")) if self.cold_start == "drop" else scored


@dataclass(frozen=True)
class FactorEstimator:
    """Settings of a factorisation; :func:`als` makes one."""

    user: str
    item: str
    rating: str
    rank: int
    max_iter: int
    reg_param: float
    seed: int
    cold_start: str
    user_blocks: int
    one_each: bool

    def fit(self, ratings: DataFrame, size: int | None = None) -> FactorModel:
        """Fit the factors; ``size``, the number of ratings or somewhat more, spares counting them."""
        rank, reg_param, one_each = self.rank, self.reg_param, self.one_each
        blocks = max(self.user_blocks, (ratings.count() if size is None else size) // BLOCK_RATINGS)
        types = {self.user: "int", self.item: "int", self.rating: "double"}
        rows = ratings.select(*[F.col(c).cast(t).alias(name) for (c, t), name in zip(types.items(), ("user", "item", "rating"))])
        packed = durable(
            rows.dropna(subset=["user", "item"]).where("rating is not null")
            .repartition(blocks, "user")
            .sortWithinPartitions("user", "item")
            .mapInArrow(
                lambda batches: _pack(batches, one_each), "items array<int>, user binary, item binary, n binary, total binary"
            )
        )
        found = packed.select(F.explode("items").alias("id")).distinct().collect()
        items = np.array(sorted(r.id for r in found), np.int32)
        factors = np.random.default_rng(self.seed).normal(size=(len(items), rank))
        factors /= np.linalg.norm(factors, axis=1, keepdims=True)

        def item_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(items), rank * (rank + 3) // 2 + 1))
            # Single precision is enough on the way; the factors returned are solved in double.
            known = factors.astype(np.float32)
            for _, n, total in _matrices(batches, items, np.float32):
                x = _solve(_sums(known, n, total), rank, reg_param).astype(np.float32)
                sums += _sums(x, n.T, total.T)
            yield pa.record_batch([pa.array([sums.tobytes()], pa.binary())], ["sums"])

        for _ in range(self.max_iter if len(items) else 0):
            # One row of catalogue size for each block of users.
            parts = packed.mapInArrow(item_sums, "sums binary").collect()
            sums = sum(np.frombuffer(r.sums).reshape(len(items), -1) for r in parts)
            # The users' last factors belong to the items' factors as they are returned.
            factors = _solve(sums, rank, reg_param).astype(np.float32).astype(np.float64)

        def user_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for users, n, total in _matrices(batches, items, np.float64):
                x = _solve(_sums(factors, n, total), rank, reg_param).astype(np.float32)
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * rank)
                features = pa.ListArray.from_arrays(ends, pa.array(x.ravel()))
                row, column = np.nonzero(n)
                ends = pa.array(np.searchsorted(row, np.arange(len(x) + 1)).astype(np.int32))
                watched = pa.ListArray.from_arrays(ends, pa.array(items[column]))
                yield pa.record_batch([pa.array(users), features, watched], ["id", "features", "watched"])

        schema = "id int, features array<float>"
        rows = list(zip(items.tolist(), factors.tolist()))
        users = packed.mapInArrow(user_factors, f"{schema}, watched array<int>")
        return FactorModel(
            users.select("id", "features"), ratings.sparkSession.createDataFrame(rows, schema), users,
            items, factors.astype(np.float32), self.user, self.item, self.cold_start,
        )


def als(
    user: str = "userId",
    item: str = "courseId",
    rating: str = "rating",
    rank: int = 10,
    max_iter: int = 10,
    reg_param: float = 0.1,
    seed: int = 42,
    cold_start: str = "nan",
    user_blocks: int = 10,
    one_each: bool = False,
) -> FactorEstimator:
    """An explicit-feedback ALS estimator; unknown users or items score NaN by default.

    With ``one_each`` all rows of a user and an item are one rating, their mean.

    Users are dealt to ``user_blocks`` tasks, or to more where a task would get over ``BLOCK_RATINGS`` ratings.
    """
    return FactorEstimator(user, item, rating, rank, max_iter, reg_param, seed, cold_start, user_blocks, one_each)


def factor_table(model: FactorModel, user_side: str = "user", item_side: str = "course") -> DataFrame:
    """``(side, id, factors)`` with every user's and every item's factor vector."""
    users = model.userFactors.select(F.lit(user_side).alias("side"), "id", F.col("features").alias("factors"))
    items = model.itemFactors.select(F.lit(item_side).alias("side"), "id", F.col("features").alias("factors"))
    return users.unionByName(items)


def best_items(model: FactorModel, k: int, users: DataFrame | None = None, without: str | None = None) -> DataFrame:
    """``(user, best, watched)``: each user's ``k`` best ``(item, score)``, ties by the smaller item, and rated items.

    With ``users`` only those are scored; its column ``without`` may list items to leave out for each.
    """
    scored = model.users.withColumnRenamed("id", model.user)
    if users is not None:
        scored = scored.join(users.select(model.user, *[without] if without else []).distinct(), model.user)
    scored = scored.select(model.user, "features", "watched", (F.col(without) if without else F.array().cast("array<int>")).alias("without"))
    items, factors = model.items, model.factors
    at_once = max(1, 2**21 // max(1, len(items)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                scores = part["features"].flatten().to_numpy().reshape(len(part), -1) @ factors.T
                left_out = part["without"]
                at = np.repeat(np.arange(len(part)), left_out.value_lengths().to_numpy())
                seen = left_out.flatten().to_numpy()
                column = np.minimum(np.searchsorted(items, seen), len(items) - 1)
                known = items[column] == seen
                scores[at[known], column[known]] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                values = np.take_along_axis(scores, top, axis=1)
                kept = values > -np.inf
                ends = pa.array(np.append(0, kept.sum(axis=1).cumsum()).astype(np.int32))
                pairs = pa.StructArray.from_arrays([pa.array(items[top[kept]]), pa.array(values[kept])], ["item", "score"])
                best = pa.ListArray.from_arrays(ends, pairs)
                yield pa.record_batch([part[model_user], best, part["watched"]], [model_user, "best", "watched"])

    model_user = model.user
    return scored.mapInArrow(score, f"`{model.user}` int, best array<struct<item: int, score: float>>, watched array<int>")


def top_k(model: FactorModel, k: int, user: str = "userId", item: str = "courseId", users: DataFrame | None = None) -> DataFrame:
    """``(user, rank, item, score, watched)``: each user's ``k`` best-scoring items, rank 1 first, beside all rated ones.

    Items the user already rated are not excluded. With ``users`` only that
    subset is scored.
    """
    return best_items(model, k, users).select(F.col(model.user).alias(user), "watched", F.posexplode("best").alias("pos", "rec")).select(
        user,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item").alias(item),
        F.col("rec.score").alias("score"),
        "watched",
    )


def watched_items(ratings: DataFrame, user: str = "userId", item: str = "courseId") -> DataFrame:
    """``(user, watched)``: each user's distinct items, ascending.

    The set is built by a partial aggregation, so a user's list is bounded by
    the item catalogue, not by how many rows the user has.
    """
    return ratings.groupBy(user).agg(F.array_sort(F.collect_set(F.col(item))).alias("watched"))


def with_history(recs: DataFrame, ratings: DataFrame, user: str = "userId", item: str = "courseId") -> DataFrame:
    """Recommendations beside each user's watched items, plus ``already_watched``.

    One join on the user key over every user at once.
    """
    return recs.join(watched_items(ratings, user, item), user, "left").withColumn(
        "already_watched", F.coalesce(F.array_contains(F.col("watched"), F.col(item)), F.lit(False))
    )
