"""Logistic models for many penalties at once.

All models take their Newton steps together, so a step reads the rows once for the whole
grid. The objective is MLlib's: mean log loss plus an elastic-net penalty on standardised
coefficients, with a free intercept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.operators.packed import pack, unpack

#: Newton steps at most, and the change of a coefficient that ends them.
STEPS, TOLERANCE = 50, 1e-5


def penalised_step(curve: np.ndarray, slope: np.ndarray, at: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """The minimum of a quadratic with an elastic-net penalty on all but the last coefficient.

    The quadratic has the gradient ``slope`` and the second derivatives ``curve`` at ``at``.
    """
    free = np.append(np.ones(len(at) - 1), 0.0)
    if not l1:
        return np.linalg.lstsq(curve + np.diag(l2 * free), curve @ at - slope)[0]
    best, slope, own = at.copy(), slope.copy(), np.diag(curve)
    for _ in range(1000):
        largest = 0.0
        for j in np.flatnonzero(own > 1e-12):
            goal = own[j] * best[j] - slope[j]
            new = np.sign(goal) * max(abs(goal) - l1 * free[j], 0.0) / (own[j] + l2 * free[j])
            if new != best[j]:
                change = new - best[j]
                slope += curve[j] * change
                best[j] = new
                largest = max(largest, abs(change))
        if largest < TOLERANCE / 100:
            break
    return best


def logistic_grid(
    fit: DataFrame, valid: DataFrame, grid: Sequence[tuple[float, float]], vector: str, dense: int, slots: int
) -> list[np.ndarray]:
    """Counts of ``valid`` rows by label and prediction, a 2 x 2 matrix for each penalty.

    Both frames have a 0/1 ``label`` and a feature ``vector`` of ``dense`` numbers, then
    indicators, of which a row has at most ``slots``.
    """
    known = fit.agg(
        F.avg("label").alias("label"), Summarizer.metrics("mean", "std").summary(F.col(vector)).alias("s")
    ).select("label", "s.*").head()
    if known.label is None:
        raise ValueError("no rows to fit")
    mean, spread = known["mean"].toArray(), known["std"].toArray()
    width = len(mean) - dense
    scale = np.divide(1.0, spread, out=np.zeros(len(spread)), where=spread > 0)
    # Turns sums over indicators as they are into sums over standardised columns.
    standard = np.diag(np.concatenate([np.ones(dense), scale[dense:], [1.0]]))
    standard[dense:-1, -1] = -mean[dense:] * scale[dense:]

    def rows(df: DataFrame) -> DataFrame:
        return pack(df.select(F.lit(0).alias("part"), "label", vector), dense, width, slots)

    def margins(block, numbers: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        raw = standard.T @ coefficients
        of_indicator = np.append(raw[dense:-1], 0.0)
        by_group = of_indicator[block.indicators].sum(axis=1) + raw[-1]
        return numbers @ raw[:dense] + np.repeat(by_group, np.diff(block.first, append=len(numbers)))

    def step(packed: DataFrame, asked: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray]]:
        """Each model's objective at the coefficients asked for, and its next coefficients."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = {m: [0.0, 0.0, 0.0] for m in asked}
            for block in unpack(batches, dense, slots):
                numbers = (block.numbers - mean[:dense]) * scale[:dense]
                for m, coefficients in asked.items():
                    margin = margins(block, numbers, coefficients)
                    small = np.exp(-np.abs(margin))
                    chance = np.where(margin > 0, 1.0, small) / (1 + small)
                    loss = np.log1p(small).sum() + np.maximum(margin, 0).sum() - block.label @ margin
                    found[m][0] += loss
                    found[m][1] += block.column_sums(numbers, chance - block.label, width)
                    found[m][2] += block.gram(numbers, chance * (1 - chance), width)
            for m, (loss, slope, curve) in found.items():
                if np.ndim(curve):
                    packed_sums = [pa.array([a.tobytes()], pa.binary()) for a in (slope, curve.astype(np.float32))]
                    yield pa.record_batch([pa.array([m], pa.int32()), pa.array([loss]), *packed_sums], ["model", "loss", "slope", "curve"])

        def solve(parts: pa.Table) -> pa.Table:
            m, size = parts["model"][0].as_py(), len(mean) + 1
            slope = sum(np.frombuffer(v.as_buffer()) for v in parts["slope"])
            curve = sum(np.frombuffer(v.as_buffer(), np.float32).astype(float) for v in parts["curve"]).reshape(size, size)
            raw, at, (reg, mix) = curve[-1, -1], asked[m], grid[m]
            loss = sum(parts["loss"].to_pylist()) / count
            value = loss + reg * (mix * np.abs(at[:-1]).sum() + (1 - mix) / 2 * (at[:-1] ** 2).sum())
            after = penalised_step(
                standard @ curve @ standard.T / count, standard @ slope / count, at, reg * mix, reg * (1 - mix)
            ) if raw > 0 else at
            return pa.table({"model": pa.array([m], pa.int32()), "value": [value], "after": pa.array([after.tobytes()], pa.binary())})

        solved = (
            packed.mapInArrow(sums, "model int, loss double, slope binary, curve binary")
            .groupBy("model").applyInArrow(solve, "model int, value double, after binary")
        )
        return {r.model: (r.value, np.frombuffer(r.after)) for r in solved.collect()}

    start = np.zeros(len(mean) + 1)
    with np.errstate(divide="ignore"):
        start[-1] = np.clip(np.log(known.label) - np.log(1 - known.label), -700, 700)
    found = [start] * len(grid)
    if 0 < known.label < 1:
        packed = rows(fit).persist(StorageLevel.MEMORY_AND_DISK)
        count = fit.count()
        asked, values = dict(enumerate(found)), [np.inf] * len(grid)
        for _ in range(STEPS):
            for m, (value, after) in step(packed, asked).items():
                if value > values[m] + 1e-9:
                    # The step went too far: try half of it.
                    asked[m] = (found[m] + asked[m]) / 2
                    continue
                found[m], values[m] = asked[m], value
                if np.abs(after - found[m]).max() < TOLERANCE:
                    del asked[m]
                else:
                    asked[m] = after
            if not asked:
                break
        packed.unpersist()

    def outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(grid), 4), np.int64)
        for block in unpack(batches, dense, slots):
            numbers = (block.numbers - mean[:dense]) * scale[:dense]
            for m, coefficients in enumerate(found):
                predicted = margins(block, numbers, coefficients) > 0
                counts[m] += np.bincount((2 * block.label + predicted).astype(int), minlength=4)
        yield pa.record_batch([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    parts = rows(valid).mapInArrow(outcomes, "counts binary").collect()
    total = sum((np.frombuffer(r.counts, np.int64) for r in parts), np.zeros(4 * len(grid), np.int64))
    return list(total.reshape(-1, 2, 2))
