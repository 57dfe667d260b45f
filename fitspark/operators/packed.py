"""Model rows packed into blocks of arrays, for sums that are taken over them many times.

A feature vector starts with ``dense`` numbers; all others are 0/1 indicators, few per row.
Rows of a block are sorted by their indicators, so sums over rows with equal
indicators need no look-up per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows of a block, about.
BLOCK_ROWS = 200_000
SCHEMA = "part int, label binary, numbers binary, indicators binary, first binary"


@dataclass
class Block:
    """Rows of one part: labels, numbers, and the first row and indicators of each group.

    Groups hold rows with equal indicators, given as columns after the numbers; the
    number of indicator columns stands for none.
    """

    part: int
    label: np.ndarray
    numbers: np.ndarray
    indicators: np.ndarray
    first: np.ndarray

    def gram(self, numbers: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
        """Weighted sums of products of all columns: numbers, ``width`` indicators and a constant 1."""
        dense = numbers.shape[1]
        weighted = numbers * weights[:, None]
        sums = np.zeros((dense + width + 2,) * 2)
        sums[:dense, :dense] = numbers.T @ weighted
        total = np.add.reduceat(weights, self.first)
        by_group = np.add.reduceat(weighted, self.first, axis=0)
        # Position `width` takes what has no indicator and is left out in the end.
        columns = [*self.indicators.T, np.full(len(self.first), width + 1)]
        corner = np.zeros((width + 2) ** 2)
        for i, one in enumerate(columns):
            for a in range(dense):
                sums[a, dense:] += np.bincount(one, by_group[:, a], width + 2)
            for other in columns[i:]:
                corner += np.bincount(one * (width + 2) + other, total, len(corner))
        corner = corner.reshape(width + 2, width + 2)
        sums[dense:, dense:] = corner + corner.T - np.diag(np.diag(corner))
        sums[dense:, :dense] = sums[:dense, dense:].T
        kept = np.delete(np.arange(len(sums)), dense + width)
        return sums[np.ix_(kept, kept)]

    def column_sums(self, numbers: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
        """Weighted sums of all columns, in the order of :meth:`gram`."""
        total = np.add.reduceat(weights, self.first)
        found = sum(np.bincount(one, total, width + 1) for one in self.indicators.T) if self.indicators.size else np.zeros(width + 1)
        return np.concatenate([weights @ numbers, found[:width], [weights.sum()]])


def _arrays(batch: pa.RecordBatch, dense: int, width: int, slots: int) -> list[np.ndarray]:
    """Part, label, numbers and indicators of rows with MLlib vectors, sparse or not."""
    part, label, vector = batch.columns
    kind, _, indices, values = vector.flatten()
    size = values.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(size)), size)
    column = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    column[np.repeat(kind.to_numpy() == 0, size)] = indices.flatten().to_numpy()
    value = values.flatten().to_numpy()
    numbers = np.zeros((len(size), dense))
    here = column < dense
    numbers[row[here], column[here]] = value[here]
    here = ~here & (value != 0)
    row, column = row[here], column[here] - dense
    found = np.bincount(row, minlength=len(size))
    indicators = np.full((len(size), slots), width)
    indicators[row, np.arange(len(row)) - np.repeat(np.cumsum(found) - found, found)] = column
    return [part.to_numpy(), label.to_numpy(), numbers, indicators]


def pack(rows: DataFrame, dense: int, width: int, slots: int) -> DataFrame:
    """Blocks of ``rows``, whose columns are an int part, a double label and a feature vector.

    Vectors have ``dense`` numbers and ``width`` indicators, of which a row has at most ``slots``.
    """

    def blocks(waiting: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        part, label, numbers, indicators = (np.concatenate(c) for c in zip(*waiting))
        order = np.lexsort([*indicators.T, part])
        part, label, numbers, indicators = (c[order] for c in (part, label, numbers, indicators))
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        for start, end in zip(starts, [*starts[1:], len(part)]):
            found = indicators[start:end]
            first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]).any(axis=1)))
            arrays = (label[start:end], numbers[start:end], found[first], first)
            yield pa.record_batch(
                [pa.array([part[start]], pa.int32()), *[pa.array([a.tobytes()], pa.binary()) for a in arrays]],
                ["part", "label", "numbers", "indicators", "first"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            if len(batch):
                waiting.append(_arrays(batch, dense, width, slots))
                size += len(batch)
            if size >= BLOCK_ROWS:
                yield from blocks(waiting)
                waiting, size = [], 0
        if size:
            yield from blocks(waiting)

    return rows.mapInArrow(run, SCHEMA)


def unpack(batches: Iterator[pa.RecordBatch], dense: int, slots: int) -> Iterator[Block]:
    """The blocks from :func:`pack`, in a task."""
    for batch in batches:
        for part, *packed in zip(*batch.columns):
            label, numbers, indicators, first = (
                np.frombuffer(v.as_buffer(), t) for v, t in zip(packed, (np.float64, np.float64, np.int64, np.int64))
            )
            yield Block(part.as_py(), label, numbers.reshape(len(label), dense), indicators.reshape(len(first), slots), first)


def part_grams(rows: DataFrame, dense: int, width: int, slots: int) -> dict[int, np.ndarray]:
    """Sums of products of all columns for each part of ``rows``, given as to :func:`pack`.

    The columns are the numbers, the label, the indicators and a constant 1.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for block in unpack(batches, dense, slots):
            gram = block.gram(np.column_stack([block.numbers, block.label]), np.ones(len(block.label)), width)
            found[block.part] = found.get(block.part, 0) + gram
        for part, gram in found.items():
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([gram.tobytes()], pa.binary())], ["part", "gram"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer()) for v in parts["gram"])
        return pa.table({"part": parts["part"][:1], "gram": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, gram binary"
    total = pack(rows, dense, width, slots).mapInArrow(sums, schema).groupBy("part").applyInArrow(add, schema)
    return {r.part: np.frombuffer(r.gram).reshape((dense + width + 2,) * 2) for r in total.collect()}
