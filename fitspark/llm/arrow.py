"""Per-batch helpers for operators that read text in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows that are turned into Python objects at a time.
ROWS = 1000


def to_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; none for NULL."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of ``schema`` from one sequence or array per column."""
    arrays = [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame, results: Callable[..., Sequence], schema: str | StructType
) -> DataFrame:
    """Apply ``results`` to the columns of ``df``, up to ``ROWS`` rows at a time.

    ``results`` gets one Python list per column and returns one sequence per
    column of ``schema``; their number of rows is free.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(target)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield record_batch(results(*[c.to_pylist() for c in part.columns]), arrow)

    return df.mapInArrow(run, target)


def map_rows(
    df: DataFrame, rows: Callable[..., Iterable[tuple]], schema: str | StructType
) -> DataFrame:
    """Apply ``rows`` to the values of every row of ``df``.

    ``rows`` gets one argument per column and gives result tuples in the order
    of ``schema``.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def results(*columns: list) -> Sequence:
        found = [result for values in zip(*columns, strict=True) for result in rows(*values)]
        return list(zip(*found, strict=True)) if found else [[]] * len(target)

    return map_batches(df, results, target)
