"""Scalar column expressions used to prepare labels and features.

All of them are built-in Spark expressions, safe under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL on a zero divisor or a NULL input."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def scaled(column: str | Column, factor: float) -> Column:
    """``column * factor`` as a double; NULL stays NULL."""
    return _col(column).cast("double") * F.lit(float(factor))


def zero_filled(column: str | Column) -> Column:
    """Replace NULL with 0 keeping the column type; NaN is left untouched."""
    return F.coalesce(_col(column), F.lit(0).cast("int"))


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NULL by 0 in ``columns`` in one projection, keeping each column's type.

    Unlike ``DataFrame.fillna`` this leaves NaN alone.
    """
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in columns}
    )


def at_least(column: str | Column, threshold: float = 1) -> Column:
    """1 when ``column >= threshold``, else 0 (NULL gives 0)."""
    return F.when(_col(column) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def inactive(column: str | Column) -> Column:
    """0 when ``column > 0``, else 1: NULL and zero both count as inactive."""
    return F.when(_col(column) > F.lit(0), F.lit(0)).otherwise(F.lit(1))


def as_text(column: str | Column) -> Column:
    """A value as text; integers become decimal text without padding or sign."""
    return _col(column).cast("string")
