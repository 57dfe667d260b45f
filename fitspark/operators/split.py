"""Reproducible hash splits that do not depend on partitioning or row order.

``DataFrame.randomSplit`` draws a random number per row in partition order, so
the same seed gives another split when the input is partitioned differently.
Here each row gets a 64-bit *row key* that depends only on its content and on
which copy of that content it is; a split is a threshold on a seeded hash of
the key. Identical rows (double loads) are numbered 0..m-1, so a heavily
repeated row is spread over both sides like any other rows instead of landing
on one side as a block.

Copies are counted per distinct row, which partial aggregation does before the
shuffle, and the counts are expanded again, so a row repeated a billion times
costs one row in the shuffle. Rows with a key of their own need none of this:
:func:`add_content_key` hashes the key while the rows are scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "_row_key"

_UNIT = float(1 << 53)
_CHUNK = 10_000


def add_content_key(df: DataFrame, columns: list[str] | None = None, name: str = ROW_KEY) -> DataFrame:
    """Add ``name``: a 64-bit hash of ``columns``, by default of all; equal rows share it.

    A split by this key needs no shuffle and keeps copies of a row on one side.
    """
    return df.withColumn(name, F.xxhash64(*[F.col(c) for c in columns or df.columns]))


def add_row_key(df: DataFrame, name: str = ROW_KEY) -> DataFrame:
    """Add ``name``: a 64-bit key unique per row, fixed by row content and copy number."""
    cols = df.columns
    # Grouping and hashing take -0.0 for 0.0, so the sign is a group column too and
    # the first row of each group gives the values.
    signs = [
        F.when(F.col(c).cast("string") == "-0.0", "-").alias(f"_sign_{c}")
        for c, kind in df.dtypes
        if kind in ("double", "float")
    ]
    counted = df.groupBy(*cols, *signs).agg(
        F.first(F.struct(*cols)).alias("_row"), F.count(F.lit(1)).alias("_copies")
    )
    content = F.xxhash64(*cols, *[f"_sign_{c}" for c, k in df.dtypes if k in ("double", "float")])
    # Two steps, so that no array of copy numbers grows beyond the chunk.
    chunk = F.explode(F.expr(f"sequence(0, (_copies - 1) div {_CHUNK})"))
    number = F.explode(
        F.expr(f"sequence(_chunk * {_CHUNK}, least(_copies, (_chunk + 1) * {_CHUNK}) - 1)")
    )
    return (
        counted.select("_row", "_copies", content.alias("_content"), chunk.alias("_chunk"))
        .select("_row", "_content", number.alias("_copy"))
        .select("_row.*", F.xxhash64("_content", "_copy").alias(name))
    )


def unit_hash(key: str | Column, seed: int, salt: str = "") -> Column:
    """A uniform number in [0, 1) fixed by ``key``, ``seed`` and ``salt``."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(k, F.lit(int(seed)), F.lit(salt))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def split_label(
    key: str | Column,
    holdout: float,
    seed: int,
    salt: str = "holdout",
    labels: tuple[str, str] = ("train", "holdout"),
) -> Column:
    """``labels[1]`` for about a ``holdout`` share of keys, ``labels[0]`` for the rest."""
    return F.when(unit_hash(key, seed, salt) < F.lit(float(holdout)), F.lit(labels[1])).otherwise(
        F.lit(labels[0])
    )


def hash_split(
    df: DataFrame,
    holdout: float = 0.2,
    seed: int = 42,
    name: str = "split",
    columns: list[str] | None = None,
    keep_key: bool = False,
) -> DataFrame:
    """Label every row ``'train'`` or ``'holdout'`` in column ``name``.

    About ``holdout`` of the rows are held out; the same seed and input give the
    same assignment however the input is partitioned or ordered, and another
    seed gives another assignment. ``columns`` may name a key: rows equal in it stay
    on one side, and nothing is shuffled. Otherwise copies of a row are spread.
    """
    if ROW_KEY in df.columns:
        keyed = df
    else:
        keyed = add_content_key(df, columns) if columns else add_row_key(df)
    out = keyed.withColumn(name, split_label(ROW_KEY, holdout, seed))
    return out if keep_key else out.drop(ROW_KEY)


def split_parts(
    keyed: DataFrame, holdout: float, seed: int, salt: str = "holdout"
) -> tuple[DataFrame, DataFrame]:
    """Split a frame carrying ``_row_key`` into ``(train, holdout)`` frames."""
    u = unit_hash(ROW_KEY, seed, salt)
    return keyed.where(u >= F.lit(float(holdout))), keyed.where(u < F.lit(float(holdout)))
