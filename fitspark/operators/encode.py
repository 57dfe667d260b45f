"""Category dictionaries and indicator encodings.

Categories are compared as exact text: numbers become decimal text, and case and
spaces count. A dictionary indexes a column's distinct non-NULL values from 0
by descending row count, ties broken by the text ascending (so ``'10'`` comes
before ``'9'``), the same order as MLlib's ``StringIndexer`` with
``frequencyDesc``.

The counting is a distributed aggregation; only the dictionaries, whose size is
the number of categories (the width of the model), reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, rows, index)`` for every distinct non-NULL value of each column."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    counted = (
        text.unpivot([], list(columns), "column", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # The window runs over the dictionaries only: one row per distinct value.
    order = Window.partitionBy("column").orderBy(F.desc("rows"), F.asc("value"))
    return counted.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


def fit_dictionaries(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Learn each column's dictionary: its category texts in index order."""
    rows = category_counts(df, columns).select("column", "value", "index").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column"], r["index"])):
        out[r["column"]].append(r["value"])
    return out


def category_index(column: str | Column, values: Sequence[str]) -> Column:
    """Index of the column's text in ``values`` as a double; NULL when absent or NULL."""
    c = F.col(column) if isinstance(column, str) else column
    if not values:
        return F.lit(None).cast("double")
    lookup = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(float(i)))])
    return F.try_element_at(lookup, c.cast("string"))


def indicators(column: str | Column, values: Sequence[str], drop_last: bool = True) -> Column:
    """One 0/1 double per category in index order, 1.0 at the row's category.

    With ``drop_last`` the last category gets no entry, so it and NULL or unseen
    values give an all-zero block; without it every category has an entry and
    only NULL or unseen values give all zeros.
    """
    width = len(values) - 1 if drop_last else len(values)
    if width <= 0:
        return F.array().cast("array<double>")
    idx = category_index(column, values)
    return F.array(*[F.when(idx == F.lit(float(i)), F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(width)])


def indicator_names(column: str, values: Sequence[str], drop_last: bool = True) -> list[str]:
    """Names ``'<column>=<value>'`` of the entries produced by :func:`indicators`."""
    kept = values[:-1] if drop_last else values
    return [f"{column}={v}" for v in kept]


def assemble(numeric: Sequence[str | Column], blocks: Sequence[Column] = ()) -> Column:
    """Concatenate numeric columns (as doubles) and indicator blocks into one array<double>."""
    parts = [
        F.array(*[(F.col(c) if isinstance(c, str) else c).cast("double") for c in numeric])
    ] if numeric else []
    parts.extend(blocks)
    if not parts:
        return F.array().cast("array<double>")
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def sparse_features(
    df: DataFrame,
    numeric: Sequence[str],
    dictionaries: dict[str, list[str]],
    categorical: Sequence[str],
    output: str,
    drop_last: bool = True,
) -> DataFrame:
    """Add ``output``: numeric columns then one sparse indicator block per category column.

    The layout equals :func:`assemble` over :func:`indicators` blocks, but as an
    MLlib vector that stores only the non-zero entries, so a wide dictionary
    (hundreds of free-text countries) costs one entry per row, not hundreds.
    Each category index carries nominal metadata, so ``OneHotEncoder`` learns
    its sizes from the metadata without reading the data. NULL and unseen values
    are sent to the slot that the encoder drops, which yields an all-zero block.
    """
    spare = {c: len(dictionaries[c]) - (1 if drop_last else 0) for c in categorical}
    blocks = [c for c in categorical if spare[c] > 0]
    indexed = df
    if blocks:
        # The indexer looks values up in a hash map and gives others the index after the last.
        indexer = StringIndexerModel.from_arrays_of_labels(
            [dictionaries[c] for c in blocks],
            inputCols=[f"_{c}_text" for c in blocks],
            outputCols=[f"_{c}_idx" for c in blocks],
            handleInvalid="keep",
        )
        indexed = indexer.transform(df.withColumns({f"_{c}_text": F.col(c).cast("string") for c in blocks}))
    for c in blocks:
        meta = {"ml_attr": {"type": "nominal", "num_vals": spare[c] + 1, "name": f"_{c}_idx"}}
        slot = F.least(f"_{c}_idx", F.lit(float(spare[c])))
        indexed = indexed.withColumn(f"_{c}_idx", slot.alias(f"_{c}_idx", metadata=meta))
    inputs = list(numeric)
    if blocks:
        encoder = OneHotEncoder(
            inputCols=[f"_{c}_idx" for c in blocks],
            outputCols=[f"_{c}_vec" for c in blocks],
            dropLast=True,
        ).fit(indexed)
        indexed = encoder.transform(indexed)
        inputs += [f"_{c}_vec" for c in blocks]
    assembled = VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="error").transform(indexed)
    drop = [f"_{c}_{x}" for c in blocks for x in ("text", "idx", "vec")]
    return assembled.drop(*drop)


def fit_apply_indicators(
    fit_rows: DataFrame, apply_rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> tuple[PipelineModel, DataFrame]:
    """Fit a ``StringIndexer`` + ``OneHotEncoder`` pipeline on ``fit_rows``, apply it to ``apply_rows``.

    Each column becomes ``<column>_vec``: one 0/1 double per category of the
    fitting rows in dictionary order (frequency, ties by text; numbers as text).
    Values never seen at fit, and NULL, fall into the indexer's spare slot, which
    the encoder drops, so they give all zeros instead of failing. Returns the
    fitted pipeline (its stages hold the dictionaries) and ``keep`` columns plus
    the vectors as arrays.
    """
    text = [f"_{c}_text" for c in columns]
    index = [f"_{c}_idx" for c in columns]
    vec = [f"_{c}_ohe" for c in columns]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=text, outputCols=index, stringOrderType="frequencyDesc", handleInvalid="keep"),
            OneHotEncoder(inputCols=index, outputCols=vec, dropLast=True),
        ]
    )

    def as_text(df: DataFrame) -> DataFrame:
        return df.withColumns({t: F.col(c).cast("string") for t, c in zip(text, columns)})

    model = pipeline.fit(as_text(fit_rows))
    applied = model.transform(as_text(apply_rows))
    return model, applied.select(
        *keep, *[vector_to_array(F.col(v)).alias(f"{c}_vec") for v, c in zip(vec, columns)]
    )
