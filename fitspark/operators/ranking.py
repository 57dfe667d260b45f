"""Ranks over a whole table without bringing its rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitspark.session import durable


def add_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... over all rows in the given order.

    The order should decide every tie. Rows are sorted into ranges, each range is
    numbered by itself, and the sizes of the ranges before it are added.
    """
    ranges = durable(df.orderBy(*order).withColumn("_range", F.spark_partition_id()))
    # One row per range, so the running total is small.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranges.withColumn("_within", within)
        .join(offsets, "_range")
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_range", "_before", "_within")
    )
