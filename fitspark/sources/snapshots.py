"""A stored table of monthly snapshots that takes late, repeated and completed months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.session import durable


def merge_snapshots(
    delivery: DataFrame,
    path: str,
    key: Sequence[str] = ("subscriber_id", "observation_date"),
    month: str = "observation_date",
) -> None:
    """Merge a delivery into the Parquet table at ``path``, a folder for each ``month``.

    A delivered row replaces the stored one with the same ``key`` or is added. Of rows that share a key
    within the delivery the greatest counts, column by column. Only months with delivered rows
    are read and written again; the files of all others stay as they are. Merging a delivery
    again changes nothing, so a job that failed midway is simply repeated.
    """
    spark, columns = delivery.sparkSession, delivery.columns
    rest = [c for c in columns if c not in key]
    rows = durable(
        delivery.groupBy(*key).agg(F.max(F.struct(*rest)).alias("_row")).select(*key, "_row.*").select(*columns)
    )
    months = [r[0] for r in rows.select(month).distinct().collect()]
    if not months:
        return
    if _has_rows(spark, path):
        stored = spark.read.schema(delivery.schema).parquet(path).where(F.col(month).isin(months))
        rows = durable(stored.join(rows, list(key), "left_anti").select(*columns).unionByName(rows))
    (
        rows.repartition(month, F.pmod(F.xxhash64(*key), F.lit(8)))
        .write.partitionBy(month)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(path)
    )


def _has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_snapshots(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored table with the columns of ``schema`` in their order."""
    stored = spark.read.schema(schema).parquet(path)
    names = spark.createDataFrame([], schema).columns
    return stored.select(*names)
