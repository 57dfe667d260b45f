"""Helpers that read settings from an existing session; nothing here changes them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if one is set.

    Jobs write intermediate tables and streaming progress there, because a
    machine-local temporary folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


#: Rows that a task of :func:`spread` gets, about.
TASK_ROWS = 250_000


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out evenly where they are too many for one task, for work that reads them often.

    Compact files hold many rows in few parts, which grow much larger once they are read.
    """
    tasks = df.count() // TASK_ROWS + 1
    return durable(df.repartition(tasks)) if tasks > 1 else df


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later jobs survive lost executors without replaying its lineage.

    With a checkpoint folder configured on the cluster the rows are written
    there (``DataFrame.checkpoint``), which cuts the lineage including any
    shuffle before it; otherwise they are persisted in memory and on disk.
    """
    try:
        folder = df.sparkSession.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if folder:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
