"""Incremental ingestion of CSV files landing in a folder.

Files are read with Structured Streaming's file source under a declared schema
(no inference) and appended to a Parquet table by the file sink. Both keep
their progress in the checkpoint folder: the source logs which files each
micro-batch took and the sink commits each batch's output files in its
metadata log. A job stopped at any point and restarted with the same
checkpoint therefore neither loses nor duplicates a line, and readers of the
table see only committed batches. Rows are appended as they arrive; a file
holding earlier months is never dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

#: Files older than the newest one by more than this would be skipped: a century.
MAX_FILE_AGE = "36500d"


def csv_stream(
    spark: SparkSession,
    source: str,
    schema: str | StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over every ``*.csv`` file that lands in ``source``.

    Each file starts with a header line that must name the schema's columns in their
    order, or the query fails; an empty field is NULL and text is kept exactly as
    written. Files count whatever their modification time, so a backfill of old
    files is ingested too.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.csv(source)


def start_ingest(
    spark: SparkSession,
    source: str,
    schema: str | StructType,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending new CSV files of ``source`` to the Parquet table at ``table``.

    With ``available_now`` the query processes every file present when it starts
    and then stops, which suits scheduled runs; otherwise it keeps running with a
    ``processing_time`` trigger. ``checkpoint`` must be a shared, durable folder
    and stay the same across restarts.
    """
    stream = csv_stream(spark, source, schema, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(
    spark: SparkSession,
    source: str,
    schema: str | StructType,
    table: str,
    checkpoint: str,
) -> None:
    """Append every not yet ingested file of ``source`` to ``table`` and return when done."""
    query = start_ingest(spark, source, schema, table, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_ingested(spark: SparkSession, table: str, schema: str | StructType) -> DataFrame:
    """The ingested table: only batches committed by the sink are visible."""
    return spark.read.schema(schema).parquet(table)
