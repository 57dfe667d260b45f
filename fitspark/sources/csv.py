"""CSV sources and sinks.

* :func:`read_csv_inferred` -- one file or glob with a header line, types inferred.
* :func:`read_csv_folder`   -- every ``*.csv`` file of a folder with a declared schema.
* :func:`read_csv_checked`  -- declared schema; malformed lines go to a quarantine.
* :func:`write_csv`         -- write a DataFrame as header-first CSV files.

Every file keeps its own header line. With a declared schema it must name the
schema's columns in their order; a file that doesn't fails the read instead of
filling the wrong columns. An empty field reads
as NULL and text is kept exactly as written (case, leading and trailing spaces).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CORRUPT_COLUMN = "_corrupt_record"


def _reader(spark: SparkSession):
    # Reading never trims text; an empty field is NULL.
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header line and infer column types from the data.

    Inference costs one extra pass over the input; prefer a declared schema
    (:func:`read_csv_folder`) for large inputs.
    """
    return _reader(spark).option("inferSchema", True).csv(path)


def csv_glob(folder: str) -> str:
    """The glob matching every ``*.csv`` file directly inside ``folder``."""
    return os.path.join(folder, "*.csv")


def read_csv_folder(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """Read every ``*.csv`` file of ``folder`` as one table with a declared schema.

    No inference pass is made. The files are split across tasks like any other
    file source, so the number of files does not change the result.
    """
    return _reader(spark).schema(schema).csv(csv_glob(folder))


def read_csv_checked(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    quarantine_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read CSV with a declared schema and set malformed lines aside.

    A line is valid when it has exactly the schema's number of fields and every
    non-empty field parses as its declared type. A file whose header doesn't name
    the schema's columns in their order has no valid lines. Returns ``(valid, quarantine)``:
    ``valid`` has the declared columns; ``quarantine`` has ``file`` and ``line``
    (the raw text) of every malformed line. When ``quarantine_path`` is given the
    quarantine is also written there as Parquet; the folder must not exist yet.

    Nothing is cached: each output reads the input when it is used, after a pass
    that finds the files with the right header.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    with_corrupt = StructType(list(st.fields)).add(CORRUPT_COLUMN, "string")
    parsed = (
        _reader(spark)
        .option("enforceSchema", True)
        .schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"))
    )
    # The reader only checks columns that are used. A hash of all, which is never
    # below the smallest integer, keeps them in use whatever is selected later.
    parsed = parsed.where(F.hash(*st.fieldNames()) >= F.lit(-(1 << 31)))
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("value").alias("line")
    )
    named = F.split(F.translate("line", '"\r\ufeff', ""), ",")
    fitting = lines.where(named == F.lit(st.fieldNames())).select("_file").distinct()
    # One row for each file, so lines stay where they are read.
    fitting = F.broadcast(fitting)
    others = lines.join(fitting, "_file", "left_anti").where(
        F.size(F.array_except(named, F.lit(st.fieldNames()))) > 0
    )
    parsed = parsed.join(fitting, "_file", "left_semi")
    valid = parsed.where(F.col(CORRUPT_COLUMN).isNull()).select(*st.fieldNames())
    quarantine = parsed.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        F.col("_file").alias("file"), F.col(CORRUPT_COLUMN).alias("line")
    )
    quarantine = quarantine.union(others)
    if quarantine_path is not None:
        quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return valid, quarantine


def write_csv(
    df: DataFrame,
    folder: str,
    line_sep: str = "\n",
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as CSV files, each starting with the header line.

    By default ``folder`` must not exist yet; ``mode='append'`` adds files to it.

    NULL is written as an empty field and text exactly as it is (spaces kept).
    Each task writes one ``part-*.csv`` file.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", line_sep)
        .csv(folder)
    )
