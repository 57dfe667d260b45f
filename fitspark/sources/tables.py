"""Table readers and the declared schemas of the project's input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas, as DDL, of the raw tables. They let CSV readers skip type
# inference and let checked loads recognise malformed lines.
GYM_COMPETITORS_SCHEMA = (
    "CompetitorID BIGINT, Gender STRING, Age INT, Height INT, Weight INT, NoOfReps INT"
)
FREE_TRIALS_SCHEMA = (
    "country STRING, rebill_period INT, payments_made INT, chapter_access_count INT, "
    "seconds_watched INT"
)
HOUSE_SALES_SCHEMA = (
    "id BIGINT, date STRING, price DOUBLE, bedrooms INT, bathrooms DOUBLE, sqft_living INT, "
    "sqft_lot INT, floors DOUBLE, waterfront INT, view INT, condition INT, grade INT, "
    "sqft_above INT, sqft_basement INT, yr_built INT, yr_renovated INT, zipcode INT, "
    "lat DOUBLE, long DOUBLE, sqft_living15 INT, sqft_lot15 INT"
)
SUBSCRIBER_VIEWS_SCHEMA = (
    "subscriber_id BIGINT, observation_date DATE, payment_method_type STRING, country STRING, "
    "rebill_period_in_months INT, firstSub INT, age INT, all_time_views INT, "
    "last_month_views INT, next_month_views INT, is_cancelled BOOLEAN"
)
COURSE_VIEWS_SCHEMA = "userId INT, courseId INT, proportionWatched DOUBLE"

SCHEMAS = {
    "gym_competitors": GYM_COMPETITORS_SCHEMA,
    "free_trials": FREE_TRIALS_SCHEMA,
    "house_sales": HOUSE_SALES_SCHEMA,
    "subscriber_views": SUBSCRIBER_VIEWS_SCHEMA,
    "course_views": COURSE_VIEWS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one Parquet dataset per table.

    Parquet keeps the scan columnar: Catalyst prunes unused columns and pushes
    filters into the reader, so callers should select and filter on the result
    rather than reading everything.
    """
    return spark.read.parquet(table_path(folder, name))


def read_input(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: str | None = None,
) -> DataFrame:
    """Read a job input given as a Parquet path or a CSV path or glob with a header line.

    For CSV, a declared ``schema`` avoids the extra inference pass; without one
    the types are inferred from the data. A CSV path whose last part has no dot
    is a folder and stands for its ``*.csv`` files, in any store. A malformed line or a header that differs from the schema fails the read.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        reader = spark.read.option("header", True).option("mode", "FAILFAST")
        if "." not in os.path.basename(path.rstrip("/")):
            path = os.path.join(path, "*.csv")
        if schema:
            reader = reader.option("enforceSchema", False).schema(schema)
        else:
            reader = reader.option("inferSchema", True)
        return reader.csv(path)
    raise ValueError(f"unknown input format {fmt!r}; use 'parquet' or 'csv'")
