"""Readers and writers: Parquet tables, CSV files and folders, checked CSV loads."""

from fitspark.sources.csv import (
    read_csv_checked,
    read_csv_folder,
    read_csv_inferred,
    write_csv,
)
from fitspark.sources.tables import SCHEMAS, read_input, read_table, table_path

__all__ = [
    "SCHEMAS",
    "read_csv_checked",
    "read_csv_folder",
    "read_csv_inferred",
    "read_input",
    "read_table",
    "table_path",
    "write_csv",
]
