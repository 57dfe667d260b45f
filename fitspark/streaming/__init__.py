"""Structured Streaming jobs: exactly-once ingestion of landing CSV files."""

from fitspark.streaming.ingest import csv_stream, ingest_available, read_ingested, start_ingest

__all__ = ["csv_stream", "ingest_available", "read_ingested", "start_ingest"]
