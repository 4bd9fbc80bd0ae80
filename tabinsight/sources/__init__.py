"""Readers, declared schemas and typed ingest."""

from tabinsight.sources.csv import csv_scan
from tabinsight.sources.ingest import IngestResult, ingest_typed, typed_rows
from tabinsight.sources.tables import (
    FORECASTS_SCHEMA,
    OPENINGS_SCHEMA,
    RESTAURANTS_SCHEMA,
    SchemaMismatch,
    read_table,
    table_path,
    validate_schema,
)

__all__ = [
    "FORECASTS_SCHEMA",
    "IngestResult",
    "OPENINGS_SCHEMA",
    "RESTAURANTS_SCHEMA",
    "SchemaMismatch",
    "csv_scan",
    "ingest_typed",
    "read_table",
    "table_path",
    "typed_rows",
    "validate_schema",
]
