"""Typed ingest of raw restaurant rows: validate, type, derive date features, quarantine.

The raw date arrives as text.  The typed table keeps every stored row (repeats too),
replaces the text by a parsed date plus year, month and days open, and keeps the
numeric features unchanged after those columns.  Rows whose date text is present but
malformed stay in the typed table with null dates and are also copied, unchanged and
with a reason, to a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabinsight.session import fresh_dir
from tabinsight.functions.dates import date_parts, days_since, parse_date, valid_date_text
from tabinsight.sources.tables import validate_schema
from tabinsight.spec import TableSpec

MALFORMED_DATE = "malformed open_date"


@dataclass
class IngestResult:
    typed_path: str
    quarantine_path: str
    typed: DataFrame
    quarantine: DataFrame


def typed_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows to the typed layout: key, target, categoricals, date, date features, numerics."""
    d = parse_date(spec.date_col)
    year, month = date_parts(d)
    head = [spec.id_col] + ([spec.target] if spec.target else []) + list(spec.categoricals)
    return raw.select(
        *head,
        d.alias(spec.date_col),
        year.alias(spec.date_features[0]),
        month.alias(spec.date_features[1]),
        days_since(d, spec.as_of).alias(spec.date_features[2]),
        *spec.numerics,
    )


def quarantined_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose date text is present but is not a real ``yyyy-MM-dd`` day, with a reason."""
    bad = F.col(spec.date_col).isNotNull() & ~valid_date_text(spec.date_col)
    return raw.where(bad).withColumn("reason", F.lit(MALFORMED_DATE))


def ingest_typed(raw: DataFrame, spec: TableSpec, declared: T.StructType, out_dir: str) -> IngestResult:
    """Validate against the declared schema, then write the typed and quarantine tables
    into a new run folder under ``out_dir``.

    A rerun on the same input writes the same tables again (into its own folder).
    Validation happens before anything is written.
    """
    validate_schema(raw.schema, declared)
    raw = raw.select(*[f.name for f in declared.fields])
    run = fresh_dir(out_dir)
    typed_path = f"{run}/typed"
    quarantine_path = f"{run}/quarantine"
    typed_rows(raw, spec).write.parquet(typed_path)
    quarantined_rows(raw, spec).write.parquet(quarantine_path)
    spark = raw.sparkSession
    return IngestResult(
        typed_path,
        quarantine_path,
        spark.read.parquet(typed_path),
        spark.read.parquet(quarantine_path),
    )
