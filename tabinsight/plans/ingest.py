"""Typed ingest jobs: declared schema, parsed dates, quarantine of malformed date text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabinsight.session import input_fingerprint, work_dir
from tabinsight.sources.ingest import ingest_typed
from tabinsight.sources.tables import OPENINGS_SCHEMA, RESTAURANTS_SCHEMA, table_path
from tabinsight.plans.tables import openings, restaurants
from tabinsight.spec import OPENINGS, RESTAURANTS

_TYPED_HEAD = ["restaurant_id", "revenue", "city", "brand", "type", "open_date", "open_year", "open_month", "days_open"]


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    key = input_fingerprint(spark, table_path(data_dir, name))
    return f"{work_dir(spark)}/ingest/{name}-{key}"


def ingest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, type and write the labelled restaurant rows (repeats kept); malformed
    date text also goes to a quarantine table.  Returns the typed table's leading columns."""
    res = ingest_typed(restaurants(spark, data_dir), RESTAURANTS, RESTAURANTS_SCHEMA, _out(spark, data_dir, "restaurants"))
    return res.typed.select(*_TYPED_HEAD)


def ingest_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, type and write the new-restaurant rows for scoring, with quarantine."""
    res = ingest_typed(openings(spark, data_dir), OPENINGS, OPENINGS_SCHEMA, _out(spark, data_dir, "openings"))
    return res.typed.select(*[c for c in _TYPED_HEAD if c != "revenue"])


_DATE = """CASE WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(open_date, '%Y-%m-%d') AS DATE) END"""

INGEST_RESTAURANTS_SQL = f"""
WITH d AS (SELECT *, {_DATE} AS od FROM restaurants)
SELECT restaurant_id, revenue, city, brand, type, od AS open_date, CAST(year(od) AS INTEGER) AS open_year,
       CAST(month(od) AS INTEGER) AS open_month, CAST(DATE '2022-12-31' - od AS INTEGER) AS days_open FROM d
"""

INGEST_OPENINGS_SQL = f"""
WITH d AS (SELECT *, {_DATE} AS od FROM openings)
SELECT restaurant_id, city, brand, type, od AS open_date, CAST(year(od) AS INTEGER) AS open_year,
       CAST(month(od) AS INTEGER) AS open_month, CAST(DATE '2022-12-31' - od AS INTEGER) AS days_open FROM d
"""
