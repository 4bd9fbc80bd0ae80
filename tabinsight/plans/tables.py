"""Loaders and shared derived frames of the restaurant jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.functions.dates import date_parts, days_since, parse_date
from tabinsight.functions.hashing import hash_bucket
from tabinsight.sources.tables import read_table
from tabinsight.spec import RESTAURANTS, TableSpec

TRAIN_SALT = 42
FOLD_SALT = 7
TRAIN_PERCENT = 80


def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "restaurants")


def openings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "openings")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def with_date_features(df: DataFrame, spec: TableSpec = RESTAURANTS, strict: bool = False) -> DataFrame:
    """Replace the raw date text by the parsed date, and add year, month and days open."""
    d = parse_date(spec.date_col, strict=strict)
    y, m = date_parts(spec.date_col)
    df = df.withColumn("open_text", F.col(spec.date_col)).withColumn(spec.date_col, d)
    return df.withColumns(
        {
            spec.date_features[0]: y,
            spec.date_features[1]: m,
            spec.date_features[2]: days_since(spec.date_col, spec.as_of),
        }
    )


def with_split(df: DataFrame, spec: TableSpec = RESTAURANTS) -> DataFrame:
    """Add ``bucket`` (0..99, from the id's hash) and ``split`` ('train' below 80)."""
    b = hash_bucket(spec.id_col, TRAIN_SALT, 100)
    return df.withColumn("bucket", b).withColumn(
        "split", F.when(F.col("bucket") < TRAIN_PERCENT, F.lit("train")).otherwise(F.lit("test"))
    )


# DuckDB expression of the same hash bucket, for the reference SQL of the jobs.
BUCKET_SQL = "CAST(CAST('0x' || substr(md5('42:' || CAST(restaurant_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER)"
# DuckDB expression of the strict yyyy-MM-dd parse of the raw date text.
OPEN_DATE_SQL = (
    "CASE WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(open_date, '%Y-%m-%d') AS DATE) END"
)
