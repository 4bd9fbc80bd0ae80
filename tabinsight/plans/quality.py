"""Data-quality jobs over the raw restaurant tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tabinsight.operators import quality as q
from tabinsight.plans.tables import forecasts, openings, restaurants

RAW_TABLES = ("restaurants", "openings", "forecasts")


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "restaurants": restaurants(spark, data_dir),
        "openings": openings(spark, data_dir),
        "forecasts": forecasts(spark, data_dir),
    }


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's position, name and type, per raw table."""
    frames = [q.table_shape(df, name) for name, df in _raw(spark, data_dir).items()]
    return reduce(DataFrame.unionByName, frames)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five stored restaurant rows by id, with a few columns, as stored."""
    cols = ["restaurant_id", "revenue", "city", "brand", "type", "open_date", "x1", "x2", "x3"]
    return q.preview(restaurants(spark, data_dir), cols, 5, order_by=["restaurant_id"])


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per column of the labelled and new-restaurant tables, zeros included."""
    frames = [
        q.null_counts(df).selectExpr(f"'{name}' AS table_name", "column_name", "n_null", "n_rows")
        for name, df in (("restaurants", restaurants(spark, data_dir)), ("openings", openings(spark, data_dir)))
    ]
    return frames[0].unionByName(frames[1])


def columns_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the labelled table holding nulls, with counts and share of rows."""
    return q.columns_with_nulls(restaurants(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, distinct and duplicate whole rows per raw table."""
    frames = [
        q.duplicate_report(df).selectExpr(f"'{name}' AS table_name", "*") for name, df in _raw(spark, data_dir).items()
    ]
    return reduce(DataFrame.unionByName, frames)


def restaurant_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of columns with nulls plus total, distinct and duplicate row counts."""
    return q.quality_report(restaurants(spark, data_dir))


def _shape_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        parts.append(
            f"""SELECT '{t}' AS table_name, CAST(c.column_index AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(c.data_type) END AS data_type, (SELECT count(*) FROM {t}) AS n_rows,
       CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = '{t}') AS INTEGER) AS n_columns
FROM duckdb_columns() c WHERE c.table_name = '{t}'"""
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB), with DuckDB's type names mapped to Spark SQL's.
TABLE_SHAPE_SQL = _shape_sql()

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY restaurant_id) AS INTEGER) AS rn, restaurant_id, revenue, city, brand, type,
       open_date, x1, x2, x3
FROM restaurants ORDER BY restaurant_id LIMIT 5
"""

DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"""
    for t in RAW_TABLES
)


def _null_counts_sql(t: str) -> str:
    return f"""SELECT '{t}' AS table_name, column_name, count(*) FILTER (WHERE v IS NULL) AS n_null, count(*) AS n_rows
FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM {t}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
GROUP BY column_name"""


NULL_COUNTS_SQL = _null_counts_sql("restaurants") + "\nUNION ALL\n" + _null_counts_sql("openings")

COLUMNS_WITH_NULLS_SQL = f"""
SELECT column_name, n_null, n_null / n_rows AS null_share
FROM ({_null_counts_sql("restaurants")}) WHERE n_null > 0
"""

RESTAURANT_QUALITY_REPORT_SQL = f"""
SELECT 'null_count' AS metric, column_name, n_null AS value
FROM ({_null_counts_sql("restaurants")}) WHERE n_null > 0
UNION ALL SELECT 'total_rows', NULL, (SELECT count(*) FROM restaurants)
UNION ALL SELECT 'distinct_rows', NULL, (SELECT count(*) FROM (SELECT DISTINCT * FROM restaurants))
UNION ALL SELECT 'duplicate_rows', NULL,
  (SELECT count(*) FROM restaurants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM restaurants))
"""
