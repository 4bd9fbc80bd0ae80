"""Segment jobs: revenue by city, brand, type, their combinations and opening cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabinsight.operators import segments as s
from tabinsight.plans.tables import restaurants, with_date_features
from tabinsight.spec import RESTAURANT_TYPES, RESTAURANTS

TARGET = RESTAURANTS.target
KEYS = RESTAURANTS.categoricals


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, brand or type label: count and rounded revenue statistics, ranked."""
    return s.group_profile(restaurants(spark, data_dir), KEYS, TARGET).select(
        "key_name", "key_value", "n", "avg_revenue", "std_revenue", "min_revenue", "max_revenue", "rank"
    )


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean revenue and count for each city, brand and type label, one pass."""
    return s.group_means(restaurants(spark, data_dir), KEYS, TARGET)


def opening_year_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue and count of restaurants per opening year (null dates together)."""
    df = with_date_features(restaurants(spark, data_dir).select(TARGET, "open_date"))
    return s.cohort_means(df, "open_year", TARGET)


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rounded mean revenue of every brand and type pair, ranked."""
    return s.segment_means(restaurants(spark, data_dir), ["brand", "type"], TARGET).select(
        "brand", "type", "n", "avg_revenue", "rank"
    )


def brand_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand-by-type matrix of rounded mean revenue; absent pairs stay empty."""
    return s.pivot_means(restaurants(spark, data_dir), "brand", "type", TARGET, RESTAURANT_TYPES)


def rank_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities ranked by mean revenue with a stable tie order."""
    return s.rank_groups(restaurants(spark, data_dir), "city", TARGET).select("city", "n", "avg_revenue", "rank")


def top_segments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best city, brand and type combinations by rounded mean revenue."""
    return s.top_segments(restaurants(spark, data_dir), KEYS, TARGET, k)


def best_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single city, brand and type combination with the highest unrounded mean."""
    return s.best_segment(restaurants(spark, data_dir), KEYS, TARGET).select(*KEYS, "n", "avg_revenue")


def segment_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k combinations by rounded mean revenue, flagging the best by unrounded mean."""
    return s.segment_report(restaurants(spark, data_dir), KEYS, TARGET, k)


# DuckDB rounds doubles in binary; Spark rounds the shortest decimal form half up.
# Going through a wide decimal first makes DuckDB round the same way.
def _round2(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 9)), 2) AS DOUBLE)"


_LONG_KEYS = """SELECT 'city' AS key_name, city AS key_value, revenue FROM restaurants
UNION ALL SELECT 'brand', brand, revenue FROM restaurants
UNION ALL SELECT 'type', type, revenue FROM restaurants"""

GROUP_PROFILE_SQL = f"""
WITH g AS (SELECT key_name, key_value, count(*) AS n, {_round2('avg(revenue)')} AS avg_revenue,
                  {_round2('stddev_samp(revenue)')} AS std_revenue, {_round2('min(revenue)')} AS min_revenue,
                  {_round2('max(revenue)')} AS max_revenue
           FROM ({_LONG_KEYS}) GROUP BY key_name, key_value)
SELECT *, CAST(row_number() OVER (PARTITION BY key_name ORDER BY avg_revenue DESC NULLS LAST,
                                  key_value ASC NULLS FIRST) AS INTEGER) AS rank
FROM g
"""

GROUP_MEANS_SQL = f"""
SELECT key_name, key_value, count(*) AS n, avg(revenue) AS avg_revenue FROM ({_LONG_KEYS}) GROUP BY key_name, key_value
"""

OPENING_YEAR_COHORTS_SQL = """
SELECT CAST(year(CASE WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN CAST(try_strptime(open_date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS open_year,
       count(*) AS n, avg(revenue) AS avg_revenue
FROM restaurants GROUP BY 1
"""

SEGMENT_MEANS_SQL = f"""
WITH g AS (SELECT brand, type, count(*) AS n, {_round2('avg(revenue)')} AS avg_revenue FROM restaurants GROUP BY brand, type)
SELECT *, CAST(row_number() OVER (ORDER BY avg_revenue DESC NULLS LAST, brand ASC NULLS FIRST,
                                  type ASC NULLS FIRST) AS INTEGER) AS rank FROM g
"""

BRAND_TYPE_PIVOT_SQL = f"""
SELECT brand,
  {_round2("avg(revenue) FILTER (WHERE type = 'dine_in')")} AS dine_in,
  {_round2("avg(revenue) FILTER (WHERE type = 'quick_service')")} AS quick_service,
  {_round2("avg(revenue) FILTER (WHERE type = 'food_court')")} AS food_court,
  {_round2("avg(revenue) FILTER (WHERE type = 'drive_thru')")} AS drive_thru,
  {_round2("avg(revenue) FILTER (WHERE type = 'kiosk')")} AS kiosk
FROM restaurants GROUP BY brand
"""

RANK_GROUPS_SQL = """
WITH g AS (SELECT city, count(*) AS n, avg(revenue) AS avg_revenue FROM restaurants GROUP BY city)
SELECT *, CAST(row_number() OVER (ORDER BY avg_revenue DESC NULLS LAST, city ASC NULLS FIRST) AS INTEGER) AS rank FROM g
"""

TOP_SEGMENTS_SQL = f"""
WITH g AS (SELECT city, brand, type, count(*) AS n, {_round2('avg(revenue)')} AS avg_revenue
           FROM restaurants GROUP BY city, brand, type)
SELECT CAST(row_number() OVER (ORDER BY avg_revenue DESC NULLS LAST, city ASC NULLS FIRST, brand ASC NULLS FIRST,
                               type ASC NULLS FIRST) AS INTEGER) AS rank, city, brand, type, n, avg_revenue
FROM g ORDER BY rank LIMIT 10
"""

BEST_SEGMENT_SQL = """
SELECT city, brand, type, count(*) AS n, avg(revenue) AS avg_revenue FROM restaurants GROUP BY city, brand, type
HAVING avg(revenue) IS NOT NULL
ORDER BY avg_revenue DESC, city ASC NULLS FIRST, brand ASC NULLS FIRST, type ASC NULLS FIRST LIMIT 1
"""

SEGMENT_REPORT_SQL = f"""
WITH g AS (SELECT city, brand, type, count(*) AS n, avg(revenue) AS raw_avg, {_round2('avg(revenue)')} AS avg_revenue
           FROM restaurants GROUP BY city, brand, type),
b AS (SELECT city, brand, type FROM g WHERE raw_avg IS NOT NULL
      ORDER BY raw_avg DESC, city ASC NULLS FIRST, brand ASC NULLS FIRST, type ASC NULLS FIRST LIMIT 1),
t AS (SELECT CAST(row_number() OVER (ORDER BY avg_revenue DESC NULLS LAST, city ASC NULLS FIRST,
                  brand ASC NULLS FIRST, type ASC NULLS FIRST) AS INTEGER) AS rank, city, brand, type, n, avg_revenue
      FROM g ORDER BY rank LIMIT 10)
SELECT t.*, EXISTS (SELECT 1 FROM b WHERE b.city IS NOT DISTINCT FROM t.city AND b.brand IS NOT DISTINCT FROM t.brand
                    AND b.type IS NOT DISTINCT FROM t.type) AS is_best
FROM t
"""
