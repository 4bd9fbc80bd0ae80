"""The master list of restaurants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabinsight.operators.labels import conformed, spellings
from tabinsight.plans.tables import restaurants
from tabinsight.session import fresh_dir, work_dir
from tabinsight.spec import RESTAURANTS

KEYS = RESTAURANTS.categoricals


def conform_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant once, with the spelling variants of city, brand and type merged.

    The whole conformed table and the list of merged spellings are written to the work
    folder; the leading columns are returned.
    """
    out = fresh_dir(f"{work_dir(spark)}/master")
    df = restaurants(spark, data_dir)
    labels = df.select(RESTAURANTS.id_col, *KEYS).dropDuplicates([RESTAURANTS.id_col])
    spellings(labels, KEYS).write.parquet(f"{out}/spellings")
    merged = spark.read.parquet(f"{out}/spellings")
    conformed(df.dropDuplicates([RESTAURANTS.id_col]), merged, KEYS).write.parquet(f"{out}/restaurants")
    return spark.read.parquet(f"{out}/restaurants").select(RESTAURANTS.id_col, RESTAURANTS.target, *KEYS)


_PLAIN = r"trim(regexp_replace(lower(nfc_normalize(label)), '\s+', ' ', 'g'))"

CONFORM_RESTAURANTS_SQL = f"""
WITH r AS (SELECT DISTINCT restaurant_id, revenue, city, brand, type FROM restaurants),
l AS (SELECT column_name, label, count(*) AS n, {_PLAIN} AS plain
      FROM r UNPIVOT (label FOR column_name IN (city, brand, type)) GROUP BY ALL),
m AS (SELECT column_name, label, first_value(label) OVER (PARTITION BY column_name, plain ORDER BY n DESC, label) AS best
      FROM l)
SELECT restaurant_id, revenue, c.best AS city, b.best AS brand, t.best AS type
FROM r LEFT JOIN m c ON c.column_name = 'city' AND c.label = r.city
LEFT JOIN m b ON b.column_name = 'brand' AND b.label = r.brand
LEFT JOIN m t ON t.column_name = 'type' AND t.label = r.type
"""
