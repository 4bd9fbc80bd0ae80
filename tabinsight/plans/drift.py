"""How new restaurants differ from those the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.operators.drift import label_drift, numeric_drift
from tabinsight.plans.tables import OPEN_DATE_SQL, openings, restaurants, with_date_features
from tabinsight.spec import RESTAURANTS

KEYS = RESTAURANTS.categoricals
NUMERICS = ("days_open", *RESTAURANTS.numerics)


def opening_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every model feature, how far the openings differ from the known restaurants, from 0
    (alike) to 1, and how many of their labels no model has seen."""
    known, new = (with_date_features(t(spark, data_dir).dropDuplicates([RESTAURANTS.id_col])).select(*KEYS, *NUMERICS) for t in (restaurants, openings))
    numeric = numeric_drift(known, new, NUMERICS).withColumn("unseen_share", F.lit(None).cast("double"))
    return label_drift(known, new, KEYS).unionByName(numeric)


_NAMES = ", ".join(f"'{c}'" for c in NUMERICS)
_VALUES = ", ".join(f"CAST({c} AS DOUBLE)" for c in NUMERICS)


def _side(table: str, known: int) -> str:
    row = f"SELECT DISTINCT ON (restaurant_id) *, date_diff('day', {OPEN_DATE_SQL}, DATE '2022-12-31') AS days_open FROM {table}"
    return f"SELECT {known} AS known, {1 - known} AS new, * FROM ({row})"


OPENING_DRIFT_REPORT_SQL = f"""
WITH known AS ({_side('restaurants', 1)}), new AS ({_side('openings', 0)}),
v AS (SELECT known, new, unnest([{_NAMES}]) AS column_name, unnest([{_VALUES}]) AS v FROM known
      UNION ALL SELECT known, new, unnest([{_NAMES}]), unnest([{_VALUES}]) FROM new),
c AS (SELECT column_name, v, sum(known) AS k, sum(new) AS n FROM v WHERE v IS NOT NULL AND lower(CAST(v AS VARCHAR)) <> 'nan' GROUP BY ALL),
r AS (SELECT column_name, sum(k) OVER w AS k, sum(n) OVER w AS n, sum(k) OVER a AS ks, sum(n) OVER a AS ns
      FROM c WINDOW w AS (PARTITION BY column_name ORDER BY v), a AS (PARTITION BY column_name)),
numeric_columns AS (SELECT column_name, max(ks) AS n_known, max(ns) AS n_new, max(abs(k / nullif(ks, 0) - n / nullif(ns, 0))) AS drift FROM r GROUP BY 1),
labels AS (SELECT unnest(['city', 'brand', 'type']) AS column_name, unnest([city, brand, type]) AS label, known, new
           FROM (SELECT city, brand, type, known, new FROM known UNION ALL SELECT city, brand, type, known, new FROM new)),
g AS (SELECT column_name, label, sum(known) AS k, sum(new) AS n FROM labels WHERE label IS NOT NULL GROUP BY ALL),
s AS (SELECT *, sum(k) OVER a AS ks, sum(n) OVER a AS ns FROM g WINDOW a AS (PARTITION BY column_name)),
label_columns AS (SELECT column_name, max(ks) AS n_known, max(ns) AS n_new, sum(abs(k / nullif(ks, 0) - n / nullif(ns, 0))) / 2 AS drift,
                  sum(CASE WHEN k = 0 THEN n ELSE 0 END) / nullif(max(ns), 0) AS unseen_share FROM s GROUP BY 1)
SELECT column_name, CAST(coalesce(n_known, 0) AS BIGINT) AS n_known, CAST(coalesce(n_new, 0) AS BIGINT) AS n_new, drift, unseen_share
FROM (SELECT unnest([{_NAMES}, 'city', 'brand', 'type']) AS column_name)
LEFT JOIN (SELECT *, NULL AS unseen_share FROM numeric_columns UNION ALL SELECT * FROM label_columns) USING (column_name)
"""
