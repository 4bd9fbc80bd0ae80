"""Correlation jobs: how strongly each numeric feature moves with revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.operators import correlation as c
from tabinsight.plans.tables import restaurants
from tabinsight.session import input_fingerprint
from tabinsight.sources.tables import table_path
from tabinsight.spec import RESTAURANTS

TARGET = RESTAURANTS.target
FEATURES = RESTAURANTS.numerics


_ranking: dict[str, list[str]] = {}


def strongest_features(spark: SparkSession, data_dir: str, k: int) -> list[str]:
    """The k features most correlated with revenue (|r| descending, nulls last, ties by
    column number).  The full ranking (200 names) is computed once per input file and
    kept for the session, since several jobs choose their columns from it."""
    key = input_fingerprint(spark, table_path(data_dir, "restaurants"))
    if key not in _ranking:
        rows = c.ranked_features(restaurants(spark, data_dir), TARGET, FEATURES, len(FEATURES))
        _ranking[key] = [r.feature for r in rows]
    return _ranking[key][:k]


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each of the 200 features with revenue over complete pairs, one scan."""
    return c.target_correlations(restaurants(spark, data_dir), TARGET, FEATURES)


def top_correlations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k features most correlated with revenue in absolute value, signed."""
    return c.top_correlations(restaurants(spark, data_dir), TARGET, FEATURES, k)


def correlation_null_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ranking of features changes when nulls count as zero instead of being left out."""
    return c.null_policies(restaurants(spark, data_dir), TARGET, FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Pairwise Pearson matrix of revenue and its k strongest features, long form."""
    top = strongest_features(spark, data_dir, k)
    return c.correlation_matrix(restaurants(spark, data_dir), [TARGET, *top])


def select_top_features(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Per stored row: revenue and the values of the k strongest features in rank order."""
    df = restaurants(spark, data_dir)
    top = strongest_features(spark, data_dir, k)
    return df.select(
        "restaurant_id",
        TARGET,
        *[F.col(f).cast("double").alias(f"f{i + 1}") for i, f in enumerate(top)],
        F.array(*[F.lit(f) for f in top]).alias("feature_names"),
    )


def _pairs_sql() -> str:
    cols = ", ".join(FEATURES)
    return f"""WITH s AS (SELECT CASE WHEN NOT isnan(revenue) THEN revenue END AS y, COLUMNS(*)::DOUBLE
           FROM (SELECT revenue, {cols} FROM restaurants)),
u AS (SELECT y, feature, CASE WHEN NOT isnan(x) THEN x END AS x
      FROM (SELECT * EXCLUDE (revenue) FROM s) UNPIVOT INCLUDE NULLS (x FOR feature IN ({cols}))),
g AS (SELECT feature, CAST(substr(feature, 2) AS INTEGER) AS position, CAST(regr_count(y, x) AS BIGINT) AS n_pairs,
             regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy FROM u GROUP BY feature),
r AS (SELECT position, feature, n_pairs, CASE WHEN sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM g)"""


TARGET_CORRELATIONS_SQL = _pairs_sql() + "\nSELECT position, feature, n_pairs, r FROM r"

TOP_CORRELATIONS_SQL = (
    _pairs_sql()
    + """
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, position) AS INTEGER) AS rank, feature, r, abs(r) AS abs_r
FROM r ORDER BY rank LIMIT 20"""
)


# NaN is tested on the text form: DuckDB folds isnan() on a Parquet column to false when
# the file's statistics show no NaN, which they do not record.
CORRELATION_NULL_POLICIES_SQL = f"""
WITH s AS (SELECT revenue AS y, COLUMNS('^x[0-9]+$')::DOUBLE FROM restaurants),
u AS (SELECT y, feature, x FROM s UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(FEATURES)}))
      WHERE coalesce(lower(CAST(y AS VARCHAR)), '') <> 'nan' AND coalesce(lower(CAST(x AS VARCHAR)), '') <> 'nan'),
g AS (SELECT feature, CAST(substr(feature, 2) AS INTEGER) AS position, count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS n_null,
             regr_sxy(y, x) AS sxy, regr_sxx(y, x) * regr_syy(y, x) AS v,
             regr_sxy(coalesce(y, 0), coalesce(x, 0)) AS sxy0,
             regr_sxx(coalesce(y, 0), coalesce(x, 0)) * regr_syy(coalesce(y, 0), coalesce(x, 0)) AS v0
      FROM u GROUP BY feature),
r AS (SELECT feature, position, n_null, CASE WHEN v > 0 THEN sxy / sqrt(v) END AS r_complete,
             CASE WHEN v0 > 0 THEN sxy0 / sqrt(v0) END AS r_zero FROM g)
SELECT feature, n_null, r_complete, r_zero,
       CAST(row_number() OVER (ORDER BY abs(r_complete) DESC NULLS LAST, position) AS INTEGER) AS rank_complete,
       CAST(row_number() OVER (ORDER BY abs(r_zero) DESC NULLS LAST, position) AS INTEGER) AS rank_zero
FROM r
"""


def top_features_sql(k: int) -> str:
    """DuckDB CTEs ``u`` (long form: restaurant_id, y, feature, x, per stored row) and
    ``top`` (the k strongest features with their rank)."""
    cols = ", ".join(FEATURES)
    return f"""WITH s AS (SELECT restaurant_id, CASE WHEN lower(CAST(revenue AS VARCHAR)) <> 'nan' THEN revenue END AS y,
                  COLUMNS('^x[0-9]+$')::DOUBLE FROM (SELECT restaurant_id, revenue, {cols} FROM restaurants)),
u AS (SELECT restaurant_id, y, feature, CASE WHEN lower(CAST(x AS VARCHAR)) <> 'nan' THEN x END AS x
      FROM s UNPIVOT INCLUDE NULLS (x FOR feature IN ({cols}))),
g AS (SELECT feature, CAST(substr(feature, 2) AS INTEGER) AS position, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx,
             regr_syy(y, x) AS syy FROM u GROUP BY feature),
r AS (SELECT feature, position, CASE WHEN sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM g),
top AS (SELECT feature, position, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, position) AS rk FROM r
        QUALIFY rk <= {k})"""
