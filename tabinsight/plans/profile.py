"""Distribution jobs over the labelled restaurant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.operators import profile as p
from tabinsight.plans.correlation import strongest_features, top_features_sql
from tabinsight.operators.ranking import join_keys
from tabinsight.plans.tables import OPEN_DATE_SQL, restaurants, with_date_features
from tabinsight.spec import RESTAURANTS

TARGET = RESTAURANTS.target
PROFILED = (TARGET, *RESTAURANTS.numerics)
# Sketch accuracy of approximate quantiles.  Answers must lie within n/10000 ranks;
# merged partial sketches can drift to about twice their nominal n/accuracy error, so
# the sketches are kept five times finer than the tolerance.
QUANTILE_ACCURACY = 50000


def date_features(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Raw opening-date text, the parsed date, year, month, days open to the as-of date
    and whether the text was a valid date; with ``strict`` an invalid text fails the job."""
    df = with_date_features(restaurants(spark, data_dir).select("restaurant_id", "open_date"), strict=strict)
    return df.select(
        "restaurant_id",
        "open_text",
        "open_date",
        "open_year",
        "open_month",
        "days_open",
        F.col("open_date").isNotNull().alias("date_valid"),
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of revenue and the date features."""
    df = with_date_features(restaurants(spark, data_dir).select(TARGET, "open_date"))
    return p.describe(df, [TARGET, *RESTAURANTS.date_features])


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments and extremes of revenue and every numeric feature, in one scan."""
    return p.distribution_summary(restaurants(spark, data_dir), PROFILED)


def feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of revenue and every numeric feature (one sketch per column)."""
    return p.quantiles(restaurants(spark, data_dir), PROFILED, accuracy=QUANTILE_ACCURACY)


def revenue_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the revenue target, with approximate quartiles."""
    v = F.col(TARGET)
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        restaurants(spark, data_dir)
        .agg(
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"),
            F.min(v).alias("min"),
            qs.alias("_q"),
            F.max(v).alias("max"),
            F.skewness(v).alias("skewness"),
            F.kurtosis(v).alias("kurtosis"),
        )
        .select(
            "n", "mean", "stddev", "min",
            F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
            "max", "skewness", "kurtosis",
        )
    )


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue counts in 40 equal-width bins from its min to its max, empty bins included."""
    return p.histogram(restaurants(spark, data_dir), TARGET, 40)


def revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of revenue."""
    return p.box_stats(restaurants(spark, data_dir), TARGET)


def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of revenue per city, per brand and per type."""
    from tabinsight.operators.segments import long_keys

    lk = long_keys(restaurants(spark, data_dir), RESTAURANTS.categoricals, keep=[TARGET])
    stats = p.box_stats(lk, TARGET, by=["key_name", "key_value"])
    # Groups whose revenue is all null still get a row, with n 0.
    groups = lk.select("key_name", "key_value").distinct()
    j = join_keys(groups, stats, ["key_name", "key_value"], "left")
    return j.select(
        "key_name",
        "key_value",
        F.coalesce(stats["n"], F.lit(0)).cast("bigint").alias("n"),
        "q1", "median", "q3", "lower_fence", "upper_fence", "lower_whisker", "upper_whisker",
        (F.col("n_low") + F.col("n_high")).alias("n_outliers"),
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants whose revenue lies beyond the box-plot fences of their type."""
    out = p.box_outliers(restaurants(spark, data_dir), TARGET, by=["type"], keep=["restaurant_id"])
    return out.select("restaurant_id", "type", TARGET, "side", "lower_fence", "upper_fence")


def approx_city_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue quartiles and whisker fences per city, from mergeable sketches."""
    df = restaurants(spark, data_dir)
    qs = F.percentile_approx(F.col(TARGET), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = df.groupBy("city").agg(F.count(TARGET).alias("n"), qs.alias("_q"))
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    return agg.select(
        "city", "n", q1.alias("q1"), med.alias("median"), q3.alias("q3"),
        (q1 - 1.5 * (q3 - q1)).alias("lower_fence"), (q3 + 1.5 * (q3 - q1)).alias("upper_fence"),
    )


def scatter_sample(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """A reproducible bounded sample pairing revenue with days open and with the six
    features most correlated with it (long form, one row per restaurant and feature)."""
    raw = restaurants(spark, data_dir)
    top6 = strongest_features(spark, data_dir, 6)
    df = with_date_features(raw.select("restaurant_id", TARGET, "open_date", *top6))
    return p.scatter_points(df, ["days_open", *top6], TARGET, "restaurant_id", n)


DESCRIBE_COLUMNS_SQL = f"""
WITH d AS (SELECT revenue, {OPEN_DATE_SQL} AS od FROM restaurants),
f AS (SELECT revenue, CAST(year(od) AS DOUBLE) AS open_year, CAST(month(od) AS DOUBLE) AS open_month,
             CAST(DATE '2022-12-31' - od AS DOUBLE) AS days_open FROM d),
u AS (SELECT * FROM f UNPIVOT INCLUDE NULLS (v FOR column_name IN (revenue, open_year, open_month, days_open)))
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM u GROUP BY column_name
"""

REVENUE_HISTOGRAM_SQL = """
WITH r AS (SELECT min(revenue) AS mn, max(revenue) AS mx FROM restaurants WHERE revenue IS NOT NULL),
e AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
      FROM r WHERE mn IS NOT NULL),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 40 AS lower, lo + (i + 1) * (hi - lo) / 40 AS upper, hi
      FROM e, range(40) t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM restaurants v WHERE v.revenue >= b.lower
          AND (v.revenue < b.upper OR (b.bin = 39 AND v.revenue <= b.hi))) AS n
FROM b
"""

REVENUE_BOX_STATS_SQL = """
WITH q AS (SELECT count(revenue) AS n, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median,
                  quantile_cont(revenue, 0.75) AS q3 FROM restaurants WHERE revenue IS NOT NULL),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT n, q1, median, q3, iqr, lower_fence, upper_fence,
       (SELECT min(revenue) FROM restaurants WHERE revenue >= lower_fence AND revenue <= upper_fence) AS lower_whisker,
       (SELECT max(revenue) FROM restaurants WHERE revenue >= lower_fence AND revenue <= upper_fence) AS upper_whisker,
       (SELECT count(*) FROM restaurants WHERE revenue < lower_fence) AS n_low,
       (SELECT count(*) FROM restaurants WHERE revenue > upper_fence) AS n_high
FROM f
"""

GROUPED_BOX_STATS_SQL = """
WITH l AS (SELECT 'city' AS key_name, city AS key_value, revenue FROM restaurants
           UNION ALL SELECT 'brand', brand, revenue FROM restaurants
           UNION ALL SELECT 'type', type, revenue FROM restaurants),
q AS (SELECT key_name, key_value, count(revenue) AS n, quantile_cont(revenue, 0.25) AS q1,
             quantile_cont(revenue, 0.5) AS median, quantile_cont(revenue, 0.75) AS q3
      FROM l GROUP BY key_name, key_value),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.key_name, f.key_value, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(l.revenue) FILTER (WHERE l.revenue BETWEEN f.lower_fence AND f.upper_fence) AS lower_whisker,
       max(l.revenue) FILTER (WHERE l.revenue BETWEEN f.lower_fence AND f.upper_fence) AS upper_whisker,
       CASE WHEN f.n = 0 THEN NULL ELSE
         count(*) FILTER (WHERE l.revenue < f.lower_fence OR l.revenue > f.upper_fence) END AS n_outliers
FROM f JOIN l ON f.key_name = l.key_name AND f.key_value IS NOT DISTINCT FROM l.key_value
GROUP BY f.key_name, f.key_value, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence
"""

BOX_OUTLIERS_SQL = """
WITH q AS (SELECT type, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.75) AS q3
           FROM restaurants WHERE revenue IS NOT NULL GROUP BY type),
f AS (SELECT type, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT r.restaurant_id, r.type, r.revenue,
       CASE WHEN r.revenue < f.lower_fence THEN 'low' ELSE 'high' END AS side, f.lower_fence, f.upper_fence
FROM restaurants r JOIN f ON r.type IS NOT DISTINCT FROM f.type
WHERE r.revenue < f.lower_fence OR r.revenue > f.upper_fence
"""

_PROFILED_LIST = ", ".join(PROFILED)

# DuckDB's skewness is sample-corrected; scaling by (n-2)/sqrt(n(n-1)) gives the
# population skewness Spark reports, and kurtosis_pop is the population excess kurtosis.
FEATURE_DISTRIBUTIONS_SQL = f"""
WITH s AS (SELECT COLUMNS(*)::DOUBLE FROM (SELECT {_PROFILED_LIST} FROM restaurants)),
u AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({_PROFILED_LIST}))),
c AS (SELECT column_name, isnan(raw) AS is_nan, CASE WHEN NOT isnan(raw) THEN raw END AS v FROM u)
SELECT column_name, count(v) AS n, count(*) FILTER (WHERE is_nan) AS n_nan, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
       CASE WHEN count(v) > 2 AND var_pop(v) > 0 THEN skewness(v) * (count(v) - 2) / sqrt(count(v) * (count(v) - 1))
            WHEN count(v) > 0 AND var_pop(v) > 0 THEN
              avg(power(v, 3)) - 3 * avg(v) * avg(power(v, 2)) + 2 * power(avg(v), 3) END AS skewness,
       CASE WHEN count(v) > 0 AND var_pop(v) > 0 THEN kurtosis_pop(v) END AS kurtosis
FROM c GROUP BY column_name
"""

# Exact order statistics at rank ceil(p*n); approximate answers within n/10000 ranks
# of these are correct, so at small scale they must coincide.
FEATURE_QUARTILES_SQL = f"""
WITH s AS (SELECT COLUMNS(*)::DOUBLE FROM (SELECT {_PROFILED_LIST} FROM restaurants)),
u AS (SELECT column_name, v FROM s UNPIVOT (v FOR column_name IN ({_PROFILED_LIST})) WHERE NOT isnan(v)),
r AS (SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) AS rk,
             count(*) OVER (PARTITION BY column_name) AS n FROM u),
p AS (SELECT CAST(unnest([0.25, 0.5, 0.75]) AS DOUBLE) AS p)
SELECT r.column_name, p.p, r.v AS value, r.n FROM r JOIN p ON r.rk = CAST(ceil(p.p * r.n) AS BIGINT)
"""

REVENUE_PROFILE_REPORT_SQL = """
WITH v AS (SELECT revenue AS v FROM restaurants WHERE revenue IS NOT NULL),
r AS (SELECT v, row_number() OVER (ORDER BY v) AS rk, count(*) OVER () AS n FROM v)
SELECT count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       (SELECT v FROM r WHERE rk = CAST(ceil(0.25 * n) AS BIGINT)) AS q1,
       (SELECT v FROM r WHERE rk = CAST(ceil(0.5 * n) AS BIGINT)) AS median,
       (SELECT v FROM r WHERE rk = CAST(ceil(0.75 * n) AS BIGINT)) AS q3,
       max(v) AS max,
       CASE WHEN var_pop(v) > 0 THEN skewness(v) * (count(v) - 2) / sqrt(count(v) * (count(v) - 1)) END AS skewness,
       CASE WHEN var_pop(v) > 0 THEN kurtosis_pop(v) END AS kurtosis
FROM v
"""

APPROX_CITY_QUARTILES_SQL = """
WITH r AS (SELECT city, revenue AS v, row_number() OVER (PARTITION BY city ORDER BY revenue) AS rk,
                  count(revenue) OVER (PARTITION BY city) AS n FROM restaurants WHERE revenue IS NOT NULL),
q AS (SELECT city, max(n) AS n,
             max(v) FILTER (WHERE rk = CAST(ceil(0.25 * n) AS BIGINT)) AS q1,
             max(v) FILTER (WHERE rk = CAST(ceil(0.5 * n) AS BIGINT)) AS median,
             max(v) FILTER (WHERE rk = CAST(ceil(0.75 * n) AS BIGINT)) AS q3
      FROM r GROUP BY city),
g AS (SELECT DISTINCT city FROM restaurants)
SELECT g.city, coalesce(q.n, 0) AS n, q.q1, q.median, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence,
       q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM g LEFT JOIN q ON g.city IS NOT DISTINCT FROM q.city
"""

DATE_FEATURES_SQL = f"""
WITH d AS (SELECT restaurant_id, open_date AS open_text, {OPEN_DATE_SQL} AS od FROM restaurants)
SELECT restaurant_id, open_text, od AS open_date, CAST(year(od) AS INTEGER) AS open_year,
       CAST(month(od) AS INTEGER) AS open_month, CAST(DATE '2022-12-31' - od AS INTEGER) AS days_open,
       od IS NOT NULL AS date_valid FROM d
"""

SCATTER_SAMPLE_SQL = f"""
{top_features_sql(6)},
ids AS (SELECT DISTINCT restaurant_id FROM restaurants WHERE revenue IS NOT NULL
        ORDER BY CAST('0x' || substr(md5('42:' || CAST(restaurant_id AS VARCHAR)), 1, 8) AS BIGINT), restaurant_id
        LIMIT 2000),
one AS (SELECT DISTINCT ON (restaurant_id) restaurant_id, revenue, open_date FROM restaurants
        WHERE restaurant_id IN (SELECT restaurant_id FROM ids)),
f AS (SELECT DISTINCT u.restaurant_id, u.feature, u.x FROM u JOIN top USING (feature)
      WHERE u.restaurant_id IN (SELECT restaurant_id FROM ids))
SELECT one.restaurant_id, 'days_open' AS feature, CAST(DATE '2022-12-31' - {OPEN_DATE_SQL} AS DOUBLE) AS x, one.revenue AS y
FROM one
UNION ALL
SELECT f.restaurant_id, f.feature, f.x, one.revenue FROM f JOIN one USING (restaurant_id)
"""
