"""Jobs that evaluate the stored model forecasts against actual revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.operators import evaluation as ev
from tabinsight.operators import forecasts as fc
from tabinsight.operators.ranking import with_positions
from tabinsight.plans.tables import forecasts, openings, restaurants
from tabinsight.session import fresh_dir, work_dir
from tabinsight.spec import FORECAST_MODEL_ORDER, RESTAURANTS

TARGET = RESTAURANTS.target
KEYS = RESTAURANTS.categoricals


def _pairs(spark: SparkSession, data_dir: str, labels=()) -> DataFrame:
    return fc.evaluated_pairs(forecasts(spark, data_dir), restaurants(spark, data_dir), "restaurant_id", TARGET, labels)


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prediction per restaurant and model, ignoring copies and superseded scorings."""
    return fc.latest_per_pair(forecasts(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str, model: str = "tuned_gbt") -> DataFrame:
    """RMSE, MAE and R-squared of one model's current predictions (one row even if empty)."""
    pairs = _pairs(spark, data_dir).where(F.col("model") == model)
    return ev.regression_metrics(pairs, TARGET).select(F.lit(model).alias("model"), "n_scored", "rmse", "mae", "r2")


def compare_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of holdout metrics per model, in the fixed model order."""
    m = ev.regression_metrics(_pairs(spark, data_dir), TARGET, by=["model"])
    return ev.leaderboard(m, FORECAST_MODEL_ORDER).select("model", "position", "n_scored", "rmse", "mae", "r2")


def best_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluated predictions of the model with the lowest RMSE (earlier model on ties)."""
    pairs = _pairs(spark, data_dir)
    board = ev.leaderboard(ev.regression_metrics(pairs, TARGET, by=["model"]), FORECAST_MODEL_ORDER)
    best = ev.best_by_rmse(board).select("model", "rmse")
    # ``best`` is one row.
    return pairs.join(F.broadcast(best), "model").select("model", "restaurant_id", TARGET, "prediction", "rmse")


def actual_vs_predicted(spark: SparkSession, data_dir: str, model: str = "tuned_gbt", n: int = 2000) -> DataFrame:
    """A reproducible sample of n (actual, predicted) pairs of one model, with the shared
    axis range over all of its pairs."""
    pairs = _pairs(spark, data_dir).where(F.col("model") == model)
    return ev.actual_vs_predicted(pairs, TARGET, "restaurant_id", n)


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual and absolute error of every evaluated prediction."""
    return ev.with_residuals(_pairs(spark, data_dir), TARGET).select(
        "restaurant_id", "model", TARGET, "prediction", "residual", "abs_error"
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual counts in 40 equal-width bins per model, empty bins included."""
    r = ev.with_residuals(_pairs(spark, data_dir), TARGET)
    return ev.residual_histogram(r, ["model"], 40)


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of residuals per model."""
    return ev.residual_stats(ev.with_residuals(_pairs(spark, data_dir), TARGET), ["model"])


def segment_predictions(spark: SparkSession, data_dir: str, model: str = "tuned_gbt") -> DataFrame:
    """Per city, brand and type: one model's count, mean prediction, mean actual and mean
    absolute error, ranked by mean prediction."""
    pairs = _pairs(spark, data_dir, KEYS).where(F.col("model") == model)
    return ev.segment_errors(pairs, KEYS, TARGET).select(
        "key_name", "key_value", "n", "avg_predicted", "avg_actual", "avg_abs_error", "rank"
    )


def opening_revenue_ranges(spark: SparkSession, data_dir: str, model: str = "tuned_gbt", level: int = 90) -> DataFrame:
    """A revenue range around each new restaurant's current forecast, wide enough to have held
    for ``level`` percent of the known restaurants.

    The margin is one order statistic of their relative errors, found by an exact sort in
    parts.  Openings without a forecast are listed in the work folder.
    """
    log = forecasts(spark, data_dir).where(F.col("model") == model)
    current = fc.current_predictions(log, ["restaurant_id"]).where((F.col("prediction") > 0) & ~F.isnan("prediction"))
    known = fc.actuals(restaurants(spark, data_dir), "restaurant_id", TARGET).join(current, "restaurant_id")
    errors = known.select((F.abs(F.col(TARGET) - F.col("prediction")) / F.col("prediction")).alias("error"))
    placed = with_positions(errors, [F.col("error").asc()], pos_col="place", size_col="n")
    # The smallest k with k >= level percent of n + 1, in whole numbers.
    wanted = F.floor((level * (F.col("n") + 1) + 99) / 100)
    margin, n_known = placed.agg(F.max(F.when(F.col("place") + 1 == wanted, F.col("error"))), F.count("*")).first()

    new = openings(spark, data_dir).select("restaurant_id").distinct()
    new.join(current, "restaurant_id", "left_anti").write.parquet(fresh_dir(f"{work_dir(spark)}/openings_without_forecast"))
    m, p = F.lit(margin).cast("double"), F.col("prediction")
    return new.join(current, "restaurant_id").select(
        "restaurant_id", p, F.greatest(p * (1 - m), m * 0.0).alias("low"), (p * (1 + m)).alias("high"), m.alias("margin"), F.lit(n_known).cast("bigint").alias("n_known")
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: how many distinct labelled restaurants and new openings it has scored
    (with a non-null prediction), and which share of each table that is.

    A monitoring view: a model whose coverage drops stops being comparable on the
    leaderboard.  Distinct ids come from grouping (map-side combined), and the per-model
    counts are joined to the two table totals, which are single rows.
    """
    f = forecasts(spark, data_dir).where(F.col("prediction").isNotNull()).select("model", "restaurant_id")
    known = restaurants(spark, data_dir).select("restaurant_id").distinct().withColumn("_known", F.lit(1))
    new = openings(spark, data_dir).select("restaurant_id").distinct().withColumn("_new", F.lit(1))
    pairs = f.distinct().join(known, "restaurant_id", "left").join(new, "restaurant_id", "left")
    per_model = pairs.groupBy("model").agg(
        F.count_if(F.col("_known") == 1).cast("bigint").alias("n_restaurants_scored"),
        F.count_if(F.col("_new") == 1).cast("bigint").alias("n_openings_scored"),
    )
    totals = (
        known.agg(F.count(F.lit(1)).alias("n_restaurants"))
        .withColumn("_k", F.lit(0))
        .join(new.agg(F.count(F.lit(1)).alias("n_openings")).withColumn("_k", F.lit(0)), "_k")
    )
    # ``totals`` is one row.
    out = per_model.withColumn("_k", F.lit(0)).join(F.broadcast(totals), "_k")
    return out.select(
        "model",
        "n_restaurants_scored",
        F.col("n_restaurants").cast("bigint").alias("n_restaurants"),
        F.when(F.col("n_restaurants") > 0, F.col("n_restaurants_scored") / F.col("n_restaurants")).alias(
            "restaurant_coverage"
        ),
        "n_openings_scored",
        F.col("n_openings").cast("bigint").alias("n_openings"),
        F.when(F.col("n_openings") > 0, F.col("n_openings_scored") / F.col("n_openings")).alias("opening_coverage"),
    )


FORECAST_COVERAGE_SQL = """
WITH f AS (SELECT DISTINCT model, restaurant_id FROM forecasts WHERE prediction IS NOT NULL),
k AS (SELECT DISTINCT restaurant_id FROM restaurants),
o AS (SELECT DISTINCT restaurant_id FROM openings),
m AS (SELECT model, count(*) FILTER (WHERE restaurant_id IN (SELECT restaurant_id FROM k)) AS n_restaurants_scored,
             count(*) FILTER (WHERE restaurant_id IN (SELECT restaurant_id FROM o)) AS n_openings_scored
      FROM f GROUP BY model)
SELECT model, n_restaurants_scored, (SELECT count(*) FROM k) AS n_restaurants,
       n_restaurants_scored / (SELECT count(*) FROM k) AS restaurant_coverage,
       n_openings_scored, (SELECT count(*) FROM o) AS n_openings,
       n_openings_scored / (SELECT count(*) FROM o) AS opening_coverage
FROM m
"""


#: Common table expressions: l has each pair's current prediction, p its actual revenue.
LATEST_CTE = """WITH f AS (SELECT DISTINCT * FROM forecasts WHERE prediction IS NOT NULL),
v AS (SELECT restaurant_id, model, count(DISTINCT forecast_id) AS n_versions FROM f GROUP BY ALL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id, model
                                                   ORDER BY scored_at DESC, forecast_id DESC) AS rn FROM f) WHERE rn = 1),
r AS (SELECT DISTINCT restaurant_id, revenue, city, brand, type FROM restaurants WHERE revenue IS NOT NULL),
p AS (SELECT l.restaurant_id, l.model, l.prediction, r.revenue, r.city, r.brand, r.type
      FROM l JOIN r ON l.restaurant_id = r.restaurant_id)"""

_METRICS = """count(*) AS n_scored, sqrt(avg((revenue - prediction) ^ 2)) AS rmse, avg(abs(revenue - prediction)) AS mae,
       CASE WHEN var_pop(revenue) > 0 THEN 1 - avg((revenue - prediction) ^ 2) / var_pop(revenue) END AS r2"""

_POSITION = """CASE model WHEN 'elastic_net' THEN 1 WHEN 'decision_tree' THEN 2 WHEN 'random_forest' THEN 3
                 WHEN 'gradient_boosted' THEN 4 WHEN 'tuned_gbt' THEN 5 ELSE 6 END"""

LATEST_FORECASTS_SQL = f"""
{LATEST_CTE}
SELECT l.restaurant_id, l.model, l.forecast_id, l.prediction, l.scored_at, v.n_versions
FROM l JOIN v USING (restaurant_id, model)
"""

FORECAST_METRICS_SQL = f"""
{LATEST_CTE}
SELECT 'tuned_gbt' AS model, {_METRICS} FROM p WHERE model = 'tuned_gbt'
"""

COMPARE_FORECAST_MODELS_SQL = f"""
{LATEST_CTE},
m AS (SELECT model, {_POSITION} AS p0, {_METRICS} FROM p GROUP BY model)
SELECT model, CAST(row_number() OVER (ORDER BY p0, model) AS INTEGER) AS position, n_scored, rmse, mae, r2 FROM m
"""

BEST_FORECAST_MODEL_SQL = f"""
{LATEST_CTE},
m AS (SELECT model, {_POSITION} AS p0, sqrt(avg((revenue - prediction) ^ 2)) AS rmse FROM p GROUP BY model),
b AS (SELECT model, rmse FROM m ORDER BY rmse, p0, model LIMIT 1)
SELECT p.model, p.restaurant_id, p.revenue, p.prediction, b.rmse FROM p JOIN b USING (model)
"""

ACTUAL_VS_PREDICTED_SQL = f"""
{LATEST_CTE},
t AS (SELECT * FROM p WHERE model = 'tuned_gbt'),
a AS (SELECT least(min(revenue), min(prediction)) AS axis_min, greatest(max(revenue), max(prediction)) AS axis_max FROM t)
SELECT restaurant_id, revenue AS actual, prediction AS predicted, axis_min, axis_max
FROM (SELECT * FROM t ORDER BY CAST('0x' || substr(md5('42:' || CAST(restaurant_id AS VARCHAR)), 1, 8) AS BIGINT),
      restaurant_id LIMIT 2000), a
"""

FORECAST_RESIDUALS_SQL = f"""
{LATEST_CTE}
SELECT restaurant_id, model, revenue, prediction, revenue - prediction AS residual, abs(revenue - prediction) AS abs_error
FROM p
"""

RESIDUAL_STATS_SQL = f"""
{LATEST_CTE}
SELECT model, count(*) AS n, avg(revenue - prediction) AS mean_residual, stddev_samp(revenue - prediction) AS std_residual
FROM p GROUP BY model
"""

RESIDUAL_HISTOGRAM_SQL = f"""
{LATEST_CTE},
e AS (SELECT model, revenue - prediction AS r FROM p),
g AS (SELECT model, min(r) AS mn, max(r) AS mx FROM e GROUP BY model),
w AS (SELECT model, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
      FROM g),
b AS (SELECT model, CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 40 AS lower, lo + i * (hi - lo) / 40 + (hi - lo) / 40 AS upper,
             hi FROM w, range(40) t(i))
SELECT b.model, b.bin, b.lower, b.upper,
       (SELECT count(*) FROM e WHERE e.model = b.model AND e.r >= b.lower AND (e.r < b.upper OR (b.bin = 39 AND e.r <= b.hi))) AS n
FROM b
"""

SEGMENT_PREDICTIONS_SQL = f"""
{LATEST_CTE},
t AS (SELECT * FROM p WHERE model = 'tuned_gbt'),
k AS (SELECT 'city' AS key_name, city AS key_value, revenue, prediction FROM t
      UNION ALL SELECT 'brand', brand, revenue, prediction FROM t
      UNION ALL SELECT 'type', type, revenue, prediction FROM t),
g AS (SELECT key_name, key_value, count(*) AS n,
             CAST(round(CAST(avg(prediction) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_predicted,
             CAST(round(CAST(avg(revenue) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_actual,
             CAST(round(CAST(avg(abs(revenue - prediction)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_abs_error
      FROM k GROUP BY key_name, key_value)
SELECT *, CAST(row_number() OVER (PARTITION BY key_name ORDER BY avg_predicted DESC NULLS LAST,
                                  key_value ASC NULLS FIRST) AS INTEGER) AS rank FROM g
"""

OPENING_REVENUE_RANGES_SQL = f"""
{LATEST_CTE},
c AS (SELECT restaurant_id, prediction FROM l WHERE model = 'tuned_gbt' AND prediction > 0 AND lower(CAST(prediction AS VARCHAR)) <> 'nan'),
e AS (SELECT abs(r.revenue - c.prediction) / c.prediction AS error FROM r JOIN c USING (restaurant_id)),
n AS (SELECT count(*) AS n_known, (9 * (count(*) + 1) + 9) // 10 AS k FROM e),
m AS (SELECT n_known, (SELECT error FROM (SELECT error, row_number() OVER (ORDER BY error) AS place FROM e) WHERE place = n.k) AS margin FROM n)
SELECT restaurant_id, prediction, CASE WHEN margin IS NOT NULL THEN greatest(prediction * (1 - margin), 0) END AS low,
       prediction * (1 + margin) AS high, margin, n_known
FROM (SELECT DISTINCT restaurant_id FROM openings) JOIN c USING (restaurant_id), m
"""
