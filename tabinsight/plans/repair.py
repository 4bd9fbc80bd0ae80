"""Revenue labels that are ten times too large, and what is computed from repaired ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.functions.hashing import hash_bucket
from tabinsight.operators.blending import least_squares_weights
from tabinsight.operators.evaluation import regression_metrics
from tabinsight.operators.forecasts import current_predictions
from tabinsight.operators.segments import shrunken_means
from tabinsight.plans.forecasts import LATEST_CTE
from tabinsight.plans.master import CONFORM_RESTAURANTS_SQL, conform_restaurants
from tabinsight.plans.tables import TRAIN_PERCENT, TRAIN_SALT, forecasts, restaurants
from tabinsight.session import fresh_dir, work_dir
from tabinsight.spec import FORECAST_MODEL_ORDER, RESTAURANTS

TARGET = RESTAURANTS.target
KEYS = RESTAURANTS.categoricals


def suspect_revenues(labelled: DataFrame, log: DataFrame) -> DataFrame:
    """Restaurants whose revenue was stored ten times too large, judged by their forecasts.

    The models' current predictions give an expected revenue, their median.  A tenth of a
    suspect revenue is closer to it, as a ratio, than the revenue itself.
    """
    expected = current_predictions(log).groupBy("restaurant_id").agg(F.median("prediction").alias("expected"), F.count("*").alias("n_models"))
    usable = labelled.select("restaurant_id", TARGET).where(F.col(TARGET).isNotNull() & ~F.isnan(TARGET))
    met = usable.dropDuplicates(["restaurant_id"]).join(expected, "restaurant_id")
    suspect = met.where((F.col("expected") > 0) & (F.col(TARGET) > F.col("expected") * F.sqrt(F.lit(10.0))))
    return suspect.select("restaurant_id", TARGET, "expected", "n_models", (F.col(TARGET) / 10).alias("repaired_revenue"))


def with_repaired_revenue(df: DataFrame, suspects: DataFrame) -> DataFrame:
    """``df`` with the repaired revenue of the suspects; all else stays as it is."""
    repaired = suspects.select("restaurant_id", "repaired_revenue")
    met = df.join(repaired, "restaurant_id", "left").withColumn(TARGET, F.coalesce("repaired_revenue", TARGET))
    return met.select(df.columns)


def repair_revenue_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suspect restaurants; the whole table with repaired revenue is written to the work
    folder."""
    out = fresh_dir(f"{work_dir(spark)}/repaired_revenue")
    df = restaurants(spark, data_dir)
    suspect_revenues(df, forecasts(spark, data_dir)).write.parquet(f"{out}/suspects")
    suspects = spark.read.parquet(f"{out}/suspects")
    with_repaired_revenue(df, suspects).write.parquet(f"{out}/restaurants")
    return suspects


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights that combine the models' forecasts best on the training restaurants, and the
    test error of the blend and of each model.

    The blended forecast of every restaurant that all models have scored is written to the
    work folder.  Weights that are not unique are null, and so is the blend.
    """
    log, df = forecasts(spark, data_dir), restaurants(spark, data_dir).select("restaurant_id", TARGET)
    repaired = with_repaired_revenue(df.dropDuplicates(["restaurant_id"]), suspect_revenues(df, log))
    each = [F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in FORECAST_MODEL_ORDER]
    wide = current_predictions(log).groupBy("restaurant_id").agg(*each).join(repaired, "restaurant_id")
    used = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(c) for c in (*FORECAST_MODEL_ORDER, TARGET)])
    wide = wide.where(used).withColumn("trained", hash_bucket("restaurant_id", TRAIN_SALT) < TRAIN_PERCENT)
    out = fresh_dir(f"{work_dir(spark)}/blended_forecasts")
    wide.write.parquet(f"{out}/predictions")
    wide = spark.read.parquet(f"{out}/predictions")

    weights = least_squares_weights(wide.where("trained"), FORECAST_MODEL_ORDER, TARGET)
    terms = [F.lit(w) * F.col(m) for w, m in zip(weights or [None] * len(FORECAST_MODEL_ORDER), FORECAST_MODEL_ORDER)]
    blended = wide.withColumn("blend", reduce(lambda a, b: a + b, terms).cast("double"))
    blended.select("restaurant_id", TARGET, "blend").write.parquet(f"{out}/blend")

    names = [*FORECAST_MODEL_ORDER, "blend"]
    tests = blended.where(~F.col("trained"))
    long = tests.select(TARGET, F.inline(F.array(*[F.struct(F.lit(n).alias("model"), F.col(n).alias("prediction")) for n in names])))
    rows = spark.createDataFrame(list(zip(names, [*(weights or [None] * 5), None])), "model string, weight double")
    measured = rows.join(regression_metrics(long, TARGET, by=["model"]), "model", "left")
    return measured.select("model", "weight", F.lit(tests.count()).cast("bigint").alias("n_test"), "rmse", "mae")


def shrunken_segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per city, brand and type, drawn towards the overall mean where few
    restaurants speak for it.  Spellings are merged and revenues repaired first."""
    suspects = suspect_revenues(restaurants(spark, data_dir), forecasts(spark, data_dir))
    return shrunken_means(with_repaired_revenue(conform_restaurants(spark, data_dir), suspects), KEYS, TARGET)


_SUSPECTS = f"""{LATEST_CTE},
e AS (SELECT restaurant_id, median(prediction) AS expected, count(*) AS n_models FROM l GROUP BY restaurant_id),
s AS (SELECT DISTINCT r.restaurant_id, r.revenue, e.expected, e.n_models, r.revenue / 10 AS repaired_revenue
      FROM restaurants r JOIN e USING (restaurant_id)
      WHERE e.expected > 0 AND r.revenue > e.expected * sqrt(10) AND lower(CAST(r.revenue AS VARCHAR)) <> 'nan')"""

REPAIR_REVENUE_UNITS_SQL = f"{_SUSPECTS} SELECT * FROM s"

SHRUNKEN_SEGMENT_MEANS_SQL = f"""{_SUSPECTS},
c AS ({CONFORM_RESTAURANTS_SQL}),
x AS (SELECT c.city, c.brand, c.type, coalesce(s.repaired_revenue, c.revenue) AS v FROM c LEFT JOIN s USING (restaurant_id)
      WHERE c.revenue IS NOT NULL AND lower(CAST(c.revenue AS VARCHAR)) <> 'nan'),
g AS (SELECT city, brand, type, count(*) AS n, avg(v) AS m, var_pop(v) * count(*) AS ss FROM x GROUP BY ALL),
t AS (SELECT sum(n) AS total, count(*) AS k, sum(n * m) / sum(n) AS overall, sum(n * n) / sum(n) AS nn, sum(ss) AS ss FROM g),
w AS (SELECT t.*, ss / nullif(total - k, 0) AS within FROM t),
b AS (SELECT w.*, CASE WHEN k = 1 OR total = k THEN 0 ELSE greatest(0,
        ((SELECT sum(n * (m - w.overall) ^ 2) FROM g) - (k - 1) * within) / nullif(total - nn, 0)) END AS between_ FROM w)
SELECT city, brand, type, n, m AS avg_revenue,
       CASE WHEN between_ = 0 THEN 0 ELSE between_ / (between_ + within / n) END AS weight,
       overall + CASE WHEN between_ = 0 THEN 0 ELSE between_ / (between_ + within / n) END * (m - overall) AS shrunken_mean
FROM g, b
"""
