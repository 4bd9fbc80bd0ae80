"""Streaming jobs over the forecast log: live model metrics and daily volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.operators.evaluation import regression_metrics
from tabinsight.operators.forecasts import evaluated_pairs, recency_key
from tabinsight.sources.tables import FORECASTS_SCHEMA
from tabinsight.streaming.restaurants import read_parts
from tabinsight.streaming.runner import batch_dir, file_stream, run_available

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def forecast_metrics_stream(
    spark: SparkSession, folder: str, glob: str, out_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep the current prediction of every restaurant and model as forecasts arrive.

    A streaming aggregate holds the latest scoring of each pair.  Late rows of any age and
    redelivered copies are compared with it like all others.  Each micro-batch reduces its
    rows before the shuffle, and writes the pairs it changed to ``out_dir/pairs``.
    """
    src = file_stream(spark, folder, FORECASTS_SCHEMA, glob, max_files_per_trigger)
    scored = src.where(F.col("prediction").isNotNull()).withColumn("_key", recency_key())
    latest = scored.groupBy("restaurant_id", "model").agg(
        *[F.max_by(c, "_key").alias(c) for c in ("forecast_id", "prediction", "scored_at")]
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(batch_dir(f"{out_dir}/pairs", batch_id))

    run_available(latest.writeStream.outputMode("update").foreachBatch(process), f"{out_dir}/_checkpoint")


def forecast_metrics_result(spark: SparkSession, out_dir: str, table: DataFrame, id_col: str, target: str) -> DataFrame:
    """Metrics per model over the current predictions, computed as for a stored log."""
    pairs = read_parts(
        spark,
        f"{out_dir}/pairs",
        "restaurant_id bigint, model string, forecast_id bigint, prediction double, scored_at timestamp_ntz",
    )
    return regression_metrics(evaluated_pairs(pairs, table, id_col, target), target, by=["model"])


def daily_counts_stream(
    spark: SparkSession, folder: str, glob: str, out_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Per scoring day and model: distinct forecasts, distinct restaurants and mean
    prediction, kept current as rows arrive.

    Each micro-batch stores its rows by day and recomputes the days it touched from all
    rows stored for them.  So rows count however late they come, and copies count once.
    """
    src = file_stream(spark, folder, FORECASTS_SCHEMA, glob, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("forecast_id", "restaurant_id", "model", "prediction", F.to_date("scored_at").alias("day"))
        # Calendar days: few, whatever the number of rows.
        days = [str(r["day"] or _NO_DATE) for r in rows.select("day").distinct().collect()]
        if not days:
            return
        rows.write.partitionBy("day").parquet(batch_dir(f"{out_dir}/rows", batch_id))
        stored = read_parts(spark, f"{out_dir}/rows", rows.schema, f"day={{{','.join(days)}}}")
        daily = stored.dropDuplicates(["forecast_id"]).groupBy(F.col("day").cast("date").alias("day"), "model").agg(
            F.count(F.lit(1)).alias("n_forecasts"),
            F.count_distinct("restaurant_id").alias("n_restaurants"),
            F.avg("prediction").alias("avg_prediction"),
        )
        daily.write.parquet(batch_dir(f"{out_dir}/daily", batch_id))

    run_available(src.writeStream.foreachBatch(process), f"{out_dir}/_checkpoint")


def daily_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts of every day and model: those of the last micro-batch that touched the day."""
    d = read_parts(
        spark,
        f"{out_dir}/daily",
        "day date, model string, n_forecasts bigint, n_restaurants bigint, avg_prediction double, batch_id int",
    )
    last = d.groupBy("day", "model").agg(
        F.max_by(F.struct("n_forecasts", "n_restaurants", "avg_prediction"), "batch_id").alias("v")
    )
    return last.select("day", "model", "v.*")
