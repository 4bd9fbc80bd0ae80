"""Stored-forecast operators: current prediction per pair and evaluated pairs.

The forecast log holds redelivered copies, later re-scorings of a pair and late rows.
The current prediction of a (restaurant, model) pair is the one with the latest
``scored_at`` (ties to the larger ``forecast_id``).  Both are packed into one exact
DECIMAL(38, 0) recency key, so ``max``/``max_by`` run as hash aggregates that combine
map-side: even a restaurant holding a large share of the log (a monitoring canary,
say) is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ("restaurant_id", "model")


_EPOCH = "1970-01-01 00:00:00"
_ID_SPAN = str(10**19)  # larger than any bigint forecast id


def recency_key(ts_col: str = "scored_at", id_col: str = "forecast_id") -> Column:
    """Microseconds of a zone-less timestamp times 10^19 plus the id, as DECIMAL(38, 0):
    ordering by it is ordering by (timestamp, id), exactly and without any time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts_col).cast("timestamp_ntz"))
    return micros.cast("decimal(38,0)") * F.lit(_ID_SPAN).cast("decimal(38,0)") + F.col(id_col).cast("decimal(38,0)")


def latest_per_pair(forecasts: DataFrame, pair: Sequence[str] = PAIR) -> DataFrame:
    """(pair..., forecast_id, prediction, scored_at, n_versions) over rows with a
    prediction; n_versions counts the pair's distinct forecast ids."""
    f = forecasts.where(F.col("prediction").isNotNull()).withColumn("_key", recency_key())
    # Rows equal in forecast_id are copies: one row per version first (this shuffle is
    # keyed by the version, so a hot pair spreads over all tasks), then one per pair.
    versions = f.groupBy(*pair, "forecast_id").agg(
        F.max("_key").alias("_key"), F.max("prediction").alias("prediction"), F.max("scored_at").alias("scored_at")
    )
    agg = versions.groupBy(*pair).agg(
        F.max_by("forecast_id", "_key").alias("forecast_id"),
        F.max_by("prediction", "_key").alias("prediction"),
        F.max_by("scored_at", "_key").alias("scored_at"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return agg.select(*pair, "forecast_id", "prediction", "scored_at", "n_versions")


def current_predictions(forecasts: DataFrame, pair: Sequence[str] = PAIR) -> DataFrame:
    """(pair..., prediction): the latest prediction of each pair."""
    f = forecasts.where(F.col("prediction").isNotNull()).withColumn("_key", recency_key())
    return f.groupBy(*pair).agg(F.max_by("prediction", "_key").alias("prediction"))


def actuals(table: DataFrame, id_col: str, target: str, labels: Sequence[str] = ()) -> DataFrame:
    """One row per id with a non-null target (repeated ids are identical copies)."""
    return table.select(id_col, target, *labels).where(F.col(target).isNotNull()).dropDuplicates([id_col])


def evaluated_pairs(
    forecasts: DataFrame, table: DataFrame, id_col: str, target: str, labels: Sequence[str] = ()
) -> DataFrame:
    """Current prediction of each pair joined to the actual target; pairs without a
    labelled row are left out."""
    return current_predictions(forecasts, (id_col, "model")).join(actuals(table, id_col, target, labels), id_col)
