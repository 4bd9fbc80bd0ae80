"""Fitted models kept in the shared work folder, keyed by input and parameters.

Jobs that explain or reuse a model (importances, coefficients, scoring of new rows)
load the model fitted by the training job instead of fitting it again.  The key is a
digest of the input files and the parameters, so new data or new settings always lead
to a new fit.  Each fit is saved to a new folder and recorded in an append-only
registry (one new folder per entry); nothing saved earlier is ever overwritten.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tabinsight.session import exists, fresh_dir, input_fingerprint, work_dir
from tabinsight.sources.tables import table_path

# Version of the fitting code; part of every key so older saved models are not reused.
CODE_VERSION = "5"

_loaded: dict[tuple[str, str], object] = {}


def model_key(spark: SparkSession, data_dir: str, name: str, params: str, tables: tuple[str, ...] = ("restaurants",)) -> str:
    digest = input_fingerprint(spark, *[table_path(data_dir, t) for t in tables], extra=f"{name}|{params}|{CODE_VERSION}")
    return f"{name}-{digest}"


def _registry(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/models/entries"


def registered(spark: SparkSession, key: str) -> Row | None:
    """The most recent entry for ``key``, if any: path and saved_at of the model."""
    try:
        rows = (
            spark.read.parquet(_registry(spark))
            .where(F.col("key") == key)
            .orderBy(F.col("saved_at").desc())
            .limit(1)
            .collect()
        )
    except AnalysisException:
        return None
    return rows[0] if rows else None


def load_or_fit(
    spark: SparkSession,
    data_dir: str,
    name: str,
    params: str,
    fit: Callable[[], PipelineModel],
    loader: Callable[[str], object] = PipelineModel.load,
    tables: tuple[str, ...] = ("restaurants",),
):
    """The saved model for (input, name, params), fitting, saving and registering it when
    absent.  ``tables`` are those that the model is fitted on."""
    key = model_key(spark, data_dir, name, params, tables)
    # Loaded models belong to one Spark application; never hand them to another.
    memo = (spark.sparkContext.applicationId, key)
    if memo in _loaded:
        return _loaded[memo]
    entry, model = registered(spark, key), None
    if entry and exists(spark, entry.path):
        model = loader(entry.path)
    if model is None:
        model = fit()
        path = fresh_dir(f"{work_dir(spark)}/models/{key}")
        model.write().save(path)
        # One new folder per entry: concurrent fits never share an output commit.
        spark.createDataFrame(
            [(key, path, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None))],
            "key string, path string, saved_at timestamp_ntz",
        ).write.parquet(fresh_dir(_registry(spark)))
    _loaded[memo] = model
    return model
