"""Streaming jobs: results after a stop and restart equal the batch jobs on the same rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from tabinsight.operators import models as mo
from tabinsight.plans.features import model_frame, training_rows
from tabinsight.spec import RESTAURANTS
from tabinsight.streaming import forecasts as sf


def _rows(df):
    """Rows as sortable tuples; NaN is replaced by a marker so that NaN equals NaN."""

    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def _split(src: str, name: str, folder: str, parts: int, copy_last: bool = False) -> list[str]:
    """Write ``src`` as ``parts`` files named <name>-part-<i>.parquet (not yet in ``folder``).

    With ``copy_last`` the first row of the first part is also appended to the last part,
    so a copy arrives in a later file than its original.
    """
    t = pq.read_table(src)
    n = t.num_rows
    step = (n + parts - 1) // parts
    paths = []
    staging = tempfile.mkdtemp(prefix="staging-", dir="/tmp")
    for i in range(parts):
        piece = t.slice(i * step, step)
        if copy_last and i == parts - 1:
            import pyarrow as pa

            piece = pa.concat_tables([piece, t.slice(0, 1)])
        p = os.path.join(staging, f"{name}-part-{i}.parquet")
        pq.write_table(piece, p)
        paths.append(p)
    return paths


def _land(paths, folder):
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="landing-", dir="/tmp"), tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")


def test_constant_revenue_gives_no_r2(spark, landing):
    folder, out = landing
    # Made up for the test: three restaurants that all earn the same.
    table = spark.createDataFrame([(i, 0.1) for i in range(3)], "restaurant_id bigint, revenue double")
    log = spark.range(3).selectExpr(
        "id AS forecast_id", "id AS restaurant_id", "'m' AS model", "0.3D AS prediction", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS scored_at"
    )
    log.coalesce(1).write.parquet(f"{folder}/forecasts.parquet")
    sf.forecast_metrics_stream(spark, folder, "forecasts*.parquet", out)
    (row,) = sf.forecast_metrics_result(spark, out, table, "restaurant_id", "revenue").collect()
    assert row.n_scored == 3 and row.r2 is None and row.rmse == pytest.approx(0.2)
