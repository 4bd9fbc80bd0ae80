"""Repaired revenue labels and blended forecasts."""

from __future__ import annotations

import glob
import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabinsight.operators.blending import least_squares_weights
from tabinsight.operators.segments import shrunken_means
from tabinsight.plans import repair
from tabinsight.session import work_dir
from tabinsight.spec import FORECAST_MODEL_ORDER


def newest(spark, name: str) -> str:
    return max(glob.glob(f"{work_dir(spark).removeprefix('file:')}/{name}/*"), key=os.path.getmtime)


def test_only_suspects_change_in_the_written_table(spark, odd_dir):
    suspects = {r.restaurant_id: r for r in repair.repair_revenue_units(spark, odd_dir).collect()}
    stored = spark.read.parquet(f"{odd_dir}/restaurants.parquet")
    written = spark.read.parquet(f"{newest(spark, 'repaired_revenue')}/restaurants")
    assert written.columns == stored.columns and suspects
    same = lambda df: df.where(~F.col("restaurant_id").isin(list(suspects))).groupBy(F.xxhash64(*df.columns)).count().collect()
    assert sorted(same(written)) == sorted(same(stored))
    changed = lambda df: sorted((r.restaurant_id, r.revenue) for r in df.where(F.col("restaurant_id").isin(list(suspects))).collect())
    assert changed(written) == [(i, v / 10) for i, v in changed(stored)]


def test_weights_equal_numpy_and_are_null_when_not_unique(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(3e6, 1e6, (500, 3))
    data = pd.DataFrame(np.column_stack([x, x @ [0.5, -0.2, 0.7] + rng.normal(0, 1e5, 500)]), columns=["a", "b", "c", "y"])
    df = spark.createDataFrame(data).repartition(7)
    assert least_squares_weights(df, ["a", "b", "c"], "y") == pytest.approx(np.linalg.lstsq(x, data.y, rcond=None)[0], rel=1e-9)
    assert least_squares_weights(df.withColumn("c", F.col("a") + F.col("b")), ["a", "b", "c"], "y") is None
    assert least_squares_weights(df.limit(2), ["a", "b", "c"], "y") is None
    assert least_squares_weights(df.limit(0), ["a", "b", "c"], "y") is None


def test_blend_is_the_best_on_its_training_rows(spark, small_dir):
    rows = {r.model: r for r in repair.blend_forecasts(spark, small_dir).collect()}
    assert list(rows) and set(rows) == {*FORECAST_MODEL_ORDER, "blend"}
    wide = pd.concat(map(pd.read_parquet, glob.glob(f"{newest(spark, 'blended_forecasts')}/predictions/*.parquet")))
    bucket = wide.restaurant_id.map(lambda i: int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100)
    train, test = wide[bucket < 80], wide[bucket >= 80]
    models = list(FORECAST_MODEL_ORDER)
    weights = np.linalg.lstsq(train[models], train.revenue, rcond=None)[0]
    assert [rows[m].weight for m in models] == pytest.approx(weights, rel=1e-6)
    errors = {m: test.revenue - test[m] for m in models} | {"blend": test.revenue - test[models] @ weights}
    for m, e in errors.items():
        assert rows[m].n_test == len(test)
        assert rows[m].rmse == pytest.approx(np.sqrt((e**2).mean())) and rows[m].mae == pytest.approx(e.abs().mean())


def test_small_segments_move_towards_the_overall_mean(spark):
    rows = [("a", 10.0)] * 50 + [("a", 14.0)] * 50 + [("b", 30.0), ("b", 34.0)] + [("c", 21.0)] * 3 + [("d", None), (None, 25.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    found = {r.k: r for r in shrunken_means(df, ["k"], "v").collect()}
    overall = np.mean([v for _, v in rows if v is not None])
    assert set(found) == {"a", "b", "c", None}
    assert found["a"].weight > found["c"].weight > found["b"].weight > found[None].weight > 0
    for r in found.values():
        assert min(overall, r.avg_revenue) <= r.shrunken_mean <= max(overall, r.avg_revenue)
    alone = shrunken_means(df.where("k = 'a'"), ["k"], "v").first()
    assert alone.weight == 0 and alone.shrunken_mean == 12.0
    assert shrunken_means(df.limit(0), ["k"], "v").count() == 0
