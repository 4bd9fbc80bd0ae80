"""Approximate quantiles stay within n/10000 ranks of the exact position at the
largest sample scale (where sketch error is no longer zero)."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq

from tabinsight.plans import profile


def _within(values: np.ndarray, answer: float, p: float) -> bool:
    v = np.sort(values[~np.isnan(values)])
    n = len(v)
    target = math.ceil(p * n)
    lo = np.searchsorted(v, answer, "left") + 1
    hi = np.searchsorted(v, answer, "right")
    return lo <= hi and hi >= target - n / 10000 and lo <= target + n / 10000


def test_feature_quartiles_within_rank_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    table = pq.read_table(f"{d}/restaurants.parquet").to_pandas()
    got = profile.feature_quartiles(spark, d).toPandas()
    assert len(got) == 201 * 3
    misses = [
        (r.column_name, r.p)
        for r in got.itertuples()
        if not _within(table[r.column_name].astype(float).to_numpy(), r.value, r.p)
    ]
    assert not misses, misses[:5]


def test_city_quartiles_within_rank_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    table = pq.read_table(f"{d}/restaurants.parquet").to_pandas()
    for r in profile.approx_city_quartiles(spark, d).collect():
        rows = table[table.city.isna()] if r.city is None else table[table.city == r.city]
        vals = rows.revenue.astype(float).to_numpy()
        if r.n == 0:
            assert r.q1 is None
            continue
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _within(vals, v, p), (r.city, p)
