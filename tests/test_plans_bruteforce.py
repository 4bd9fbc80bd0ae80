"""Jobs without reference SQL, checked against a brute-force computation in pandas or
against the laws their definition implies."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabinsight.operators import correlation as corr
from tabinsight.plans import clustering as pc
from tabinsight.plans import correlation as pcor
from tabinsight.plans import features as pf
from tabinsight.plans import models as pm


def _table(data_dir, name="restaurants"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def _ranking(t):
    feats = [f"x{i}" for i in range(1, 201)]
    rs = []
    for i, f in enumerate(feats):
        pair = t[["revenue", f]].astype(float).dropna()
        sx, sy = pair[f].std(ddof=0), pair["revenue"].std(ddof=0)
        r = None if len(pair) < 2 or sx == 0 or sy == 0 else float(np.corrcoef(pair["revenue"], pair[f])[0, 1])
        rs.append((f, i, r))
    return [f for f, i, r in sorted(rs, key=lambda x: (x[2] is None, -abs(x[2] or 0), x[1]))]


def test_correlation_matrix_matches_pandas(spark, odd_dir):
    t = _table(odd_dir)
    top = _ranking(t)[:15]
    cols = ["revenue", *top]
    want = t[cols].astype(float).corr(min_periods=2)
    got = pcor.correlation_matrix(spark, odd_dir).collect()
    assert len(got) == 16 * 16
    for r in got:
        w = want.loc[r.col_a, r.col_b]
        if r.r is None:
            assert math.isnan(w)
        else:
            assert r.r == pytest.approx(w, abs=1e-9)


def test_zero_for_null_option_matches_the_comparison_of_policies(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/restaurants.parquet")
    zero = {r.feature: r.r for r in corr.target_correlations(df, "revenue", pcor.FEATURES, nulls="zero").collect()}
    both = pcor.correlation_null_policies(spark, odd_dir).collect()
    assert len(both) == 200
    for r in both:
        assert r.r_zero == pytest.approx(zero[r.feature], abs=1e-12)
        assert r.n_null > 0 or r.r_zero == r.r_complete


def test_split_without_key_keeps_equal_rows_together(spark, mid_dir):
    t = _table(mid_dir)
    got = pf.split_without_key(spark, mid_dir).toPandas()
    assert len(got) == len(t)
    again = pf.split_without_key(spark, mid_dir).repartition(7).toPandas()
    assert sorted(map(tuple, again.values)) == sorted(map(tuple, got.values))
    assert got.groupby("restaurant_id").split.nunique().max() == 1
    distinct = t.drop_duplicates("restaurant_id")
    share = (got.drop_duplicates("restaurant_id").split == "train").mean()
    assert abs(share - 0.8) <= 2 / math.sqrt(len(distinct))


def test_select_top_features_matches_pandas(spark, odd_dir):
    t = _table(odd_dir)
    top = _ranking(t)[:6]
    got = pcor.select_top_features(spark, odd_dir).toPandas()
    assert list(got.feature_names[0]) == top
    assert len(got) == len(t)
    left = got.sort_values(["restaurant_id", "f1", "f2"], na_position="first").reset_index(drop=True)
    right = t.rename(columns={f: f"f{i + 1}" for i, f in enumerate(top)})
    right = right.sort_values(["restaurant_id", "f1", "f2"], na_position="first").reset_index(drop=True)
    for i in range(1, 7):
        assert np.allclose(left[f"f{i}"].astype(float), right[f"f{i}"].astype(float), equal_nan=True)


def test_embedding_clusters_are_nearest_means(spark, small_dir):
    got = pc.embedding_kmeans(spark, small_dir).toPandas().sort_values("vec_id")
    e = _table(small_dir, "embeddings").sort_values("vec_id")
    e = e[e.vec_id.isin(got.vec_id)]
    x = np.stack(e.embedding.to_numpy()).astype(float)
    c = got.cluster.to_numpy()
    assert set(c) <= set(range(10))
    means = np.array([x[c == k].mean(axis=0) for k in sorted(set(c))])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), c]
    assert np.mean(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12) >= 0.999


def test_cluster_profile_adds_up(spark, small_dir):
    prof = pc.cluster_profile(spark, small_dir).orderBy("cluster").collect()
    assert [r.cluster for r in prof] == [0, 1, 2]
    assert sum(r.n for r in prof) == pc.kmeans_clusters(spark, small_dir).count()
    assert prof[0].n == max(r.n for r in prof)


def test_tuning_chooses_the_lowest_cv_error(spark, small_dir):
    rows = {r.grid_point: r for r in pm.tune_boosted_trees(spark, small_dir).collect()}
    assert set(rows) == {"depth_6", "depth_8", "refit"}
    d6, d8, refit = rows["depth_6"], rows["depth_8"], rows["refit"]
    assert d6.chosen != d8.chosen
    best = d6 if d6.cv_rmse <= d8.cv_rmse else d8
    assert best.chosen and refit.max_depth == best.max_depth
    assert refit.cv_rmse is None and refit.rmse > 0 and refit.r2 is not None


def test_openings_are_scored_once_with_finite_predictions(spark, small_dir):
    got = pm.score_openings(spark, small_dir).toPandas()
    o = _table(small_dir, "openings")
    assert got.restaurant_id.is_unique
    assert set(got.restaurant_id) <= set(o.restaurant_id)
    assert np.isfinite(got.prediction).all() and (got.model == "tuned_gbt").all()
