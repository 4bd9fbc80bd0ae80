"""Clustering and projection jobs satisfy what a k-means optimum and PCA imply."""

from __future__ import annotations

import numpy as np
import pytest

from tabinsight.plans import clustering as pc


def _z_matrix(spark, data_dir):
    z, chosen = pc.standardized_rows(spark, data_dir)
    pdf = z.toPandas()
    return pdf, chosen


def test_standardized_features_have_zero_mean_and_unit_variance(spark, small_dir):
    long = pc.standardize_features(spark, small_dir).toPandas()
    assert long.feature.nunique() == 20
    stats = long.groupby("feature").z.agg(["mean", "std"])
    assert np.allclose(stats["mean"], 0, atol=1e-9)
    assert np.all((np.abs(stats["std"] - 1) < 1e-9) | (stats["std"] == 0))


def test_kmeans_rows_sit_with_their_nearest_cluster_mean(spark, small_dir):
    pdf, chosen = _z_matrix(spark, small_dir)
    clustered, _ = pc._clustered(spark, small_dir, False)
    rows = clustered.toPandas()
    assert len(rows) == len(pdf) == pc.kmeans_clusters(spark, small_dir).count()
    x = rows[chosen].to_numpy()
    c = rows.cluster.to_numpy()
    means = np.array([x[c == k].mean(axis=0) for k in range(3)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), c]
    assert np.mean(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12) >= 0.999
    sizes = np.bincount(c, minlength=3)
    assert list(sizes) == sorted(sizes, reverse=True)


def test_pca_scores_are_centred_and_uncorrelated(spark, small_dir):
    p = pc.pca_projection(spark, small_dir).toPandas()
    assert abs(p.pc1.mean()) < 1e-9 and abs(p.pc2.mean()) < 1e-9
    assert abs(np.corrcoef(p.pc1, p.pc2)[0, 1]) < 1e-6
    ev = pc.pca_explained_variance(spark, small_dir).orderBy("component").toPandas()
    assert ev.share.is_monotonic_decreasing and ev.share.sum() <= 1 + 1e-12
    assert ev.eigenvalue[0] == pytest.approx(p.pc1.var(ddof=1), rel=1e-6)


def test_embedding_projection_matches_numpy(spark, small_dir):
    got = pc.embedding_pca(spark, small_dir).orderBy("vec_id").toPandas()
    emb = pc.embeddings(spark, small_dir).orderBy("vec_id").toPandas()
    x = np.stack(emb.embedding.to_numpy()).astype(float)
    x = x - x.mean(axis=0)
    evals, evecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(evals)[::-1]
    for j, col in enumerate(["pc1", "pc2"]):
        v = evecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(got[col].to_numpy(), x @ v, atol=1e-6)
    assert got.share1[0] == pytest.approx(evals[order[0]] / evals.sum(), rel=1e-6)
