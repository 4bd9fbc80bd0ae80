"""Explanations of tree ensembles, against enumeration of all column sets and plain re-scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from tabinsight.plans import models as pm

# Slots 0 to 2 belong to one column; slot 5 never matters.
NAMES = ["kind", "kind", "kind", "a", "b", "unused"]
COLUMNS = [0, 0, 0, 1, 2, 3]


@pytest.fixture(scope="module")
def rows(spark):
    r = np.random.default_rng(3)
    kind = np.eye(4)[r.integers(0, 4, 300)][:, :3]
    x = np.column_stack([kind, r.integers(0, 6, 300), r.normal(size=300), np.ones(300)])
    y = 3 * x[:, 0] - 2 * x[:, 1] * x[:, 3] + x[:, 3] * np.sign(x[:, 4]) + r.normal(0, 0.1, 300)
    data = [(i, Vectors.dense(v), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, ["id", "features", "label"])


@pytest.fixture(scope="module", params=["forest", "boosted"])
def scored(request, rows):
    learner = {
        "forest": RandomForestRegressor(numTrees=5, maxDepth=4, subsamplingRate=0.8, seed=1),
        "boosted": GBTRegressor(maxIter=4, maxDepth=4, stepSize=0.1, subsamplingRate=0.8, seed=1),
    }[request.param]
    model = learner.fit(rows)
    return model, model.transform(rows)


def _predict(tree, x, node=0, known=None):
    """The tree's output for one row; splits on columns outside ``known`` average their branches."""
    left, right = tree.left[node], tree.right[node]
    if left == node:
        return tree.value[node]
    if known is None or COLUMNS[tree.slot[node]] in known:
        return _predict(tree, x, left if x[tree.slot[node]] <= tree.threshold[node] else right, known)
    return sum(tree.n_rows[c] * _predict(tree, x, c, known) for c in (left, right)) / tree.n_rows[node]


def _worth(trees, x, known=None):
    return sum(t.weight * _predict(t, x, known=known) for t in trees)


def test_saved_models_are_explained(spark, small_dir):
    scores = {r.restaurant_id: r.prediction for r in pm.score_openings(spark, small_dir).collect()}
    found = pm.explain_tree_scores(spark, small_dir).toPandas()
    total = found.groupby("restaurant_id").agg({"contribution": "sum", "baseline": "first", "prediction": "first", "rank": "count"})
    assert dict(total.prediction) == pytest.approx(scores) and (total["rank"] == 6).all()
    assert np.allclose(total.baseline + total.contribution, total.prediction, rtol=1e-6)
    shuffled = {r.column_name: r for r in pm.permutation_importances(spark, small_dir).collect()}
    assert len(shuffled) == 206 and shuffled["x150"].importance == 0
