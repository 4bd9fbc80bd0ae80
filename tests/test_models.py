"""Laws of the regression jobs on the small sample: every model is checked against
what its definition implies, not against fixed numbers."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from tabinsight.operators import features as fe
from tabinsight.operators import models as mo
from tabinsight.plans import features as pf
from tabinsight.plans import models as pm
from tabinsight.spec import RESTAURANTS, TableSpec


@pytest.fixture(scope="module")
def small(small_dir):
    return small_dir


def test_split_is_stable_and_complete(spark, small):
    a = pf.train_test_split(spark, small)
    b = pf.train_test_split(spark, small).repartition(5)
    key = ["restaurant_id", "bucket", "split"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())
    sizes = pf.split_sizes(spark, small).first()
    assert sizes.n_train + sizes.n_test == sizes.n_total == a.count()
    # Copies of a restaurant never straddle the split.
    assert a.groupBy("restaurant_id").agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0


def test_feature_layout_widths_sum_to_vector_length(spark, small):
    layout = pf.feature_layout(spark, small).collect()
    vec = pf.assemble_features(spark, small).first().features
    assert len(layout) == len(vec)
    for block in {r.block for r in layout}:
        rows = [r for r in layout if r.block == block]
        assert all(r.block_width == len(rows) for r in rows)


def test_linear_coefficients_reproduce_predictions(spark, small):
    coefs = {r.slot: r.coefficient for r in pm.fit_linear(spark, small).collect()}
    model = pm.fitted_model(spark, small, "linear_regression")
    rows = pf.model_frame(pf.restaurants(spark, small))
    scored = mo.score(model, rows).select(vector_to_array("features").alias("v"), "prediction").limit(50).collect()
    w = np.array([coefs[i] for i in range(len(coefs) - 1)])
    for r in scored:
        assert coefs[-1] + float(np.dot(w, r.v)) == pytest.approx(r.prediction, rel=1e-9, abs=1e-3)
    top = pm.linear_coefficients(spark, small).orderBy("rank").collect()
    assert len(top) == 15 and all(r.feature.startswith("x") for r in top)
    assert [abs(r.coefficient) for r in top] == sorted((abs(r.coefficient) for r in top), reverse=True)
    assert all(r.sign == (0 if r.coefficient == 0 else (1 if r.coefficient > 0 else -1)) for r in top)


def test_tree_nodes_partition_the_training_rows(spark, small):
    nodes = {r.node_id: r for r in pm.fit_tree(spark, small).collect()}
    assert 1 in nodes and all(r.depth <= 10 for r in nodes.values())
    for nid, r in nodes.items():
        if r.feature is not None:
            left, right = nodes[2 * nid], nodes[2 * nid + 1]
            assert left.n_train + right.n_train == r.n_train
            assert left.n_train > 0 and right.n_train > 0
    train = pf.training_rows(spark, small).where(F.col("revenue").isNotNull())
    kept = mo.score(pm.fitted_model(spark, small, "decision_tree"), train)
    stats = kept.agg(F.count(F.lit(1)).alias("n"), F.avg("revenue").alias("m")).first()
    assert nodes[1].n_train == stats.n and nodes[1].value == pytest.approx(stats.m)


def test_forest_predictions_stay_within_training_range(spark, small):
    preds = pm.fit_forest(spark, small).collect()
    train = pf.training_rows(spark, small).where(F.col("revenue").isNotNull())
    lo, hi = train.agg(F.min("revenue"), F.max("revenue")).first()
    assert preds and all(lo <= r.prediction <= hi for r in preds)


def test_boosting_beats_the_mean_on_training_rows(spark, small):
    model = pm.fitted_model(spark, small, "gradient_boosted")
    train = pf.training_rows(spark, small).where(F.col("revenue").isNotNull())
    s = mo.score(model, train).select("revenue", "prediction").toPandas()
    rmse = np.sqrt(np.mean((s.revenue - s.prediction) ** 2))
    assert rmse <= np.sqrt(np.mean((s.revenue - s.revenue.mean()) ** 2))


def test_importances_sum_to_one(spark, small):
    slots = pm.slot_importances(spark, small).orderBy("rank").collect()
    assert len(slots) == 25 and abs(slots[0].total - 1) < 1e-9
    assert slots[0].n_slots == len(pf.feature_layout(spark, small).collect())
    for job in (pm.forest_importances, pm.gbt_importances):
        rows = job(spark, small).collect()
        assert len(rows) == 20 and sum(r.importance for r in rows) <= 1 + 1e-9
        assert len({r.name for r in rows}) == 20


def test_leaderboard_flags_one_best(spark, small):
    board = pm.train_compare_models(spark, small).collect()
    assert sorted(r.model for r in board) == sorted(pm.MODEL_ORDER)
    best = [r for r in board if r.is_best]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in board)
    assert len({r.n_scored for r in board}) == 1


def test_scoring_is_row_wise_and_skips_invalid_rows(spark, small):
    a = pm.score_rows(spark, small)
    b = pm.score_rows(spark, small)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    valid = pf.model_frame(pf.restaurants(spark, small)).where(
        pf.valid_row(with_target=False) & F.col("open_date").isNotNull()
    )
    assert a.count() == valid.count()


def test_train_and_evaluate_matches_the_evaluator(spark, small):
    from pyspark.ml.evaluation import RegressionEvaluator

    train = pf.training_rows(spark, small)
    test = pf.test_rows(spark, small)
    model, scored, metrics = mo.train_and_evaluate(mo.linear_regressor("revenue"), train, test, pm.RESTAURANTS)
    m = metrics.first()
    assert m.n_scored == scored.count() > 0
    ev = RegressionEvaluator(labelCol="revenue", predictionCol="prediction")
    assert m.rmse == pytest.approx(ev.setMetricName("rmse").evaluate(scored), rel=1e-9)
    assert m.mae == pytest.approx(ev.setMetricName("mae").evaluate(scored), rel=1e-9)
    assert m.r2 == pytest.approx(ev.setMetricName("r2").evaluate(scored), rel=1e-9)


def test_explained_openings_add_up_to_their_predictions(spark, small):
    rows = pm.explain_opening_scores(spark, small).toPandas()
    total = rows.groupby("restaurant_id").agg({"contribution": "sum", "baseline": "first", "prediction": "first", "rank": ["min", "max", "count"]})
    assert np.allclose(total[("baseline", "first")] + total[("contribution", "sum")], total[("prediction", "first")], rtol=1e-6)
    assert (total[("rank", "count")] == 6).all() and set(rows[rows["rank"] == 6].column_name) == {"other"}
    top = rows[rows["rank"] < 6].sort_values(["restaurant_id", "rank"])
    assert top.groupby("restaurant_id").contribution.apply(lambda c: c.abs().is_monotonic_decreasing).all()
    # A numeric column's contribution is its coefficient times its distance from the mean.
    coefs = {r.name: r.coefficient for r in pm.fit_linear(spark, small).collect()}
    known = pm.mo.score(pm.fitted_model(spark, small, "linear_regression"), pf.training_rows(spark, small).where("revenue is not null"))
    one = top[top.column_name.str.startswith("x")].iloc[0]
    mean = known.agg(F.avg(one.column_name)).first()[0]
    value = pf.openings(spark, small).where(F.col("restaurant_id") == int(one.restaurant_id)).first()[one.column_name]
    assert one.contribution == pytest.approx(coefs[one.column_name] * (value - mean), rel=1e-6)


def test_registry_lists_models_that_score(spark, small):
    rows = {r.model: r for r in pm.model_registry(spark, small).collect()}
    assert set(rows) == {*pm.MODEL_ORDER, pm.TUNED} and len({r.path for r in rows.values()}) == 5
    assert len({(r.input_digest, r.n_train) for r in rows.values()}) == 1 and rows[pm.TUNED].max_depth in (6, 8)
    assert sorted(pm.model_registry(spark, small).collect()) == sorted(rows.values())
    pinned = pm.score_openings_with(spark, small, rows[pm.TUNED].path).collect()
    assert sorted(pinned) == sorted(pm.score_openings(spark, small).drop("model").collect())


def test_linear_model_learns_from_rows_where_they_are(spark, small, monkeypatch):
    """Its sums need no arrangement, so the training rows are not shuffled for it."""
    given = []
    monkeypatch.setattr(pm, "load_or_fit", lambda _spark, _dir, _name, _params, fit: fit())
    monkeypatch.setattr(mo, "fit", lambda rows, *_: given.append(rows))
    pm.fitted_model(spark, small, "linear_regression")
    assert "Exchange" not in given[0]._jdf.queryExecution().toString()


@pytest.mark.parametrize("make", [mo.tree_regressor, partial(mo.gbt_regressor, max_iter=3)])
def test_labels_that_no_split_can_use_cost_nothing(spark, make):
    """Trees come out the same without them, and importances still list every slot."""
    spec = TableSpec("id", "y", ("town", "kind"), "day", ("x",), date_features=())
    i = F.col("id")
    town = F.when(i % 40 == 0, F.concat(F.lit("rare "), i.cast("string"))).otherwise(F.concat(F.lit("town "), (i % 7).cast("string")))
    y = (i % 7 == 3).cast("double") * 5 + F.sin(i) + F.when(i % 40 == 0, 9.0).otherwise(0.0)
    train = spark.range(0, 40_000, 1, 4).select("id", town.alias("town"), (i % 3).cast("string").alias("kind"), F.cos(i * 3).alias("x"), y.alias("y"))
    learner = make("y", max_depth=4)
    encoding, rows = mo.encode(train, spec)
    model, plain = mo.fit_encoded(encoding, rows, learner), learner.fit(rows)
    width = len(fe.feature_layout(mo.indexer(model), spec))
    assert width == 1000 + 7 + 3 + 1 and mo.learner(model).numFeatures < width / 2
    assert mo.importances(model, width).toArray() == pytest.approx(plain.featureImportances.toArray())
    both = plain.transform(rows).agg(F.sum("prediction"), F.sum(F.col("prediction") ** 2)).first()
    assert tuple(mo.score(model, train).agg(F.sum("prediction"), F.sum(F.col("prediction") ** 2)).first()) == pytest.approx(tuple(both))
