"""Regression jobs: train, compare, tune, explain and score the revenue models.

Fitted models are saved in the work folder (see :mod:`model_store`) so that jobs that
explain or apply a model reuse the one the training job fitted.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.ml.stat import Summarizer
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.operators import evaluation as ev
from tabinsight.operators import explain as ex
from tabinsight.operators import features as fe
from tabinsight.operators import models as mo
from tabinsight.operators import trees as tr
from tabinsight.operators.tuning import cross_validate_boosting, tuned_holdout
from tabinsight.plans.features import model_frame, test_rows, training_rows, valid_row
from tabinsight.plans.model_store import load_or_fit, model_key, registered
from tabinsight.plans.tables import openings, restaurants, with_date_features
from tabinsight.session import fresh_dir, input_fingerprint, tidied, work_dir
from tabinsight.sources.tables import table_path
from tabinsight.spec import OPENINGS, RESTAURANTS

TARGET = RESTAURANTS.target
KEYS = RESTAURANTS.categoricals
# The four holdout models in report order.
MODEL_ORDER = ("linear_regression", "decision_tree", "random_forest", "gradient_boosted")
TUNED = "tuned_gbt"


def _learner(name: str):
    return {
        "linear_regression": lambda: mo.linear_regressor(TARGET, max_iter=100, reg=0.01, l1_ratio=0.5),
        "decision_tree": lambda: mo.tree_regressor(TARGET, max_depth=10, seed=42),
        "random_forest": lambda: mo.forest_regressor(TARGET, trees=100, max_depth=10, subsample=0.8, seed=42),
        "gradient_boosted": lambda: mo.gbt_regressor(TARGET, max_iter=100, max_depth=8, step=0.1, subsample=0.8, seed=42),
    }[name]()


def _prepared_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows spread over the cluster's cores in a fixed arrangement, so fits use
    every core and a refit on the same input repeats exactly."""
    rows = training_rows(spark, data_dir)
    n = mo.n_tasks(rows.count(), spark.sparkContext.defaultParallelism)
    return rows.repartition(n, RESTAURANTS.id_col).sortWithinPartitions(RESTAURANTS.id_col)


def fitted_model(spark: SparkSession, data_dir: str, name: str, encoded: Callable | None = None):
    """The named holdout model fitted on the training rows (loaded when already saved).

    ``encoded`` may return the encoding and the encoded rows when several models share them.
    """

    def fit():
        if encoded is not None:
            return mo.fit_encoded(*encoded(), _learner(name))
        # Sums over all rows need no arrangement, so the linear model learns from them where they are.
        rows = training_rows(spark, data_dir) if name == "linear_regression" else _prepared_training(spark, data_dir)
        return mo.fit(rows, RESTAURANTS, _learner(name))

    return load_or_fit(spark, data_dir, name, "v1", fit)


def fit_holdout_models(spark: SparkSession, data_dir: str, reuse_saved: bool = True) -> dict:
    """The four holdout models, fitted side by side.

    The fits are independent Spark jobs; submitting them together keeps the cluster busy
    while one learner is in a narrow phase (a boosting round, a driver-side solve).
    With ``reuse_saved=False`` every model is fitted afresh and not saved.
    """

    # The training rows are encoded and cached once, for the first model that is not saved yet.
    shared, lock = [], Lock()

    def encoded():
        with lock:
            if not shared:
                encoding, rows = mo.encode(_prepared_training(spark, data_dir), RESTAURANTS)
                shared.append((encoding, rows.persist()))
            return shared[0]

    def one(name):
        if reuse_saved:
            return fitted_model(spark, data_dir, name, encoded)
        return mo.fit_encoded(*encoded(), _learner(name))

    try:
        with ThreadPoolExecutor(max_workers=len(MODEL_ORDER)) as pool:
            futures = {n: pool.submit(one, n) for n in MODEL_ORDER}
            return {n: f.result() for n, f in futures.items()}
    finally:
        for _encoding, rows in shared:
            rows.unpersist()


def _scored_test(model, spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with a label and valid features, scored."""
    rows = test_rows(spark, data_dir).where(F.col(TARGET).isNotNull())
    return mo.score(model, rows)


def _layout(model) -> list[tuple]:
    return fe.feature_layout(mo.indexer(model), RESTAURANTS)


def _names(model) -> list[str]:
    """The source column of every slot that the learner was given."""
    layout = _layout(model)
    return [layout[i][2] for i in mo.learned_slots(model, len(layout))]


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients of every slot (raw units) plus the intercept (slot -1)."""
    m = fitted_model(spark, data_dir, "linear_regression")
    return ex.linear_terms(spark, mo.learner(m), _layout(m), _names(m))


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the regression tree: heap id, depth, split, training rows and mean."""
    m = fitted_model(spark, data_dir, "decision_tree")
    scratch = f"{work_dir(spark)}/tree_nodes"
    return ex.tree_nodes(spark, mo.learner(m), _names(m), scratch)


def _test_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    m = fitted_model(spark, data_dir, name)
    return _scored_test(m, spark, data_dir).select("restaurant_id", TARGET, "prediction")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest predictions of the test rows."""
    return _test_predictions(spark, data_dir, "random_forest")


def fit_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions of the test rows."""
    return _test_predictions(spark, data_dir, "gradient_boosted")


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elastic net applied to every stored row with valid features.

    The full scored table (all stored columns and the prediction) and the number of rows
    left out are written to the work folder; the returned rows are id, revenue and
    prediction.
    """
    m = fitted_model(spark, data_dir, "linear_regression")
    raw = restaurants(spark, data_dir)
    dated = with_date_features(raw)
    stored = [F.col("open_text").alias(c) if c == RESTAURANTS.date_col else F.col(c) for c in raw.columns]
    scored = mo.score(m, dated).select(*stored, "prediction")
    base = fresh_dir(f"{work_dir(spark)}/scored_restaurants")
    scored.write.parquet(f"{base}/rows")
    out = spark.read.parquet(f"{base}/rows")
    # Stored rows count +1 and scored rows -1; the sum is the number left out.
    tally = raw.select(F.lit(1).alias("d")).unionByName(out.select(F.lit(-1).alias("d")))
    tally.agg(F.sum("d").cast("bigint").alias("n_skipped")).write.parquet(f"{base}/n_skipped")
    return out.select("restaurant_id", TARGET, "prediction")


def _holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row metrics of the four holdout models, one row per model."""
    models = fit_holdout_models(spark, data_dir)
    scored = [
        _scored_test(models[n], spark, data_dir).select(F.lit(n).alias("model"), TARGET, "prediction")
        for n in MODEL_ORDER
    ]
    return ev.regression_metrics(reduce(DataFrame.unionByName, scored), TARGET, by=["model"])


def train_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four regressors on the training rows, score the test rows and rank them."""
    board = ev.leaderboard(_holdout_metrics(spark, data_dir), MODEL_ORDER)
    best = ev.best_by_rmse(board).select("model", F.lit(True).alias("is_best"))
    # ``best`` is one row.
    return board.join(F.broadcast(best), "model", "left").select(
        "model", "n_scored", "rmse", "mae", "r2", F.coalesce("is_best", F.lit(False)).alias("is_best")
    )


def _grid(depths, rounds):
    """Grid points in tie-break order: smaller depth first, then fewer rounds."""
    return mo.gbt_regressor(TARGET, step=0.1, subsample=0.8, seed=42), [(d, r) for d in depths for r in rounds]


def _tuning_params(folds: int, depths, rounds) -> str:
    return f"folds={folds};depths={list(depths)};rounds={list(rounds)}"


def _tuned(spark: SparkSession, data_dir: str, folds: int, depths, rounds) -> CrossValidatorModel:
    reg, _points = _grid(depths, rounds)
    return load_or_fit(
        spark,
        data_dir,
        "tuned_gbt_cv",
        _tuning_params(folds, depths, rounds),
        lambda: cross_validate_boosting(_prepared_training(spark, data_dir), RESTAURANTS, reg, depths, rounds, folds=folds),
        loader=CrossValidatorModel.load,
    )


def tuned_model(spark: SparkSession, data_dir: str):
    """The boosted model refitted on all training rows with the depth chosen by 3-fold
    cross-validation (50 rounds, depth 6 or 8)."""
    return _tuned(spark, data_dir, 3, (6, 8), (50,)).bestModel


def _tuning_rows(spark, data_dir, folds, depths, rounds, name_of) -> DataFrame:
    cvm = _tuned(spark, data_dir, folds, depths, rounds)
    _reg, points = _grid(depths, rounds)
    metrics = list(cvm.avgMetrics)
    best = min(range(len(metrics)), key=lambda i: (metrics[i], i))
    rows = [
        (name_of(d, r), d, r, float(m), i == best, None, None, None)
        for i, ((d, r), m) in enumerate(zip(points, metrics))
    ]
    grid = spark.createDataFrame(
        rows, "grid_point string, max_depth int, rounds int, cv_rmse double, chosen boolean, rmse double, mae double, r2 double"
    )
    refit = tuned_holdout(cvm, test_rows(spark, data_dir), TARGET).select(
        F.lit("refit").alias("grid_point"),
        F.lit(points[best][0]).cast("int").alias("max_depth"),
        F.lit(points[best][1]).cast("int").alias("rounds"),
        F.lit(None).cast("double").alias("cv_rmse"),
        F.lit(None).cast("boolean").alias("chosen"),
        "rmse",
        "mae",
        "r2",
    )
    return grid.unionByName(refit)


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold cross-validation of boosted trees (50 rounds, depth 6 or 8), refit of the
    chosen depth on all training rows and its test metrics."""
    rows = _tuning_rows(spark, data_dir, 3, (6, 8), (50,), lambda d, r: f"depth_{d}")
    return rows.drop("rounds")


def tune_boosted_trees_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-fold cross-validation over depth 6 or 8 by 80 or 100 rounds, refit and test."""
    return _tuning_rows(spark, data_dir, 5, (6, 8), (80, 100), lambda d, r: f"depth_{d}_rounds_{r}")


def final_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four holdout models with the winner flagged, then the tuned model."""
    cvm = _tuned(spark, data_dir, 3, (6, 8), (50,))
    tuned = tuned_holdout(cvm, test_rows(spark, data_dir), TARGET)
    return ev.model_report(_holdout_metrics(spark, data_dir), tuned, MODEL_ORDER, TUNED)


def tuned_segment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, brand and type: the tuned model's test-row count, mean prediction,
    mean actual and mean absolute error, ranked by mean prediction."""
    scored = _scored_test(tuned_model(spark, data_dir), spark, data_dir)
    return ev.segment_errors(scored, KEYS, TARGET).select(
        "key_name", "key_value", "n", "avg_predicted", "avg_actual", "avg_abs_error", "rank"
    )


def opening_rejects(typed: DataFrame) -> DataFrame:
    """Openings that cannot be scored, with the reason."""
    bad_date = F.col("open_date").isNull()
    reason = F.when(bad_date, F.lit("invalid open_date")).when(
        ~valid_row(OPENINGS, with_target=False), F.lit("null or NaN feature")
    )
    return typed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def score_new_openings(model, raw_openings: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Score each distinct opening once with the tuned model; unscorable rows are written
    with a reason to ``rejects`` and the scores to ``scores``, in a new run folder under
    ``out_dir``."""
    one = raw_openings.dropDuplicates([OPENINGS.id_col])
    typed = model_frame(one, OPENINGS)
    scored = mo.score(model, typed).select(
        OPENINGS.id_col, F.lit(TUNED).alias("model"), F.col("prediction").cast("double").alias("prediction")
    )
    if out_dir is None:
        return scored
    run = fresh_dir(out_dir)
    opening_rejects(typed).write.parquet(f"{run}/rejects")
    scored.write.parquet(f"{run}/scores")
    return raw_openings.sparkSession.read.parquet(f"{run}/scores")


def score_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted annual revenue of every scorable new restaurant, from the saved tuned model."""
    model = tuned_model(spark, data_dir)
    return score_new_openings(model, openings(spark, data_dir), f"{work_dir(spark)}/opening_scores")


def explain_opening_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five columns that move the elastic net's forecast of each new restaurant most against
    the average training restaurant, and the sum of all others.

    Baseline plus contributions is the prediction.
    """
    m = fitted_model(spark, data_dir, "linear_regression")
    # One row: the mean of every slot and of the label over the rows the model was fitted on.
    used = _fitted_rows(m, spark, data_dir)
    means, baseline = used.agg(Summarizer.mean(F.col(fe.FEATURES_COL)), F.avg(TARGET)).first()
    new = _scored_openings(m, spark, data_dir)
    found = ex.linear_contributions(new, OPENINGS.id_col, mo.learner(m), means.toArray(), _names(m))
    return found.select("restaurant_id", "rank", "column_name", "contribution", F.lit(baseline).alias("baseline"), "prediction")


def _scored_openings(model, spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scorable new restaurant once, with its feature vector and prediction."""
    return mo.score(model, model_frame(openings(spark, data_dir).dropDuplicates([OPENINGS.id_col]), OPENINGS))


@tidied
def explain_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five columns that move the tuned boosted model's forecast of each new restaurant most,
    as exact Shapley values, and the sum of all others.

    Baseline plus contributions is the prediction.
    """
    m = tuned_model(spark, data_dir)
    return tr.tree_contributions(_scored_openings(m, spark, data_dir), OPENINGS.id_col, mo.learner(m), _names(m))


@tidied
def permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse the random forest predicts the test rows when the values of one source
    column are shuffled among them, for every column."""
    m = fitted_model(spark, data_dir, "random_forest")
    scored = _scored_test(m, spark, data_dir).where(~F.isnan(TARGET))
    return tr.permutation_importances(scored, TARGET, mo.learner(m), _names(m))


def _fitted_rows(model, spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows that a model learned from: labelled, with valid features."""
    return mo.score(model, training_rows(spark, data_dir).where(F.col(TARGET).isNotNull() & ~F.isnan(TARGET)))


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved regression models of this input with their settings, path and time.

    Models that are not saved yet are fitted first.  A scoring job pins a model by its path,
    see ``score_openings_with``; models of earlier inputs keep theirs.
    """
    linear = fitted_model(spark, data_dir, "linear_regression")
    for name in MODEL_ORDER[1:]:
        fitted_model(spark, data_dir, name)
    tuned = mo.learner(tuned_model(spark, data_dir))
    settings = {
        "linear_regression": {"reg_param": 0.01, "l1_ratio": 0.5},
        "decision_tree": {"max_depth": 10},
        "random_forest": {"max_depth": 10, "n_trees": 100, "subsample": 0.8},
        "gradient_boosted": {"max_depth": 8, "n_trees": 100, "step_size": 0.1, "subsample": 0.8},
        TUNED: {"max_depth": tuned.getMaxDepth(), "n_trees": tuned.getNumTrees, "step_size": 0.1, "subsample": 0.8},
    }
    n_train = _fitted_rows(linear, spark, data_dir).count()
    digest = input_fingerprint(spark, table_path(data_dir, "restaurants"))
    rows = []
    for name, given in settings.items():
        key = model_key(spark, data_dir, *((name, "v1") if name != TUNED else ("tuned_gbt_cv", _tuning_params(3, (6, 8), (50,)))))
        entry = registered(spark, key)
        path = entry.path if name != TUNED else f"{entry.path}/bestModel"
        rows.append((name, *[given.get(c) for c in ("max_depth", "n_trees", "step_size", "subsample", "reg_param", "l1_ratio")], n_train, digest, path, entry.saved_at))
    schema = """model string, max_depth int, n_trees int, step_size double, subsample double, reg_param double,
                l1_ratio double, n_train long, input_digest string, path string, saved_at timestamp_ntz"""
    return spark.createDataFrame(rows, schema).withColumn("saved_at", F.col("saved_at").cast("timestamp"))


def score_openings_with(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Score the new restaurants with the very model saved at ``path``, as the registry lists it."""
    return score_new_openings(PipelineModel.load(path), openings(spark, data_dir)).drop("model")


def _named_slots(spark, data_dir, name) -> DataFrame:
    m = fitted_model(spark, data_dir, name)
    layout = _layout(m)
    imp = ex.slot_importances(spark, mo.importances(m, len(layout)), layout)
    names = spark.createDataFrame([(s, c) for s, _b, c, _l, _w in layout], "slot int, column_name string")
    return imp.join(names, "slot").withColumn("name", F.col("column_name")).drop("column_name")


def slot_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 vector slots with the largest random-forest importance."""
    return ex.top_slots(_named_slots(spark, data_dir, "random_forest"), 25)


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest importances by feature, one-hot slots pooled as 'categorical'; top 20."""
    return ex.pooled_importances(_named_slots(spark, data_dir, "random_forest"), 20)


def gbt_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree (100 rounds) importances by feature, one-hot pooled; top 20."""
    return ex.pooled_importances(_named_slots(spark, data_dir, "gradient_boosted"), 20)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 numeric features with the largest absolute elastic-net coefficient."""
    return ex.top_coefficients(fit_linear(spark, data_dir), RESTAURANTS.numerics, 15)
