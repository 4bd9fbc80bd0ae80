"""Regression learners as MLlib pipelines: encode, assemble, drop unlabelled rows, fit.

All learners are standard distributed MLlib estimators; the functions here only set
the defaults of the analysis and put the same encoding in front of each.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.linalg import SparseVector, Vectors
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.operators.features import FEATURES_COL, encoding_stages, label_filter
from tabinsight.spec import TableSpec

#: Training rows that one task takes at most; with 300 features they are about half a gigabyte.
MOST_ROWS = 200_000

#: The slots of the feature vector that a tree learner is given.
SPLIT_COL = "split_features"


def linear_regressor(label: str, max_iter: int = 100, reg: float = 0.01, l1_ratio: float = 0.5) -> LinearRegression:
    """Elastic net with an intercept and internal standardization."""
    return LinearRegression(
        featuresCol=FEATURES_COL, labelCol=label, maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio
    )


def tree_regressor(label: str, max_depth: int = 10, seed: int = 42) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol=FEATURES_COL, labelCol=label, maxDepth=max_depth, seed=seed)


def forest_regressor(
    label: str, trees: int = 100, max_depth: int = 10, subsample: float = 0.8, seed: int = 42
) -> RandomForestRegressor:
    """Bagged trees, a third of the features considered at each split."""
    return RandomForestRegressor(
        featuresCol=FEATURES_COL,
        labelCol=label,
        numTrees=trees,
        maxDepth=max_depth,
        subsamplingRate=subsample,
        seed=seed,
    )


def gbt_regressor(
    label: str, max_iter: int = 100, max_depth: int = 8, step: float = 0.1, subsample: float = 0.8, seed: int = 42
) -> GBTRegressor:
    """Gradient-boosted trees with squared loss."""
    return GBTRegressor(
        featuresCol=FEATURES_COL,
        labelCol=label,
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step,
        subsamplingRate=subsample,
        seed=seed,
    )


def regression_pipeline(spec: TableSpec, regressor) -> Pipeline:
    """Encoding stages, a stage dropping unlabelled rows, then the learner.

    Fitting it fits the encoding on the rows given (all training rows, labelled or
    not) and the learner on the labelled rows with valid features.
    """
    return Pipeline(stages=[*encoding_stages(spec), label_filter(spec.target), regressor])


def n_tasks(rows: int, cores: int) -> int:
    """In how many tasks to learn trees from so many rows: one a core, and more where a task
    would have over ``MOST_ROWS``.

    Every task sends the statistics of all nodes, whatever its rows, so few large tasks move
    less data than many small ones.
    """
    return max(cores, math.ceil(rows / MOST_ROWS), 1)


def encode(train: DataFrame, spec: TableSpec) -> tuple[PipelineModel, DataFrame]:
    """The encoding fitted on all rows given, and the feature vector and label of those that a
    learner can use."""
    encoding = Pipeline(stages=[*encoding_stages(spec), label_filter(spec.target)]).fit(train)
    return encoding, encoding.transform(train).select(FEATURES_COL, spec.target)


def split_slots(encoding: PipelineModel, rows: DataFrame, regressor) -> VectorSlicer:
    """A stage that keeps the slots of ``rows`` on which the tree learner can split.

    MLlib takes its split points from a random sample of the rows (10,000 by default), so a
    label that none of them has is never split on.  Yet it would cost every row a cell at every
    level of every tree, and there are more such labels the more rows there are.  The sample
    is drawn here as the learner draws it, so a tree over all slots is the same without them.
    Numbers, dates and each column's most frequent label are always kept.
    """
    session = rows.sparkSession
    n, wanted = rows.count(), max(regressor.getMaxBins() ** 2, 10_000)
    widths = [len(labels) for labels in indexer(encoding).labelsArray]
    first = {sum(widths[:i]) for i in range(len(widths))}
    sample = rows
    if n > wanted:
        seed = session._jvm.org.apache.spark.util.random.XORShiftRandom(regressor.getSeed()).nextInt()
        drawn = rows._jdf.toJavaRDD().sample(False, wanted / n, seed)
        sample = DataFrame(session._jsparkSession.createDataFrame(drawn, rows._jdf.schema()), session)
    # One row, as wide as the feature vector.
    used = sample.select(Summarizer.numNonZeros(F.col(FEATURES_COL))).first()[0].toArray()
    kept = [i for i, k in enumerate(used) if k or i in first or i >= sum(widths) or n <= wanted]
    return VectorSlicer(inputCol=FEATURES_COL, outputCol=SPLIT_COL, indices=kept)


def fit_encoded(encoding: PipelineModel, rows: DataFrame, regressor) -> PipelineModel:
    """The learner fitted on rows from :func:`encode`, behind their encoding."""
    if isinstance(regressor, LinearRegression):
        return PipelineModel([*encoding.stages, regressor.fit(rows)])
    slots = split_slots(encoding, rows, regressor)
    fitted = regressor.copy({regressor.featuresCol: SPLIT_COL}).fit(slots.transform(rows))
    return PipelineModel([*encoding.stages, slots, fitted])


def fit(train: DataFrame, spec: TableSpec, regressor) -> PipelineModel:
    """Fit :func:`regression_pipeline`.  Learners go over their rows many times, so the encoded
    rows are kept meanwhile, not read, moved and encoded again each time."""
    encoding, rows = encode(train, spec)
    rows = rows.persist()
    try:
        return fit_encoded(encoding, rows, regressor)
    finally:
        rows.unpersist()


def scoring_model(model: PipelineModel) -> PipelineModel:
    """The fitted pipeline without its label filter, for rows whose label is unknown."""
    return PipelineModel([s for s in model.stages if not isinstance(s, SQLTransformer)])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``prediction`` to every row with valid features (others are left out)."""
    return scoring_model(model).transform(df)


def learner(model: PipelineModel):
    """The fitted regressor at the end of a pipeline."""
    return model.stages[-1]


def learned_slots(model: PipelineModel, width: int) -> list[int]:
    """Which of the ``width`` slots of the feature vector the learner was given, in its order."""
    given = model.stages[-2]
    return list(given.getIndices()) if isinstance(given, VectorSlicer) else list(range(width))


def importances(model: PipelineModel, width: int) -> SparseVector:
    """A tree learner's importance of every slot of the feature vector."""
    found = learner(model).featureImportances.toArray()
    return Vectors.sparse(width, dict(zip(learned_slots(model, width), found.tolist())))


def indexer(model: PipelineModel):
    """The fitted label indexer at the start of a pipeline."""
    return model.stages[0]


def train_and_evaluate(regressor, train: DataFrame, test: DataFrame, spec: TableSpec):
    """Fit the encoding and ``regressor`` on ``train``, score the labelled rows of ``test``
    and measure them.

    Returns (fitted pipeline, scored test rows, one-row metrics with n_scored, rmse, mae
    and r2).  Test rows with an invalid feature are not scored; n_scored says how many were.
    """
    from tabinsight.operators.evaluation import regression_metrics

    model = fit(train, spec, regressor)
    scored = score(model, test.where(test[spec.target].isNotNull()))
    return model, scored, regression_metrics(scored, spec.target)
