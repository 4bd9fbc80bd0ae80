"""K-means clustering and principal components on MLlib, with stable numbering and signs.

MLlib numbers clusters and signs components arbitrarily; here clusters are numbered
by size (largest first, ties by the smaller centre) and each component is signed so
its largest-magnitude loading is positive, so results are comparable across runs.
Projections are plain column arithmetic, evaluated inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTOR_COL = "_vec"


def assemble(df: DataFrame, cols: Sequence[str], out: str = VECTOR_COL) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def fit_kmeans(
    vectors: DataFrame, k: int, seed: int = 42, max_iter: int = 300, tol: float = 1e-6, vec_col: str = VECTOR_COL
) -> KMeansModel:
    """K-means (k-means|| start, Euclidean distance) on a vector column, run until the
    centres stand still.

    The vectors are cached for the iterations of the fit and released afterwards.
    """
    cached = vectors.persist()
    try:
        return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=vec_col, predictionCol="_raw_cluster").fit(
            cached
        )
    finally:
        cached.unpersist()


def stable_cluster(model: KMeansModel, vectors: DataFrame, vec_col: str = VECTOR_COL) -> Column:
    """The model's cluster renumbered by size descending, ties by the smaller centre.

    Sizes are one count per cluster (k rows); the renumbering is a literal map.
    """
    sizes = {
        r["_raw_cluster"]: r["n"]
        for r in model.transform(vectors).groupBy("_raw_cluster").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    centers = model.clusterCenters()
    order = sorted(range(len(centers)), key=lambda c: (-sizes.get(c, 0), tuple(centers[c])))
    mapping = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return mapping[F.col("_raw_cluster")]


def assign_clusters(model: KMeansModel, vectors: DataFrame, vec_col: str = VECTOR_COL) -> DataFrame:
    """Rows with a stable ``cluster`` column (the vector column is dropped)."""
    renumber = stable_cluster(model, vectors, vec_col)
    return model.transform(vectors).withColumn("cluster", renumber.cast("int")).drop("_raw_cluster", vec_col)


def fit_pca(vectors: DataFrame, k: int, vec_col: str = VECTOR_COL):
    """Top-k principal axes of a (centred) vector column: (components d x k, shares of
    the total variance).  The covariance is aggregated on the cluster; only the d x d
    matrix is decomposed on the driver."""
    model = PCA(k=k, inputCol=vec_col, outputCol="_pcs").fit(vectors)
    comps = model.pc.toArray().copy()
    for j in range(comps.shape[1]):
        i = int(np.argmax(np.abs(comps[:, j])))
        if comps[i, j] < 0:
            comps[:, j] = -comps[:, j]
    return comps, [float(v) for v in model.explainedVariance.toArray()]


def projections(cols: Sequence[str], comps: np.ndarray, names: Sequence[str]) -> list[Column]:
    """Dot products of the row's columns with each component, as arithmetic columns."""
    out = []
    for j, name in enumerate(names):
        expr = None
        for i, c in enumerate(cols):
            term = F.col(c) * F.lit(float(comps[i, j]))
            expr = term if expr is None else expr + term
        out.append(expr.alias(name))
    return out


def array_projections(arr: Column, means: Sequence[float], comps: np.ndarray, names: Sequence[str]) -> list[Column]:
    """Dot products of (array - means) with each component, using array functions."""
    out = []
    for j, name in enumerate(names):
        w = F.array(*[F.lit(float(comps[i, j])) for i in range(comps.shape[0])])
        shift = float(np.dot(np.asarray(means), comps[:, j]))
        dot = F.aggregate(F.zip_with(arr, w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        out.append((dot - F.lit(shift)).alias(name))
    return out
