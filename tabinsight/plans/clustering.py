"""Clustering and projection jobs on the features most correlated with revenue, and on
the shared embedding vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.functions.numeric import round_measure
from tabinsight.operators import clustering as cl
from tabinsight.plans.correlation import strongest_features, top_features_sql
from tabinsight.operators.features import standardize
from tabinsight.plans.model_store import load_or_fit
from tabinsight.plans.tables import embeddings, restaurants
from tabinsight.spec import RESTAURANTS

TARGET = RESTAURANTS.target
N_CHOSEN = 20
EMBED_DIM = 64


def chosen_features(spark: SparkSession, data_dir: str, k: int = N_CHOSEN) -> list[str]:
    return strongest_features(spark, data_dir, k)


def standardized_rows(spark: SparkSession, data_dir: str, require_target: bool = False):
    """(rows with the chosen features as z-scores, chosen names).  Rows need all chosen
    features present and not NaN (and a revenue when ``require_target``)."""
    chosen = chosen_features(spark, data_dir)
    df = restaurants(spark, data_dir).select("restaurant_id", TARGET, *chosen)
    if require_target:
        df = df.where(F.col(TARGET).isNotNull())
    return standardize(df, chosen, keep=["restaurant_id", TARGET]), chosen


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the twenty features most correlated with revenue, long form."""
    z, chosen = standardized_rows(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("z")) for c in chosen])
    return z.select("restaurant_id", F.inline(pairs))


def _clustered(spark: SparkSession, data_dir: str, require_target: bool, k: int = 3) -> DataFrame:
    z, chosen = standardized_rows(spark, data_dir, require_target)
    vectors = cl.assemble(z, chosen)
    model = load_or_fit(
        spark,
        data_dir,
        "kmeans_top20",
        f"k={k};seed=42;target={require_target}",
        lambda: cl.fit_kmeans(vectors, k),
        loader=KMeansModel.load,
    )
    return cl.assign_clusters(model, vectors), chosen


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means clusters of the restaurants on the standardized top-20 features."""
    clustered, _ = _clustered(spark, data_dir, False)
    return clustered.select("restaurant_id", "cluster")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and rounded revenue statistics per k-means cluster."""
    clustered, _ = _clustered(spark, data_dir, False)
    t = F.col(TARGET)
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        round_measure(F.avg(t)).alias("avg_revenue"),
        round_measure(F.stddev_samp(t)).alias("std_revenue"),
        round_measure(F.min(t)).alias("min_revenue"),
        round_measure(F.max(t)).alias("max_revenue"),
    )


def _projected(spark: SparkSession, data_dir: str, require_target: bool):
    clustered, chosen = _clustered(spark, data_dir, require_target)
    z, _ = standardized_rows(spark, data_dir, require_target)
    comps, shares = cl.fit_pca(cl.assemble(z, chosen), 2)
    return clustered, chosen, comps, shares


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's scores on the first two principal components of the
    standardized top-20 features, with revenue and cluster."""
    clustered, chosen, comps, _ = _projected(spark, data_dir, False)
    return clustered.select("restaurant_id", TARGET, "cluster", *cl.projections(chosen, comps, ["pc1", "pc2"]))


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalue and share of total variance of the first two components."""
    z, chosen = standardized_rows(spark, data_dir)
    _comps, shares = cl.fit_pca(cl.assemble(z, chosen), 2)
    # The trace of the covariance matrix is the sum of the columns' variances.
    trace = z.agg(sum(F.coalesce(F.var_samp(c), F.lit(0.0)) for c in chosen).alias("trace"))
    rows = spark.createDataFrame([(i + 1, s) for i, s in enumerate(shares)], "component int, share double")
    return rows.withColumn("_k", F.lit(0)).join(F.broadcast(trace.withColumn("_k", F.lit(0))), "_k").select(
        "component", (F.col("share") * F.col("trace")).alias("eigenvalue"), "share"
    )


def correlation_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by correlation, cluster the labelled rows on the top 20 standardized
    features into three clusters and project them on two principal components."""
    clustered, chosen, comps, _ = _projected(spark, data_dir, True)
    return clustered.select("restaurant_id", TARGET, "cluster", *cl.projections(chosen, comps, ["pc1", "pc2"]))


def _valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    e = F.col("embedding")
    ok = e.isNotNull() & (F.size(e) == EMBED_DIM) & ~F.exists(e, lambda x: x.isNull())
    return embeddings(spark, data_dir).where(ok).select("vec_id", e.cast("array<double>").alias("embedding"))


def embedding_kmeans(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten k-means clusters of the embedding vectors, on raw values."""
    vec = _valid_embeddings(spark, data_dir).withColumn(cl.VECTOR_COL, array_to_vector("embedding"))
    model = load_or_fit(
        spark, data_dir, "kmeans_embeddings", f"k={k};seed=42", lambda: cl.fit_kmeans(vec, k),
        loader=KMeansModel.load, tables=("embeddings",),
    )
    return cl.assign_clusters(model, vec).select("vec_id", "cluster")


def embedding_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding vectors projected on their first two principal components (centred,
    unscaled), with each component's share of total variance."""
    emb = _valid_embeddings(spark, data_dir)
    vec = emb.withColumn("_raw", array_to_vector("embedding"))
    scaler = StandardScaler(withMean=True, withStd=False, inputCol="_raw", outputCol=cl.VECTOR_COL).fit(vec)
    means = scaler.mean.toArray().tolist()
    comps, shares = cl.fit_pca(scaler.transform(vec), 2)
    return emb.select(
        "vec_id",
        *cl.array_projections(F.col("embedding"), means, comps, ["pc1", "pc2"]),
        F.lit(shares[0]).alias("share1"),
        F.lit(shares[1]).alias("share2"),
    )


# Rows used are those whose 20 chosen features are all present and not NaN; copies of a
# restaurant are identical, so validity is decided per restaurant_id.
STANDARDIZE_FEATURES_SQL = f"""
{top_features_sql(N_CHOSEN)},
c AS (SELECT u.restaurant_id, u.feature, u.x FROM u JOIN top USING (feature)),
ok AS (SELECT restaurant_id FROM c GROUP BY restaurant_id HAVING count(x) = count(*)),
v AS (SELECT c.* FROM c JOIN ok USING (restaurant_id)),
m AS (SELECT feature, avg(x) AS mu, stddev_samp(x) AS sd FROM v GROUP BY feature)
SELECT restaurant_id, feature, CASE WHEN sd > 0 THEN (x - mu) / sd ELSE 0.0 END AS z FROM v JOIN m USING (feature)
"""
