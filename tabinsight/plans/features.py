"""Feature jobs: validity, label indexes, one-hot slots, assembled vectors and splits."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.functions.hashing import hash_bucket
from tabinsight.functions.numeric import clean_number
from tabinsight.operators import features as fe
from tabinsight.operators import models as mo
from tabinsight.operators.quality import row_fingerprint
from tabinsight.plans.tables import (
    BUCKET_SQL,
    TRAIN_PERCENT,
    TRAIN_SALT,
    openings,
    restaurants,
    with_date_features,
    with_split,
)
from tabinsight.session import fresh_dir, work_dir
from tabinsight.spec import OPENINGS, RESTAURANTS

TARGET = RESTAURANTS.target
KEYS = RESTAURANTS.categoricals


def valid_row(spec=RESTAURANTS, with_target: bool = True):
    """Target (optional) and every numeric feature present and not NaN."""
    cols = ([spec.target] if with_target and spec.target else []) + list(spec.numerics)
    cond = F.lit(True)
    for c in cols:
        cond = cond & clean_number(c).isNotNull()
    return cond


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep labelled rows usable for regression; the kept rows are also written whole
    (all stored columns) to the work folder, and their first six columns returned."""
    df = restaurants(spark, data_dir)
    kept = df.where(valid_row())
    out = fresh_dir(f"{work_dir(spark)}/valid_restaurants")
    kept.write.parquet(out)
    return spark.read.parquet(out).select(*df.columns[:6])


def model_frame(raw: DataFrame, spec=RESTAURANTS) -> DataFrame:
    """Raw rows with parsed date features, ready for the encoding pipeline."""
    return with_date_features(raw, spec).drop("open_text")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All training-split rows (labelled or not) with date features."""
    return model_frame(with_split(restaurants(spark, data_dir))).where(F.col("split") == "train")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_frame(with_split(restaurants(spark, data_dir))).where(F.col("split") == "test")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split from the id's hash: stable under repartitioning; copies of a
    restaurant land on the same side."""
    return with_split(restaurants(spark, data_dir).select("restaurant_id")).select("restaurant_id", "bucket", "split")


def split_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split for a table without a key: a row's side follows from all its other values,
    so rows that are equal in them land on the same side."""
    df = restaurants(spark, data_dir)
    content = row_fingerprint([c for c in df.columns if c != RESTAURANTS.id_col])
    train = hash_bucket(content, TRAIN_SALT) < TRAIN_PERCENT
    return df.select(RESTAURANTS.id_col, F.when(train, "train").otherwise("test").alias("split"))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, test and total row counts of the split, in one aggregate."""
    s = with_split(restaurants(spark, data_dir).select("restaurant_id"))
    return s.agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("n_test"),
        F.count(F.lit(1)).alias("n_total"),
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label indexes of city, brand and type fitted on the training rows."""
    train = with_split(restaurants(spark, data_dir).select("restaurant_id", *KEYS)).where(F.col("split") == "train")
    return fe.label_indexes(train, KEYS)


def fitted_encoding(spark: SparkSession, data_dir: str):
    """Encoding stages fitted on all training rows (labelled or not)."""
    from tabinsight.plans.model_store import load_or_fit

    return load_or_fit(
        spark, data_dir, "encoding", "v1", lambda: fe.fit_preprocessing(training_rows(spark, data_dir), RESTAURANTS)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, brand and type slots of each opening, learned on training restaurants;
    null and unseen labels get no slot."""
    enc = fitted_encoding(spark, data_dir)
    labels = mo.indexer(enc).labelsArray
    spark_labels = spark.createDataFrame(
        [(c, lab, i, len(ls)) for c, ls in zip(KEYS, labels) for i, lab in enumerate(ls)],
        "column_name string, label string, slot int, n_slots int",
    )
    sizes = spark.createDataFrame([(c, len(ls)) for c, ls in zip(KEYS, labels)], "column_name string, k int")
    lk = openings(spark, data_dir).select(
        "restaurant_id",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in KEYS])),
    )
    # The sizes have one row per column; labels grow with the data, so Spark chooses how to join them.
    j = lk.join(spark_labels, ["column_name", "label"], "left").join(F.broadcast(sizes), "column_name")
    return j.select("restaurant_id", "column_name", "label", "slot", F.col("k").alias("n_slots"))


def _vectors(model, df: DataFrame, keep) -> DataFrame:
    return mo.score(model, df).select(*keep, vector_to_array(F.col(fe.FEATURES_COL)).alias("features"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable labelled row's feature vector in the fixed layout, as an array."""
    enc = fitted_encoding(spark, data_dir)
    rows = model_frame(restaurants(spark, data_dir)).where(F.col(TARGET).isNotNull())
    return _vectors(enc, rows, ["restaurant_id", TARGET])


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training encoding applied to new openings; openings with an invalid date or
    feature get no vector."""
    enc = fitted_encoding(spark, data_dir)
    return _vectors(enc, model_frame(openings(spark, data_dir), OPENINGS), ["restaurant_id"])


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source column and label of every slot of the assembled vector, with block widths."""
    enc = fitted_encoding(spark, data_dir)
    return fe.layout_frame(spark, fe.feature_layout(mo.indexer(enc), RESTAURANTS))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT restaurant_id, {BUCKET_SQL} AS bucket, CASE WHEN {BUCKET_SQL} < 80 THEN 'train' ELSE 'test' END AS split
FROM restaurants
"""

SPLIT_SIZES_SQL = f"""
SELECT count(*) FILTER (WHERE {BUCKET_SQL} < 80) AS n_train, count(*) FILTER (WHERE {BUCKET_SQL} >= 80) AS n_test,
       count(*) AS n_total FROM restaurants
"""

_TRAIN_LONG = f"""SELECT 'city' AS column_name, city AS label FROM restaurants WHERE {BUCKET_SQL} < 80
UNION ALL SELECT 'brand', brand FROM restaurants WHERE {BUCKET_SQL} < 80
UNION ALL SELECT 'type', type FROM restaurants WHERE {BUCKET_SQL} < 80"""

INDEX_CATEGORIES_SQL = f"""
WITH c AS (SELECT column_name, label, count(*) AS n_train FROM ({_TRAIN_LONG}) GROUP BY ALL),
l AS (SELECT column_name, label, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_train DESC, label) - 1
             AS DOUBLE) AS idx, n_train FROM c WHERE label IS NOT NULL),
k AS (SELECT column_name, count(*) AS k FROM l GROUP BY column_name),
cols AS (SELECT unnest(['city', 'brand', 'type']) AS column_name)
SELECT * FROM l
UNION ALL
SELECT cols.column_name, NULL, CAST(coalesce(k.k, 0) AS DOUBLE),
       coalesce((SELECT n_train FROM c WHERE c.column_name = cols.column_name AND c.label IS NULL), 0)
FROM cols LEFT JOIN k ON k.column_name = cols.column_name
"""

_LABEL_SLOTS = f"""WITH c AS (SELECT column_name, label, count(*) AS n FROM ({_TRAIN_LONG}) WHERE label IS NOT NULL GROUP BY ALL),
l AS (SELECT column_name, label, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label) - 1 AS INTEGER)
             AS slot, CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS n_slots FROM c)"""

ONE_HOT_ENCODE_SQL = f"""
{_LABEL_SLOTS},
k AS (SELECT DISTINCT column_name, n_slots FROM l),
o AS (SELECT restaurant_id, 'city' AS column_name, city AS label FROM openings
      UNION ALL SELECT restaurant_id, 'brand', brand FROM openings
      UNION ALL SELECT restaurant_id, 'type', type FROM openings)
SELECT o.restaurant_id, o.column_name, o.label, l.slot, k.n_slots
FROM o LEFT JOIN l ON o.column_name = l.column_name AND o.label = l.label JOIN k ON k.column_name = o.column_name
"""

FEATURE_LAYOUT_SQL = f"""
{_LABEL_SLOTS},
s AS (SELECT CASE column_name WHEN 'city' THEN 0 WHEN 'brand' THEN 1 ELSE 2 END AS b, slot AS i, column_name AS block,
             column_name, label, n_slots AS block_width FROM l
      UNION ALL SELECT 3, unnest([0, 1, 2]), 'date', unnest(['open_year', 'open_month', 'days_open']), NULL, 3
      UNION ALL SELECT 4, i - 1, 'numeric', 'x' || i, NULL, 200 FROM range(1, 201) t(i))
SELECT CAST(row_number() OVER (ORDER BY b, i) - 1 AS INTEGER) AS slot, block, column_name, label, block_width FROM s
"""

# NaN is tested on the text form: DuckDB folds isnan() on a Parquet column to false when
# the file's statistics show no NaN, which they do not record.
_VALID_FEATURES_SQL = " AND ".join(
    f"{c} IS NOT NULL AND lower(CAST({c} AS VARCHAR)) <> 'nan'" for c in RESTAURANTS.numerics
)

DROP_INVALID_ROWS_SQL = f"""
SELECT restaurant_id, revenue, city, brand, type, open_date FROM restaurants
WHERE revenue IS NOT NULL AND lower(CAST(revenue AS VARCHAR)) <> 'nan' AND {_VALID_FEATURES_SQL}
"""
