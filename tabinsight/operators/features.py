"""Feature engineering: label indexes, one-hot layout, assembly, scaling and splits.

Model features follow one fixed layout: the one-hot blocks of the categoricals (a slot
per training label, most frequent first, ties by label; null and unseen labels are all
zeros), then the date features, then the numeric features.  The encoding stages are
standard MLlib ``StringIndexer`` / ``OneHotEncoder`` / ``VectorAssembler``, so fitted
pipelines can be saved, reloaded and applied to new rows anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabinsight.operators.ranking import rank_rows
from tabinsight.operators.segments import long_keys
from tabinsight.spec import TableSpec

FEATURES_COL = "features"


def _idx(c: str) -> str:
    return f"{c}_idx"


def _ohe(c: str) -> str:
    return f"{c}_ohe"


def label_indexes(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: each non-null training label's index by descending count (ties by
    label), plus a null-label row with index K (where null and unseen labels go).

    Returns (column_name, label, idx double, n_train).
    """
    counts = (
        long_keys(train, cols)
        .groupBy("key_name", "key_value")
        .agg(F.count(F.lit(1)).alias("n_train"))
    )
    labelled = counts.where(F.col("key_value").isNotNull())
    ranked = rank_rows(labelled, [F.col("n_train").desc(), F.col("key_value").asc()], within=["key_name"])
    ranked = ranked.select(
        F.col("key_name").alias("column_name"),
        F.col("key_value").alias("label"),
        (F.col("rank") - 1).cast("double").alias("idx"),
        "n_train",
    )
    sizes = labelled.groupBy("key_name").agg(F.count(F.lit(1)).alias("k"))
    nulls = counts.where(F.col("key_value").isNull()).select("key_name", F.col("n_train").alias("n_null"))
    cols_df = train.sparkSession.createDataFrame([(c,) for c in cols], "key_name string")
    null_rows = (
        cols_df.join(sizes, "key_name", "left")
        .join(nulls, "key_name", "left")
        .select(
            F.col("key_name").alias("column_name"),
            F.lit(None).cast("string").alias("label"),
            F.coalesce(F.col("k"), F.lit(0)).cast("double").alias("idx"),
            F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_train"),
        )
    )
    return ranked.unionByName(null_rows)


class NumericSlots(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Clears the one-hot attributes of the assembled vector, so tree learners treat every
    slot as a number and each split is a threshold (value <= t goes left)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(FEATURES_COL, F.col(FEATURES_COL).alias(FEATURES_COL, metadata={}))


def encoding_stages(spec: TableSpec, features_col: str = FEATURES_COL) -> list:
    """Index, one-hot encode and assemble; rows with a null or NaN input are skipped.

    The indexer sends null and unseen labels to index K; the encoder sees K + 1
    categories and drops the last, so those labels become all zeros and each block has
    exactly one slot per training label.
    """
    cats = list(spec.categoricals)
    indexer = StringIndexer(
        inputCols=cats,
        outputCols=[_idx(c) for c in cats],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[_idx(c) for c in cats], outputCols=[_ohe(c) for c in cats], dropLast=True, handleInvalid="error"
    )
    assembler = VectorAssembler(
        inputCols=[_ohe(c) for c in cats] + list(spec.date_features) + list(spec.numerics),
        outputCol=features_col,
        handleInvalid="skip",
    )
    return [indexer, encoder, assembler, NumericSlots()]


def fit_preprocessing(train: DataFrame, spec: TableSpec):
    """The encoding stages fitted on ``train`` (all training rows, labelled or not)."""
    from pyspark.ml import Pipeline

    return Pipeline(stages=encoding_stages(spec)).fit(train)


def label_filter(label: str) -> SQLTransformer:
    """Pipeline stage keeping rows with a label; dropped again when scoring new rows."""
    return SQLTransformer(statement=f"SELECT * FROM __THIS__ WHERE `{label}` IS NOT NULL")


def feature_layout(indexer_model, spec: TableSpec) -> list[tuple]:
    """(slot, block, column_name, label, block_width) for every slot of the assembled vector."""
    rows = []
    for col, labels in zip(spec.categoricals, indexer_model.labelsArray):
        for lab in labels:
            rows.append((col, col, lab, len(labels)))
    for c in spec.date_features:
        rows.append(("date", c, None, len(spec.date_features)))
    for c in spec.numerics:
        rows.append(("numeric", c, None, len(spec.numerics)))
    return [(i, *r) for i, r in enumerate(rows)]


LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.IntegerType()),
        T.StructField("block", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("block_width", T.IntegerType()),
    ]
)


def layout_frame(spark: SparkSession, layout: list[tuple]) -> DataFrame:
    """The layout as a DataFrame; its size is the vector width, not the data size."""
    return spark.createDataFrame(layout, LAYOUT_SCHEMA)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present and not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows where every column is present and not NaN, with each column replaced by its
    z-score (value - mean) / sample standard deviation over those rows (0 when the
    deviation is 0 or undefined).

    The 2 x len(cols) statistics come back as one row (bounded by the column count) and
    enter the projection as literals, which keeps the plan small for wide inputs.
    """
    cols = list(cols)
    clean = complete_rows(df, cols)
    stats = clean.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    zs = []
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if m is None or s is None or not s > 0:
            zs.append(F.lit(0.0).alias(c))
        else:
            zs.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
    return clean.select(*keep, *zs)
