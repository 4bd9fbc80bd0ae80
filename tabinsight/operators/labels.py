"""Merging the spelling variants of text labels."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabinsight.operators.segments import long_keys


def plain_form(label: str) -> Column:
    """What the variants of a label share: composed Unicode, lower case, single spaces."""
    # Defined here so that it is shipped to the executors by value.
    def plain(labels: pd.Series) -> pd.Series:
        import unicodedata

        return labels.map(lambda s: " ".join(unicodedata.normalize("NFC", s).lower().split()), na_action="ignore")

    return F.pandas_udf(plain, T.StringType())(F.col(label))


def spellings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, label, n_rows, conformed) for every distinct label of ``cols``.

    ``conformed`` is the most frequent variant of the label as stored; ties go to the
    first in code-point order.  Null labels are left out.
    """
    counts = long_keys(df, cols).where(F.col("key_value").isNotNull()).groupBy("key_name", "key_value")
    labels = counts.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("plain", plain_form("key_value"))
    best = labels.groupBy("key_name", "plain").agg(
        F.min(F.struct((-F.col("n_rows")).alias("order"), F.col("key_value").alias("conformed"))).alias("best")
    )
    return labels.join(best, ["key_name", "plain"]).select(
        F.col("key_name").alias("column_name"), F.col("key_value").alias("label"), "n_rows", "best.conformed"
    )


def conformed(df: DataFrame, merged: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` with each label of ``cols`` replaced as ``merged`` (see :func:`spellings`) says."""
    out = df
    for c in cols:
        names = merged.where(F.col("column_name") == c).select(F.col("label").alias(c), F.col("conformed").alias("_label"))
        out = out.join(names, c, "left").withColumn(c, F.col("_label")).drop("_label")
    return out.select(df.columns)
