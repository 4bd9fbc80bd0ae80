"""Ranges of a key's order as a column of the data."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_buckets(df: DataFrame, key: str, n: int, name: str = "bucket") -> DataFrame:
    """Add ``name``: the range of ``key`` a row falls in, of about ``n`` equally full ranges.

    A larger key is never in a lower range, and equal keys share one.  The bounds are
    approximate quantiles (n numbers on Spark's driver); the range depends on the key
    alone, so any later read of the rows gives the same ranges.
    """
    key_value = F.col(key).cast("double")
    shares = [i / n for i in range(1, n)] or [0.5]
    bounds = df.agg(F.percentile_approx(key_value, shares, 20 * n)).first()[0] or [0.0]
    splits = [float("-inf"), *sorted({b for b in bounds if abs(b) != float("inf")}), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="_range_key", outputCol="_range")
    found = cut.transform(df.withColumn("_range_key", key_value))
    return found.withColumn(name, F.col("_range").cast("long")).drop("_range", "_range_key")
