"""How far two tables differ, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import clean_number
from tabinsight.operators.profile import long_values
from tabinsight.operators.ranking import with_running_sums
from tabinsight.operators.segments import long_keys

SIDES = ("known", "new")


def _both(known: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of both tables; each counts 1 on its own side."""
    sides = [df.select("*", *[F.lit(int(s == side)).cast("long").alias(s) for s in SIDES]) for side, df in zip(SIDES, (known, new))]
    return sides[0].unionByName(sides[1])


def numeric_drift(known: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The two-sample Kolmogorov-Smirnov distance of each column: column_name, n_known, n_new,
    drift.

    Equal values are counted first.  The shares up to each value then come from running sums
    over sorted ranges of all columns at once, so no column is sorted in one task.  Null and NaN
    values do not count; without values on one side the distance is null.
    """
    values = long_values(_both(known, new), cols, keep=SIDES).withColumn("value", clean_number("value"))
    counts = values.where("value is not null").groupBy("pos", "value").agg(*[F.sum(s).alias(s) for s in SIDES])
    run = with_running_sums(counts, "value", "pos", SIDES)
    # A column's last running sums are its totals, and as many as its columns are few.
    totals = run.groupBy("pos").agg(*[F.max(f"run_{s}").alias(f"n_{s}") for s in SIDES])
    apart = F.abs(F.col("run_known") / F.nullif("n_known", F.lit(0)) - F.col("run_new") / F.nullif("n_new", F.lit(0)))
    found = run.join(F.broadcast(totals), "pos").groupBy("pos", "n_known", "n_new").agg(F.max(apart).alias("drift"))
    names = known.sparkSession.createDataFrame(list(enumerate(cols)), "pos int, column_name string")
    joined = names.join(found, "pos", "left")
    return joined.select("column_name", *[F.coalesce(f"n_{s}", F.lit(0)).alias(f"n_{s}") for s in SIDES], "drift")


def label_drift(known: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Half the summed differences between the shares of each label (column_name, n_known,
    n_new, drift), and unseen_share: the share of new values with a label that is not known."""
    labels = long_keys(_both(known, new), cols, keep=SIDES).where("key_value is not null")
    counts = labels.groupBy("key_name", "key_value").agg(*[F.sum(s).alias(s) for s in SIDES])
    totals = counts.groupBy("key_name").agg(*[F.sum(s).alias(f"n_{s}") for s in SIDES])
    shares = [F.col(s) / F.nullif(f"n_{s}", F.lit(0)) for s in SIDES]
    # ``totals`` has one row per column.
    found = counts.join(F.broadcast(totals), "key_name").groupBy("key_name", "n_known", "n_new").agg(
        (F.sum(F.abs(shares[0] - shares[1])) / 2).alias("drift"), F.sum(F.when(F.col("known") == 0, shares[1]).otherwise(0.0 * shares[1])).alias("unseen_share")
    )
    names = known.sparkSession.createDataFrame([(c,) for c in cols], "key_name string")
    joined = names.join(found, "key_name", "left")
    return joined.select(F.col("key_name").alias("column_name"), *[F.coalesce(f"n_{s}", F.lit(0)).alias(f"n_{s}") for s in SIDES], "drift", "unseen_share")
