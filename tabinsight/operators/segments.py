"""Segment operators: target statistics per category, per combination and per cohort.

Labels are compared exactly as stored and a null label is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import round_measure
from tabinsight.operators.ranking import join_keys, rank_rows, top_k
from tabinsight.session import written_once


def long_keys(df: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(key_name, key_value, keep...) with one row per input row and key.

    Grouping this by (key_name, key_value) gives the per-key statistics of all keys in a
    single scan and a single shuffle, like a grouping set with one set per key, but a
    null label of one key can never be confused with the rows of another key.
    """
    pairs = F.array(
        *[F.struct(F.lit(k).alias("key_name"), F.col(k).cast("string").alias("key_value")) for k in keys]
    )
    return df.select(F.inline(pairs), *keep)


def target_stats(target: str, scale: int | None = None) -> list[Column]:
    """n (all rows), then mean, sample deviation, min and max of the non-null target."""
    t = F.col(target)
    return [
        F.count(F.lit(1)).alias("n"),
        round_measure(F.avg(t), scale).alias("avg_revenue"),
        round_measure(F.stddev_samp(t), scale).alias("std_revenue"),
        round_measure(F.min(t), scale).alias("min_revenue"),
        round_measure(F.max(t), scale).alias("max_revenue"),
    ]


def group_profile(df: DataFrame, keys: Sequence[str], target: str, scale: int | None = 2) -> DataFrame:
    """Per key and label: row count and rounded mean, deviation, min and max of the
    target, ranked within each key by mean descending (nulls last), then label (null first)."""
    stats = long_keys(df, keys, keep=[target]).groupBy("key_name", "key_value").agg(*target_stats(target, scale))
    order = [F.col("avg_revenue").desc_nulls_last(), F.col("key_value").asc_nulls_first()]
    return rank_rows(stats, order, within=["key_name"])


def group_means(df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Unrounded mean of the target and row count for each label of each key, in one pass."""
    return (
        long_keys(df, keys, keep=[target])
        .groupBy("key_name", "key_value")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("avg_revenue"))
    )


def cohort_means(df: DataFrame, year_col: str, target: str) -> DataFrame:
    """Mean target and row count per cohort year (null dates form their own cohort)."""
    return df.groupBy(year_col).agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("avg_revenue"))


def segment_means(df: DataFrame, keys: Sequence[str], target: str, scale: int | None = 2) -> DataFrame:
    """Row count and rounded mean per combination of keys, ranked by mean descending
    (nulls last), then by the keys ascending (nulls first)."""
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), round_measure(F.avg(target), scale).alias("avg_revenue"))
    order = [F.col("avg_revenue").desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]
    return rank_rows(stats, order)


def pivot_means(
    df: DataFrame, index: str, columns: str, target: str, values: Sequence[str] | None = None, scale: int | None = 2
) -> DataFrame:
    """Matrix of mean target with one row per ``index`` label (null included) and one
    column per ``columns`` label; absent pairs stay null.  Listing the labels avoids the
    extra job Spark runs to discover them (and bounds the width)."""
    grouped = df.groupBy(index)
    pivoted = grouped.pivot(columns, list(values)) if values is not None else grouped.pivot(columns)
    return pivoted.agg(round_measure(F.avg(target), scale))


def rank_groups(df: DataFrame, key: str, target: str, descending: bool = True) -> DataFrame:
    """Labels of one key ranked by unrounded mean target descending (nulls last), then
    label ascending (null first); with ``descending=False`` ranked by label ascending.
    Every label gets a distinct rank."""
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("avg_revenue"))
    if descending:
        order = [F.col("avg_revenue").desc_nulls_last(), F.col(key).asc_nulls_first()]
    else:
        order = [F.col(key).asc_nulls_first()]
    return rank_rows(stats, order)


def _segment_order(keys: Sequence[str], measure: str = "avg_revenue") -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def top_segments(df: DataFrame, keys: Sequence[str], target: str, k: int = 10, scale: int | None = 2) -> DataFrame:
    """The k combinations of keys with the highest rounded mean target, with counts."""
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), round_measure(F.avg(target), scale).alias("avg_revenue"))
    return top_k(stats, _segment_order(keys), k).select("rank", *keys, "n", "avg_revenue")


def best_segment(df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """The single combination with the highest unrounded mean target (any size can win);
    no row when no group has a target value."""
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("avg_revenue"))
    return stats.where(F.col("avg_revenue").isNotNull()).orderBy(*_segment_order(keys)).limit(1)


def segment_report(df: DataFrame, keys: Sequence[str], target: str, k: int = 10, scale: int | None = 2) -> DataFrame:
    """The k best combinations by rounded mean, flagging the single best by unrounded mean."""
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("_avg")).withColumn(
        "avg_revenue", round_measure(F.col("_avg"), scale)
    )
    top = top_k(stats, _segment_order(keys), k)
    best = stats.where(F.col("_avg").isNotNull()).orderBy(*_segment_order(keys, "_avg")).limit(1)
    best = best.select(*keys, F.lit(True).alias("is_best"))
    # ``best`` has at most one row.
    out = join_keys(top, F.broadcast(best), keys, "left")
    return out.select("rank", *keys, "n", "avg_revenue", F.coalesce(F.col("is_best"), F.lit(False)).alias("is_best"))


def shrunken_means(df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Segment means drawn towards the overall mean, more so the fewer rows speak for them.

    Returns keys, n, avg_revenue, weight and shrunken_mean for segments with values.  The weight
    of a segment's own mean compares how much segments differ from each other with how much
    rows differ within them, both estimated from all rows.  Null and NaN values are left out.
    """
    values = df.where(F.col(target).isNotNull() & ~F.isnan(target))
    t = F.col(target)
    found = values.groupBy(*keys).agg(F.count("*").alias("n"), F.avg(t).alias("avg_revenue"), (F.var_pop(t) * F.count("*")).alias("spread"))
    found = written_once(found, "segments")
    n, m = F.col("n"), F.col("avg_revenue")
    total, k, overall, sizes, spread = found.agg(F.sum("n"), F.count("*"), F.sum(n * m) / F.sum("n"), F.sum(n * n) / F.sum("n"), F.sum("spread")).first()
    within = between = 0.0
    if k > 1 and total > k:
        within = spread / (total - k)
        apart = found.agg(F.sum(n * (m - overall) * (m - overall))).first()[0]
        between = max(0.0, (apart - (k - 1) * within) / (total - sizes))
    weight = F.lit(between) / (between + within / n) if between > 0 else F.lit(0.0)
    return found.select(*keys, "n", m, weight.alias("weight"), (F.lit(overall) + weight * (m - F.lit(overall))).alias("shrunken_mean"))
