"""Distribution operators: summaries, moments, quantiles, histograms and box plots.

Wide inputs are turned into long form (column position, value) with one generator,
so any number of columns is profiled in a single scan and a single small shuffle of
per-column partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import clean_number
from tabinsight.operators.ranking import join_keys, with_positions


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """(keep..., pos, column_name, value) with one row per input row and column.

    Values are cast to double; NaN is kept (callers decide how to treat it).
    """
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).cast("double").alias(value))
            for i, c in enumerate(cols)
        ]
    )
    return df.select(*keep, F.inline(pairs))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, typed.

    Nulls are ignored; the standard deviation of fewer than two values is null.
    """
    lv = long_values(df, cols)
    return (
        lv.groupBy("pos", "column_name")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .select("column_name", "n", "mean", "stddev", "min", "max")
    )


def distribution_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: values used (null and NaN left out), NaN count, mean, sample standard
    deviation, extremes, population skewness and population excess kurtosis."""
    lv = long_values(df, cols, value="raw").select(
        "pos", "column_name", F.isnan("raw").alias("is_nan"), clean_number("raw").alias("v")
    )
    return (
        lv.groupBy("pos", "column_name")
        .agg(
            F.count("v").alias("n"),
            F.count_if(F.col("is_nan")).alias("n_nan"),
            F.avg("v").alias("mean"),
            F.stddev_samp("v").alias("stddev"),
            F.min("v").alias("min"),
            F.max("v").alias("max"),
            F.skewness("v").alias("skewness"),
            F.kurtosis("v").alias("kurtosis"),
        )
        .select(
            "column_name",
            "n",
            F.col("n_nan").cast("bigint").alias("n_nan"),
            "mean",
            "stddev",
            "min",
            "max",
            "skewness",
            "kurtosis",
        )
    )


def quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10000,
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate quantiles per column (and per ``by`` group): each an observed value
    whose rank is within n/accuracy of ceil(p*n).  One mergeable sketch per column and
    group, so the work is map-side and never gathers a group's values in one place.

    Returns (by..., column_name, p, value, n).
    """
    lv = long_values(df, cols, keep=by, value="raw").withColumn("v", clean_number("raw"))
    agg = lv.groupBy(*by, "pos", "column_name").agg(
        F.percentile_approx("v", list(probs), accuracy).alias("qs"), F.count("v").alias("n")
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(
        *by, "column_name", F.posexplode(ps).alias("i", "p"), "qs", "n"
    ).select(*by, "column_name", "p", F.col("qs")[F.col("i")].alias("value"), "n")


def exact_quantiles(
    df: DataFrame, value_col: str, probs: Sequence[float] = (0.25, 0.5, 0.75), by: Sequence[str] = ()
) -> DataFrame:
    """Exact quantiles with linear interpolation at position p*(n-1) of the sorted values.

    The values are sorted once globally (a hot group spreads over many partitions), and
    only the two order statistics around each position are kept before aggregating, so
    no task holds a whole group.  Returns (by..., n, q_<i>...) with one column per
    probability, ``q_0`` for the first.  Nulls and NaN are left out.
    """
    vals = df.select(*by, clean_number(value_col).alias("_v")).where(F.col("_v").isNotNull())
    placed = with_positions(vals, [F.col("_v").asc()], within=by, pos_col="_pos", size_col="_n")
    wanted = None
    aggs = [F.max("_n").alias("n")]
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        hit = (F.col("_pos") == lo) | (F.col("_pos") == hi)
        wanted = hit if wanted is None else wanted | hit
        aggs += [
            F.max(F.when(F.col("_pos") == lo, F.col("_v"))).alias(f"_lo{i}"),
            F.max(F.when(F.col("_pos") == hi, F.col("_v"))).alias(f"_hi{i}"),
            F.max(h).alias(f"_h{i}"),
        ]
    picked = placed.where(wanted).groupBy(*by).agg(*aggs)
    outs = []
    for i, _ in enumerate(probs):
        lo_v, hi_v, h = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_h{i}")
        outs.append((lo_v + (h - F.floor(h)) * (hi_v - lo_v)).alias(f"q_{i}"))
    return picked.select(*by, F.col("n").cast("bigint").alias("n"), *outs)


def _fences(q: DataFrame, whis: float) -> DataFrame:
    iqr = F.col("q_2") - F.col("q_0")
    return q.withColumn("iqr", iqr).withColumn("lower_fence", F.col("q_0") - whis * iqr).withColumn(
        "upper_fence", F.col("q_2") + whis * iqr
    )


def box_stats(df: DataFrame, value_col: str, by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Box-plot statistics per ``by`` group (or overall): interpolated quartiles, fences at
    ``whis`` IQR, whisker ends (the most extreme values inside the fences) and the number
    of values below and above the fences.

    Returns (by..., n, q1, median, q3, iqr, lower_fence, upper_fence, lower_whisker,
    upper_whisker, n_low, n_high).
    """
    by = list(by)
    q = _fences(exact_quantiles(df, value_col, (0.25, 0.5, 0.75), by), whis)
    vals = df.select(*by, clean_number(value_col).alias("_v")).where(F.col("_v").isNotNull())
    if by:
        # One row per group; Spark's adaptive execution broadcasts it when it is small
        # and splits a hot group's partition when it is not.
        joined = join_keys(vals, q.select(*by, "lower_fence", "upper_fence"), by)
    else:
        f = q.select(F.lit(0).alias("_k"), "lower_fence", "upper_fence")
        # A single row: broadcasting it is always safe.
        joined = vals.withColumn("_k", F.lit(0)).join(F.broadcast(f), "_k")
    inside = (F.col("_v") >= F.col("lower_fence")) & (F.col("_v") <= F.col("upper_fence"))
    w = joined.groupBy(*by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.count_if(F.col("_v") < F.col("lower_fence")).cast("bigint").alias("n_low"),
        F.count_if(F.col("_v") > F.col("upper_fence")).cast("bigint").alias("n_high"),
    )
    cols = [
        "n",
        F.col("q_0").alias("q1"),
        F.col("q_1").alias("median"),
        F.col("q_2").alias("q3"),
        "iqr",
        "lower_fence",
        "upper_fence",
        "lower_whisker",
        "upper_whisker",
        "n_low",
        "n_high",
    ]
    if by:
        out = join_keys(q, w, by).select(*by, *cols)
    else:
        out = q.withColumn("_k", F.lit(0)).join(F.broadcast(w.withColumn("_k", F.lit(0))), "_k").select(*cols)
    return out


def box_outliers(df: DataFrame, value_col: str, by: Sequence[str], keep: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Rows whose value lies outside their group's box-plot fences, with the side and fences."""
    by = list(by)
    q = _fences(exact_quantiles(df, value_col, (0.25, 0.5, 0.75), by), whis).select(
        *by, "lower_fence", "upper_fence"
    )
    rows = df.select(*dict.fromkeys([*keep, *by, value_col])).where(clean_number(value_col).isNotNull())
    j = join_keys(rows, q, by)
    v = F.col(value_col)
    side = F.when(v < F.col("lower_fence"), F.lit("low")).when(v > F.col("upper_fence"), F.lit("high"))
    return j.withColumn("side", side).where(F.col("side").isNotNull())


def histogram(
    df: DataFrame, value_col: str, bins: int = 40, by: Sequence[str] = (), upper_from_lower: bool = False
) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max per ``by`` group, empty bins
    included; the last bin includes the max, and a constant column is widened by 0.5 on
    each side.  Bin membership follows lower <= v < upper with the reported edges.

    ``upper`` is min + (bin+1)*w, or lower + w with ``upper_from_lower``.

    Returns (by..., bin, lower, upper, n).
    """
    by = list(by)
    vals = df.select(*by, clean_number(value_col).alias("_v")).where(F.col("_v").isNotNull())
    rng = vals.groupBy(*by).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
    rng = rng.select(
        *by,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    if by:
        j = join_keys(vals, rng.select(*by, "_lo", "_w"), by)
    else:
        j = vals.withColumn("_k", F.lit(0)).join(F.broadcast(rng.withColumn("_k", F.lit(0))), "_k")
    raw = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    def lower(b):
        return F.col("_lo") + b * F.col("_w")

    # Put the value in the bin whose reported edges contain it, whatever the rounding.
    b1 = F.when((b0 > 0) & (F.col("_v") < lower(b0)), b0 - 1).otherwise(b0)
    b2 = F.when((b1 < bins - 1) & (F.col("_v") >= lower(b1 + 1)), b1 + 1).otherwise(b1)
    counts = j.select(*by, b2.alias("bin")).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    low = F.col("_lo") + F.col("bin") * F.col("_w")
    up = (low + F.col("_w")) if upper_from_lower else (F.col("_lo") + (F.col("bin") + 1) * F.col("_w"))
    out = join_keys(grid, counts, [*by, "bin"], "left").select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        low.alias("lower"),
        up.alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return out




def scatter_points(df: DataFrame, xs: Sequence[str], y: str, id_col: str, n: int = 2000, salt: int = 42) -> DataFrame:
    """A reproducible bounded sample of (id, feature, x, y) points for scatter plots.

    The n ids with a target that come first by a salted hash of the id (ties by id) are
    kept, one row per id (copies of an id are identical).  The sample is a top-n, not
    a sort of the table, and does not depend on partitioning.
    """
    from tabinsight.functions.hashing import hash_rank_key

    one = df.where(F.col(y).isNotNull()).dropDuplicates([id_col])
    sample = one.orderBy(hash_rank_key(id_col, salt), id_col).limit(n)
    return long_values(sample, xs, keep=[id_col, y], value="x").select(
        id_col, F.col("column_name").alias("feature"), "x", F.col(y).alias("y")
    )
