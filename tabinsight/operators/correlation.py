"""Pearson correlation operators computed in one scan.

Each row is turned into (position, x) pairs by one generator and grouped by position, so
200 correlations cost one scan and one tiny shuffle of partial moments (instead of one
scan per feature).  Names are added after the aggregate.  Spark's
``regr_sxx``/``regr_syy``/``regr_sxy`` use streaming central moments, which stay accurate
when values are large, and only count complete pairs.  A zero variance or fewer than two
pairs gives a null r.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tabinsight.functions.numeric import clean_number
from tabinsight.operators.ranking import top_k


def _r(y: Column, x: Column) -> Column:
    """Aggregate: Pearson r over the rows where both values are present."""
    spread = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(spread > 0, F.regr_sxy(y, x) / spread)


def _number(c: str, nulls: str) -> Column:
    if nulls not in ("drop", "zero"):
        raise ValueError(f"nulls must be 'drop' or 'zero', not {nulls!r}")
    return clean_number(c if nulls == "drop" else F.coalesce(F.col(c).cast("double"), F.lit(0.0)))


def _name(names: Sequence[str], position: str) -> Column:
    return F.array(*[F.lit(n) for n in names])[F.col(position)]


def target_correlations(df: DataFrame, target: str, features: Sequence[str], nulls: str = "drop") -> DataFrame:
    """(position 1.., feature, n_pairs, r) of each feature with the target.

    Pairs with a NaN never count.  Pairs with a null are left out, or with
    ``nulls="zero"`` count with 0 in its place.
    """
    values = F.array(*[_number(c, nulls) for c in features])
    pairs = df.select(_number(target, nulls).alias("y"), F.posexplode(values).alias("i", "x"))
    y, x = F.col("y"), F.col("x")
    agg = pairs.groupBy("i").agg(F.regr_count(y, x).cast("bigint").alias("n_pairs"), _r(y, x).alias("r"))
    return agg.select((F.col("i") + 1).alias("position"), _name(features, "i").alias("feature"), "n_pairs", "r")


def _strength_order(r: str = "r") -> list[Column]:
    return [F.abs(F.col(r)).desc_nulls_last(), F.col("position").asc()]


def null_policies(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Each feature's r and rank with nulls left out and with nulls counted as zero.

    Returns (feature, n_null, r_complete, r_zero, rank_complete, rank_zero).  ``n_null``
    counts the rows that only the second policy uses.  Both come from one scan.
    """
    values = F.array(*[F.col(c).cast("double") for c in features])
    pairs = df.select(F.col(target).cast("double").alias("y"), F.posexplode(values).alias("i", "x"))
    zero_y, zero_x = F.coalesce("y", F.lit(0.0)), F.coalesce("x", F.lit(0.0))
    usable = ~F.isnan(zero_y) & ~F.isnan(zero_x)
    y, x = F.when(usable, F.col("y")), F.when(usable, F.col("x"))
    zero_y, zero_x = F.when(usable, zero_y), F.when(usable, zero_x)
    agg = pairs.groupBy("i").agg(
        (F.count_if(usable) - F.regr_count(y, x)).cast("bigint").alias("n_null"),
        _r(y, x).alias("r_complete"),
        _r(zero_y, zero_x).alias("r_zero"),
    )
    # One row per feature.
    everything = Window.partitionBy(F.lit(0))
    ranks = [
        F.row_number().over(everything.orderBy(*_strength_order(f"r_{p}"))).cast("int").alias(f"rank_{p}")
        for p in ("complete", "zero")
    ]
    named = agg.select(F.col("i").alias("position"), _name(features, "i").alias("feature"), "n_null", "r_complete", "r_zero")
    return named.select("feature", "n_null", "r_complete", "r_zero", *ranks)


def top_correlations(df: DataFrame, target: str, features: Sequence[str], k: int = 20) -> DataFrame:
    """The k features with the largest |r| (nulls last, ties by column order), signed."""
    corr = target_correlations(df, target, features)
    return top_k(corr, _strength_order(), k).select("rank", "feature", "r", F.abs("r").alias("abs_r"))


def ranked_features(df: DataFrame, target: str, features: Sequence[str], k: int) -> list[Row]:
    """The k strongest features as driver-side rows (feature, position, r).

    The result is bounded by k; it decides which columns the next plan reads.
    """
    corr = target_correlations(df, target, features)
    return corr.orderBy(*_strength_order()).limit(k).select("feature", "position", "r").collect()


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of ``cols`` (diagonal included) over rows where
    both values are present.

    Every partition adds up its products for all pairs at once, as matrix products with a mask
    of the values present, so only one row per pair and partition is shuffled.
    """
    first, second = np.triu_indices(len(cols))

    def add_up(batches):
        pivot = None
        for batch in batches:
            x = batch.to_numpy(float)
            here = ~np.isnan(x)
            if pivot is None:
                # Values are taken relative to a typical one, so that large ones stay accurate.
                pivot = np.where(here, x, 0).sum(axis=0) / np.maximum(here.sum(axis=0), 1)
                sums = np.zeros((4, len(cols), len(cols)))
                low, high = np.full(sums[0].shape, np.inf), np.full(sums[0].shape, -np.inf)
            z, m = np.where(here, x - pivot, 0), here.astype(float)
            sums += np.stack([m.T @ m, z.T @ m, (z * z).T @ m, z.T @ z])
            for j in range(len(cols)):
                both = here & here[:, j : j + 1]
                low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        if pivot is not None:
            n, total, squares, products = sums
            some = np.maximum(n, 1)
            # [i, j] describes column i over the rows that also have column j.
            found = {"mean": pivot[:, None] + total / some, "var": squares - total**2 / some, "low": low, "high": high}
            pairs = {"a": first, "b": second, "n": n[first, second], "ab": (products - total * total.T / some)[first, second]}
            sides = {f"{k}_{side}": v[at] for k, v in found.items() for side, at in (("a", (first, second)), ("b", (second, first)))}
            yield pd.DataFrame(pairs | sides)

    values = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    fields = [f"{k}_{side} double" for k in ("mean", "var", "low", "high") for side in "ab"]
    parts = values.mapInPandas(add_up, f"a int, b int, n double, ab double, {', '.join(fields)}")
    pair = Window.partitionBy("a", "b")
    mean = lambda side: F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair) / F.greatest(F.sum("n").over(pair), F.lit(1.0))
    off = parts.withColumns({f"off_{side}": F.col(f"mean_{side}") - mean(side) for side in "ab"})
    merged = off.groupBy("a", "b").agg(
        F.sum("n").cast("bigint").alias("n_pairs"),
        F.sum(F.expr("ab + n * off_a * off_b")).alias("ab"),
        *[F.sum(F.expr(f"var_{s} + n * off_{s} * off_{s}")).alias(f"var_{s}") for s in "ab"],
        *[(F.min(f"low_{s}") < F.max(f"high_{s}")).alias(f"varies_{s}") for s in "ab"],
    )
    spread = F.sqrt("var_a") * F.sqrt("var_b")
    r = F.when(F.col("varies_a") & F.col("varies_b") & (spread > 0), F.when(F.col("a") == F.col("b"), 1.0).otherwise(F.col("ab") / spread))
    ways = F.array_distinct(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    out = merged.select("n_pairs", r.alias("r"), F.inline(ways).alias("i", "j"))
    return out.select(_name(cols, "i").alias("col_a"), _name(cols, "j").alias("col_b"), "n_pairs", "r")
