"""Mixing document sources to target weights.

A source with the share q of all tokens gets a weight in proportion to q^a.  The exponent a
is found by bisection: it meets a target entropy of the weights, or is the smallest one that
repeats no source more often than allowed.  The weights become token budgets, and a budget
is spent on whole passes over the source and then on a part of one more.  Each pass runs
through the source's blocks in an order of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents in a block, about.
BLOCK_DOCS = 1000


def weights_at(tokens: dict, exponent: float) -> dict:
    """Weights in proportion to the sources' token shares to the power ``exponent``."""
    top = max(map(math.log, tokens.values()))
    raised = {s: math.exp(exponent * (math.log(n) - top)) for s, n in tokens.items()}
    total = sum(raised.values())
    return {s: x / total for s, x in raised.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def bisected(too_low: Callable[[float], bool], low: float = 0.0, high: float = 1.0) -> float:
    """The point between ``low`` and ``high`` where ``too_low`` turns false."""
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_low(middle) else (low, middle)
    return high


def most_repeated(tokens: dict, weights: dict, budget: float, whole: bool) -> tuple[float, float]:
    """The budget, raised with ``whole`` until every source gets a pass, and the passes over
    the source that is repeated most."""
    rates = [weights[s] / n for s, n in tokens.items()]
    budget = max(budget, 1 / min(rates)) if whole else budget
    return budget, budget * max(rates)


def mixing_exponent(tokens: dict, budget: float, whole: bool, entropy_share: float | None = None, most_passes: float | None = None) -> float:
    """The exponent between 0 (all sources alike) and 1 (as they are) that meets a target.

    ``entropy_share``: the weights' entropy, as a share of the highest possible.
    ``most_passes``: no source is repeated more often within ``budget`` tokens.  With both
    given, the larger exponent holds.  A target that no exponent up to 1 meets gives 1.
    """
    found = 0.0
    if len(tokens) > 1 and entropy_share is not None:
        found = bisected(lambda a: entropy(weights_at(tokens, a)) > entropy_share * math.log(len(tokens)))
    if most_passes is not None:
        too_many = lambda a: most_repeated(tokens, weights_at(tokens, a), budget, whole)[1] > most_passes
        if too_many(found):
            found = bisected(too_many, low=found)
    return found


def mixed(
    docs: DataFrame,
    entropy_share: float | None = 0.95,
    most_passes: float | None = 4.0,
    budget_share: float = 1.0,
    whole: bool = False,
    size: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Draw documents so that the sources' tokens come close to the mixed weights.

    Keeps the columns of ``docs`` and adds ``pass`` (from 0) and ``place``, a number to sort a
    pass by; columns that had these names are left out.  A document comes once in every pass
    that reaches it.  ``budget_share`` is the tokens drawn as a share of all; ``whole`` draws
    more, so that every document comes at least once; ``size`` is a document's tokens (default:
    words, one at least).  A null source is a source of its own.  Repeated rows are documents of their own
    that share their fate.  An empty table gives an empty one.
    """
    words = F.greatest(F.lit(1), F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")))
    # The caller's columns travel in one of their own, so that their names never clash.
    sized = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("null")).alias("s"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
        (words if size is None else size).cast("long").alias("tokens"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("pass", "place")]
    shares = {r[0]: r for r in sized.groupBy("s").agg(F.sum("tokens"), F.count("*")).collect()}
    totals = {s: r[1] for s, r in shares.items() if r[1] > 0}
    if not totals:
        return sized.limit(0).select(*kept, F.lit(0).alias("pass"), F.lit(0).cast("long").alias("place"))
    budget = budget_share * sum(totals.values())
    weights = weights_at(totals, mixing_exponent(totals, budget, whole, entropy_share, most_passes))
    budget = most_repeated(totals, weights, budget, whole)[0]
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(s, round(budget * weights[s] / n, 9), math.ceil(shares[s][2] / BLOCK_DOCS)) for s, n in totals.items()], "s string, passes double, blocks long"
    )
    # One row per source, so it is as small as the list of sources.
    blocked = sized.join(F.broadcast(plan), "s").withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks")))

    # The last pass takes blocks in its own order until the budget is spent ...
    order = lambda turn: F.xxhash64(F.lit(seed), turn, F.col("block"))
    rest = F.col("passes") - F.floor("passes")
    per_block = blocked.groupBy("s", "block").agg(F.sum("tokens").alias("n"), F.first("passes").alias("passes"))
    shuffled = Window.partitionBy("s").orderBy(order(F.floor("passes").cast("int")), "block")
    reached = per_block.withColumn("end", F.sum("n").over(shuffled)).withColumn("all", F.sum("n").over(Window.partitionBy("s")))
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (rest * F.col("all") - (F.col("end") - F.col("n"))) / F.col("n")))
    drawn = blocked.join(reached.select("s", "block", share.alias("share")), ["s", "block"])
    # ... and of the block where that happens, the documents with the smallest hashes.
    luck = F.pmod(F.xxhash64(F.lit(seed + 1), "key"), F.lit(1 << 40)) / float(1 << 40)
    times = F.floor("passes").cast("int") + (luck < F.col("share")).cast("int")
    out = drawn.withColumn("pass", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>"))))
    # A pass goes from block to block, and through each block in an order of its own.
    within = F.xxhash64(F.lit(seed), "pass", "key").bitwiseAND((1 << 32) - 1)
    out = out.withColumn("place", order(F.col("pass")).bitwiseAND(-1 << 32).bitwiseOR(within))
    return out.select(*kept, "pass", "place")
