"""Totals over all subtrees of a tree, by parallel tree contraction.

Each turn rakes the leaves into their parents and then splices nodes with one child out of
their chains, at least every other node of a long one.  The tree so shrinks by a fixed share a
turn, however deep or lopsided it is.  What a spliced node still lacks is the total of the
node below it, which is filled in at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.session import written_once


def precedence(depth: Column) -> Column:
    """Orders nodes on a path so that every other one comes before its neighbours: by the
    lowest bit set in the depth, then by the depth.  The top comes last."""
    low = F.when(depth == 0, F.lit(1 << 62)).otherwise(depth.bitwiseAND(-depth))
    return F.struct(low.alias("low"), depth.alias("depth"))


def raked(live: DataFrame, values: Sequence[str]) -> DataFrame:
    """Add the totals of leaves to their parents and mark the leaves as ``done``."""
    gone = live.where("n = 0").groupBy(F.col("parent").alias("_parent")).agg(
        F.count("*").alias("_n"), F.bit_xor("id").alias("_kids"), *[F.sum(F.col(v) + F.col(f"over_{v}")).alias(f"_{v}") for v in values]
    )
    met = live.join(gone, F.col("id") == F.col("_parent"), "left")
    left = lambda c: F.coalesce(c, F.lit(0))
    return met.select(
        "id", "parent", "depth", "parent_depth",
        (F.col("n") - left(F.col("_n"))).alias("n"),
        F.col("kids").bitwiseXOR(left(F.col("_kids"))).alias("kids"),
        *[(F.col(v) + left(F.col(f"_{v}"))).alias(v) for v in values],
        *[f"over_{v}" for v in values],
        (F.col("n") == 0).alias("done"),
    )


def spliced(live: DataFrame, values: Sequence[str]) -> DataFrame:
    """Take nodes with one child out of the tree and link the child to their parent.

    They are marked as ``done``, with the child in ``kids`` and what they have more than it in
    the values.  Of a node, its parent and its only child, one at most goes in a turn.
    """
    child = live.select(F.col("id").alias("kid"), F.col("n").alias("kid_n"), F.col("depth").alias("kid_depth"), *[F.col(f"over_{v}").alias(f"kid_{v}") for v in values])
    first = precedence(F.col("depth"))
    free = (F.col("kid_n") != 1) | (first < precedence(F.col("kid_depth")))
    one = live.where((F.col("n") == 1) & F.col("parent").isNotNull() & (first < precedence(F.col("parent_depth"))))
    out = one.join(child, F.col("kids") == F.col("kid")).where(free)

    nothing, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    change = lambda node, gone, parent, depth, flip, added: F.struct(
        node.alias("_id"), F.lit(gone).alias("gone"), parent.alias("to"), depth.alias("to_depth"), flip.alias("flip"), *[a.alias(f"add_{v}") for v, a in zip(values, added)]
    )
    changes = F.array(
        change(F.col("id"), True, nothing, nothing, zero, [F.col(f"kid_{v}") for v in values]),
        change(F.col("kid"), False, F.col("parent"), F.col("parent_depth"), zero, [F.col(v) + F.col(f"over_{v}") for v in values]),
        change(F.col("parent"), False, nothing, nothing, F.col("id").bitwiseXOR(F.col("kid")), [zero] * len(values)),
    )
    each = out.select(F.explode(changes).alias("c")).select("c.*")
    each = each.groupBy("_id").agg(
        F.max("gone").alias("gone"), F.max("to").alias("to"), F.max("to_depth").alias("to_depth"), F.bit_xor("flip").alias("flip"), *[F.sum(f"add_{v}").alias(f"add_{v}") for v in values]
    )
    gone, added = F.coalesce("gone", F.lit(False)), lambda v: F.coalesce(f"add_{v}", F.lit(0))
    return live.join(each, F.col("id") == F.col("_id"), "left").select(
        "id", F.coalesce("to", "parent").alias("parent"), "depth", F.coalesce("to_depth", "parent_depth").alias("parent_depth"), "n",
        F.col("kids").bitwiseXOR(F.coalesce("flip", F.lit(0))).alias("kids"),
        *[(F.col(v) + F.when(gone, added(v)).otherwise(0)).alias(v) for v in values],
        *[(F.col(f"over_{v}") + F.when(gone, 0).otherwise(added(v))).alias(f"over_{v}") for v in values],
        gone.alias("done"),
    )


def subtree_totals(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """The sums of ``values`` over each node and everything below it: id and the values.

    ``nodes`` has id (no id twice), parent (null at the top), depth (0 at the top, 1 more than
    the parent's elsewhere) and the values, whole numbers and never null.  A forest will do.
    """
    values = list(values)
    kids = nodes.groupBy(F.col("parent").alias("_parent")).agg(F.count("*").alias("n"), F.bit_xor("id").alias("kids"))
    live = nodes.join(kids, F.col("id") == F.col("_parent"), "left").select(
        "id", "parent", F.col("depth").cast("long").alias("depth"), (F.col("depth") - 1).cast("long").alias("parent_depth"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "kids")],
        *[F.col(v).cast("long").alias(v) for v in values],
        *[F.lit(0).cast("long").alias(f"over_{v}") for v in values],
    )
    live, whole, parts = written_once(live, "tree"), [], []
    while not live.isEmpty():
        live = written_once(raked(live, values), "raked_tree")
        whole.append(live.where("done").select("id", *values))
        live = written_once(spliced(live.where("not done"), values), "spliced_tree")
        parts.append(live.where("done").select("id", F.col("kids").alias("below"), *values))
        live = live.where("not done").drop("done")
    if not whole:
        return nodes.select("id", *[F.col(v).cast("long").alias(v) for v in values])

    # Every spliced node leads to a raked one; each turn doubles the steps taken.
    whole, parts = reduce(DataFrame.union, whole), reduce(DataFrame.union, parts)
    parts = written_once(parts, "spliced_nodes")
    while True:
        next_ = parts.select(F.col("id").alias("_id"), F.col("below").alias("_below"), *[F.col(v).alias(f"_{v}") for v in values])
        met = parts.join(next_, F.col("below") == F.col("_id"), "left")
        sums = [(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]
        parts = written_once(met.select("id", F.coalesce("_below", "below").alias("below"), *sums, F.col("_id").isNotNull().alias("moved")), "spliced_nodes")
        if parts.where("moved").isEmpty():
            break
        parts = parts.drop("moved")
    ends = whole.select(F.col("id").alias("_id"), *[F.col(v).alias(f"_{v}") for v in values])
    filled = parts.join(ends, F.col("below") == F.col("_id")).select("id", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
    return whole.union(filled)
