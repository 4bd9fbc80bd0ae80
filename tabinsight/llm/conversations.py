"""Which conversations begin alike: the trie of their common beginnings.

Conversations that share their first turns can share the work done on them, such as cached
attention states.  A beginning is known by sums of one digest per turn and place, so that even
a conversation of any length is numbered and summed in parts.  Totals over subtrees come from
``trees``.
"""

from __future__ import annotations

import hashlib
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.llm.trees import subtree_totals
from tabinsight.operators.ranking import with_positions
from tabinsight.session import written_once

#: Turns of one conversation that are summed in one go.
SUMMED_TOGETHER = 10_000
#: The beginning without turns.
TOP = "top"
#: Ids that are joined in one piece before they are digested.
JOINED_TOGETHER = 1000
WORD = r"[^\x20\x09-\x0D]+"


class PrefixTrie(NamedTuple):
    """``nodes``: one row per beginning.  ``ends``: prefix, conv_id of each whole conversation."""

    nodes: DataFrame
    ends: DataFrame


def beginnings(turns: DataFrame) -> DataFrame:
    """A row for each turn, with the digest of all turns up to it (prefix) and before it (parent)."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    marked = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"),
        turns["turn"].alias("turn"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("mark"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    placed = with_positions(marked, [F.col("turn").asc_nulls_first(), F.col("mark")], ["conv_id"], pos_col="place", size_col="n_turns")
    one, two = F.xxhash64("place", "mark"), F.xxhash64("mark", "place")
    parts = [h for x in (one, two) for h in (x.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(x, 32))]
    names = [f"sum{i}" for i in range(len(parts))]
    placed = placed.withColumns(dict(zip(names, parts)) | {"block": F.floor(F.col("place") / SUMMED_TOGETHER)})
    summed = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)

    # What the earlier blocks of long conversations add up to: one row for each block.
    blocks = placed.where(F.col("n_turns") > SUMMED_TOGETHER).groupBy(F.col("conv_id").alias("_conv"), F.col("block").alias("_block")).agg(*[F.sum(s).alias(s) for s in names])
    earlier = Window.partitionBy("_conv").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_conv", "_block", *[F.sum(s).over(earlier).alias(f"_{s}") for s in names])
    run = placed.withColumns({f"run_{s}": F.sum(s).over(summed) for s in names})
    run = run.join(blocks, (F.col("conv_id") == F.col("_conv")) & (F.col("block") == F.col("_block")), "left")
    upto = [F.col(f"run_{s}") + F.coalesce(f"_{s}", F.lit(0)) for s in names]
    digest = lambda depth, sums: F.md5(F.concat_ws(",", depth, *sums).cast("binary"))
    before = digest(F.col("place"), [u - F.col(s) for u, s in zip(upto, names)])
    return run.select(
        "conv_id", "n_turns", "words", (F.col("place") + 1).alias("depth"), digest(F.col("place") + 1, upto).alias("prefix"),
        F.when(F.col("place") == 0, TOP).otherwise(before).alias("parent"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all beginnings of conversations.

    ``turns`` has conv_id, turn (its place, null first; turns that share one are ordered by a
    digest), role and text.  Null roles and texts are empty, repeated rows are turns of their
    own, and turns without a conv_id are left out.  ``conversations`` may list more ids
    (conv_id), so that conversations without turns count too.

    Nodes have prefix (a digest that tells beginnings apart), conv_id (the smallest one that
    begins so), depth (turns; 0 for the top, which all share), parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children in the subtree, itself included) and
    saved_words: for every node of the subtree the words of its last turn, times the
    conversations that share it but one.  No conversations give no nodes.
    """
    rows = written_once(beginnings(turns), "beginnings")
    members = rows.where("depth = 1").select("conv_id")
    silent = members.limit(0)
    if conversations is not None:
        ids = conversations.select(conversations["conv_id"].cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        silent = ids.join(members, "conv_id", "left_anti")
    ends = rows.where("depth = n_turns").select("prefix", "conv_id").union(silent.select(F.lit(TOP), "conv_id"))

    numbers = [F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")]
    top = members.union(silent).agg(*numbers).where("n_convs > 0")
    top = top.select(F.lit(TOP).alias("prefix"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    nodes = rows.groupBy("prefix", "parent", "depth", "words").agg(*numbers).union(top)
    nodes = written_once(nodes.withColumn("id", F.monotonically_increasing_id()), "trie")

    above = nodes.select(F.col("prefix").alias("_prefix"), F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.groupBy(F.col("parent").alias("_parent")).agg(F.count("*").alias("n_children"))
    tree = nodes.join(above, F.col("parent") == F.col("_prefix"), "left").join(below, F.col("prefix") == F.col("_parent"), "left")
    tree = tree.withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    tree = written_once(tree.drop("_prefix", "_parent", "parent"), "linked_trie")
    own = tree.select("id", F.col("parent_id").alias("parent"), "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_words"))
    totals = subtree_totals(own, ["n_leaves", "saved_words"])
    columns = ["prefix", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"]
    return PrefixTrie(tree.join(totals, "id").select(columns), ends)


def joined_digests(rows: DataFrame, group: str, number: str) -> DataFrame:
    """The SHA-256 of each group's numbers, in order and joined by commas: group, sha256.

    Only a reader of everything can digest it, so a group's numbers do pass through one task.
    They are joined in many first, arrive in long pieces and are never held together.
    """

    def joined(batches):
        for batch in batches:
            groups, numbers = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            new = [i for i in range(1, len(groups)) if groups[i] != groups[i - 1]]
            cuts = np.unique([0, *new, *range(0, len(groups), JOINED_TOGETHER), len(groups)]).tolist()
            runs = [(groups[a], int(numbers[a]), ",".join(map(str, numbers[a:b].tolist()))) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*runs), (pa.string(), pa.int64(), pa.string()))] if runs else [pa.array([], t) for t in (pa.string(), pa.int64(), pa.string())], ["name", "first", "numbers"])

    def digest(batches):
        pieces = ((name, text) for batch in batches for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        names, digests = [], []
        for name, run in groupby(pieces, lambda p: p[0]):
            state = hashlib.sha256(next(run)[1].encode())
            for _, text in run:
                state.update(b"," + text.encode())
            names.append(name)
            digests.append(state.hexdigest())
            if len(names) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(digests, pa.string())], ["name", "sha256"])
                names, digests = [], []
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(digests, pa.string())], ["name", "sha256"])

    sorted_rows = rows.select(F.col(group).alias("name"), F.col(number).cast("long").alias("number")).orderBy("name", "number")
    pieces = sorted_rows.mapInArrow(joined, "name string, first long, numbers string")
    pieces = pieces.repartition("name").sortWithinPartitions("name", "first").select("name", "numbers")
    return pieces.mapInArrow(digest, "name string, sha256 string").withColumnRenamed("name", group)
