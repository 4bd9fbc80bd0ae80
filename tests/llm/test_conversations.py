"""The trie of conversation beginnings, and subtree totals, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tabinsight.llm import conversations
from tabinsight.llm.trees import subtree_totals


def parents(shape: str, n: int) -> list[int | None]:
    rng = random.Random(n)
    return {
        "one": [None],
        "chain": [None, *range(n - 1)],
        "comb": [None] + [max(0, (i - 1) // 2 * 2 - 1) for i in range(1, n)],
        "random": [None] + [rng.randint(max(0, i - 5), i - 1) for i in range(1, n)],
        "star": [None] + [0] * (n - 1),
        "forest": [None, None, 0, 1, 3, None],
    }[shape]


@pytest.mark.parametrize("shape", ["one", "chain", "comb", "random", "star", "forest"])
def test_subtree_totals(spark, shape):
    above, rng = parents(shape, 70), random.Random(1)
    depth, value, ids = [], [rng.randint(0, 9) for _ in above], rng.sample(range(10**15), len(above))
    for p in above:
        depth.append(0 if p is None else depth[p] + 1)
    total = list(value)
    for i in reversed(range(len(above))):
        if above[i] is not None:
            total[above[i]] += total[i]
    rows = [(ids[i], None if p is None else ids[p], depth[i], value[i]) for i, p in enumerate(above)]
    nodes = spark.createDataFrame(rows, "id long, parent long, depth int, v int").repartition(3)
    assert {r.id: r.v for r in subtree_totals(nodes, ["v"]).collect()} == dict(zip(ids, total))
    assert subtree_totals(nodes.limit(0), ["v"]).count() == 0


def trie(rows: list[tuple], ids: list[int]) -> list[tuple]:
    """Nodes by listing every beginning.  Turns never share a number here."""
    talks = {i: [] for i in ids}
    for conv, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members, total = defaultdict(list), {}
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:d])].append(conv)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    for p in sorted(members, key=len, reverse=True):
        saved = (len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        total[p] = (sum(total[k][0] for k in children[p]) or 1, saved + sum(total[k][1] for k in children[p]))
    ended = lambda p: ",".join(str(c) for c in members[p] if len(talks[c]) == len(p))
    return sorted(
        (members[p][0], len(p), members[p[:-1]][0] if p else -1, len(members[p]), len(children[p]), *total[p], hashlib.sha256(ended(p).encode()).hexdigest() if ended(p) else "")
        for p in members
    )


@pytest.mark.parametrize("together", [2, 10_000])
def test_trie_lists_every_beginning(spark, monkeypatch, together):
    monkeypatch.setattr(conversations, "SUMMED_TOGETHER", together)
    monkeypatch.setattr(conversations, "JOINED_TOGETHER", together)
    rng = random.Random(together)
    # Chat turns made up for the test.
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["", "a b", None])) for c in range(30) for t in [None, *range(rng.randint(0, 5))]]
    rows += [(50, t, "user", "same words again") for t in range(40)] + [(51, t, "user", "same words again") for t in range(39)]
    rows += [(None, 1, "user", "nobody's"), (60, 1, "us", "er:x"), (61, 1, "user", ":x")]
    turns = spark.createDataFrame([(*r, 7, "k") for r in rows], "conv_id long, turn int, role string, text string, depth int, prefix string").repartition(3)
    ids = spark.createDataFrame([(3,), (70,), (71,), (71,), (None,)], "conv_id long")
    nodes, ends = conversations.prefix_trie(turns, ids)
    digests = conversations.joined_digests(ends, "prefix", "conv_id")
    found = nodes.join(digests, "prefix", "left").drop("prefix").na.fill(-1).na.fill("").collect()
    assert sorted(tuple(r) for r in found) == trie(rows, [70, 71])
    none = conversations.prefix_trie(turns.limit(0))
    assert none.nodes.count() == 0 and none.ends.count() == 0
