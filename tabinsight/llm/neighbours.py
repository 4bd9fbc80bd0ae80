"""Nearest neighbours by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is put in one of its leaves.  A
search goes through the tree best bin first: a priority queue always gives the branch whose
centre is nearest, until enough leaves are open.  How many are enough is measured on
searches whose true neighbours are known from comparing them with every vector.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors the tree is fitted on, at most, and searches that calibrate it.
FIT_VECTORS, CALIBRATING = 20_000, 200
#: Branches of an inner node; vectors of a leaf, about; vectors scored together, about.
BRANCHES, LEAF_VECTORS, BLOCK_VECTORS = 8, 200, 1000
#: Share of true neighbours that calibration must find.
RECALL = 0.97


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact in double precision, and the same for equal vectors wherever they stand."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def shelved(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """Shelf and number of blocks of each leaf, from the leaves' sizes.

    Neighbouring leaves share a shelf of up to ``BLOCK_VECTORS`` vectors.  A larger leaf has
    a shelf of its own, in several blocks.
    """
    out, shelf, filled = {}, 0, 0
    for leaf, size in sorted(sizes.items()):
        if filled and filled + size > BLOCK_VECTORS:
            shelf, filled = shelf + 1, 0
        out[leaf] = (shelf, -(-size // BLOCK_VECTORS))
        filled += size
    return out


class Tree:
    """Centres of a k-means tree: a node is (centres, children), a leaf its number."""

    def __init__(self, sample: np.ndarray, leaf_vectors: float, seed: int = 0):
        self.leaves, self.rng = 0, np.random.default_rng(seed)
        self.root = self._grow(sample, leaf_vectors)

    def _grow(self, x: np.ndarray, most: float):
        if len(x) > most and len(x) >= 2 * BRANCHES:
            centres = x[self.rng.choice(len(x), BRANCHES, replace=False)]
            for _ in range(12):
                nearest = (x @ centres.T).argmax(axis=1)
                centres = unit(np.array([x[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)]))
            nearest = (x @ centres.T).argmax(axis=1)
            parts = [k for k in range(BRANCHES) if (nearest == k).any()]
            if len(parts) > 1:
                return centres[parts], [self._grow(x[nearest == k], most) for k in parts]
        self.leaves += 1
        return self.leaves - 1

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centre on every level."""
        found, todo = np.zeros(len(x), np.int64), [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                found[rows] = node
            elif len(rows):
                nearest = (x[rows] @ node[0].T).argmax(axis=1)
                todo += [(child, rows[nearest == k]) for k, child in enumerate(node[1])]
        return found

    def search(self, query: np.ndarray, visits: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``visits`` leaves of a best-bin-first search, and as many more as it takes
        until they hold ``least`` vectors by ``sizes``."""
        queue, found, n, held = [(0.0, 0, self.root)], [], 0, 0
        while queue and (len(found) < visits or held < least):
            _, _, node = heappop(queue)
            if isinstance(node, int):
                found.append(node)
                held += sizes.get(node, 0) if sizes else 0
                continue
            for near, child in zip((node[0] @ query).tolist(), node[1]):
                n += 1
                heappush(queue, (-near, n, child))
        return found


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and vector of the rows that have a direction."""
    v = F.col("vector")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].cast("array<double>").alias("vector"))
    return rows.where("vec_id is not null and vector is not null").where(~odd & F.exists(v, lambda x: x != 0))


def matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, of equal ones those with smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors of every query but itself: query_id, rank, vec_id, score.

    Nearness is the cosine, ties go to the smaller id.  Null and zero vectors, and those with
    null or non-finite components, take no part, nor do vectors of another length than most.
    Of equal vectors only the k + 1 smallest ids can be among the nearest, so no more are kept.
    """
    spark = vectors.sparkSession
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    result = "query_id long, rank int, vec_id long, score double"
    sizes = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if sizes is None:
        return spark.createDataFrame([], result)
    rows, asked = (x.where(F.size("vector") == sizes.d) for x in (rows, asked))
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = rows.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")

    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).select("vector").collect()])
    sample = np.unique(unit(sample), axis=0)
    tree = Tree(sample, LEAF_VECTORS * len(sample) / sizes["count"])
    shared = spark.sparkContext.broadcast({"root": tree.root, "leaves": tree.leaves})

    def own_tree() -> Tree:
        tree = Tree.__new__(Tree)
        tree.__dict__.update(shared.value)
        return tree

    def place(batches):
        for batch in batches:
            leaf = own_tree().leaf_of(unit(matrix(batch.column(1)))) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int64())], ["vec_id", "vector", "leaf"])

    placed = distinct.mapInArrow(place, "vec_id long, vector array<double>, leaf long")

    # Calibration: where in the order of leaves are the true neighbours of some searches?
    trial = np.random.default_rng(1).choice(len(sample), min(CALIBRATING, len(sample)), replace=False)
    trial = sample[trial]

    def truth(batches):
        for batch in batches:
            x = matrix(batch.column(1)) if batch.num_rows else np.zeros((0, trial.shape[1]))
            near = trial @ unit(x).T
            out = [(q, int(i), s[i], batch.column(2)[int(i)].as_py()) for q, s in enumerate(near) for i in np.argsort(-s)[: k + 1]]
            q, _, s, leaf = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), pa.array(s, pa.float64()), pa.array(leaf, pa.int64())], ["q", "s", "leaf"])

    top = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("s"), "leaf"))
    known = placed.mapInArrow(truth, "q int, s double, leaf long").withColumn("r", top).where(F.col("r") <= k + 1).collect()
    orders = [{leaf: i + 1 for i, leaf in enumerate(tree.search(q, tree.leaves))} for q in trial]
    needed = sorted(orders[r.q][r.leaf] for r in known)
    visits = needed[min(len(needed) - 1, int(RECALL * len(needed)))]

    # One row per leaf, so these are as small as the tree.
    sizes = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}
    shelves = shelved(sizes)
    per_leaf, held = spark.sparkContext.broadcast(shelves), spark.sparkContext.broadcast(sizes)
    places = spark.createDataFrame([(leaf, *place) for leaf, place in shelves.items()], "leaf long, shelf long, blocks long")
    stored = placed.join(F.broadcast(places), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")

    def open_leaves(batches):
        tree = own_tree()
        for batch in batches:
            rows = []
            for i, q in enumerate(unit(matrix(batch.column(1))) if batch.num_rows else []):
                opened: dict = {}
                for leaf in tree.search(q, visits, held.value, k + 1):
                    if leaf in per_leaf.value:
                        opened.setdefault(per_leaf.value[leaf], []).append(leaf)
                rows += [(i, shelf, b, leaves) for (shelf, blocks), leaves in opened.items() for b in range(blocks)]
            i, shelf, block, leaves = zip(*rows) if rows else ((), (), (), ())
            taken = pa.array(i, pa.int64())
            places = [pa.array(shelf, pa.int64()), pa.array(block, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), *places], ["search", "vector", "shelf", "block", "leaves"]
            )

    # Equal queries are one search.
    searches = asked.groupBy("vector").agg(F.min("vec_id").alias("search"))
    opened = searches.select("search", "vector").mapInArrow(
        open_leaves, "search long, vector array<double>, shelf long, block long, leaves array<long>"
    )

    def score(stored: pa.Table, opened: pa.Table) -> pa.Table:
        found = []
        if stored.num_rows and opened.num_rows:
            x, ids, leaf = matrix(stored["vector"]), stored["vec_id"].to_numpy(), stored["leaf"].to_numpy()
            normed = unit(x)
            for at in range(0, opened.num_rows, 1000):
                some = opened.slice(at, 1000)
                asked_for = matrix(some["vector"])
                for search, leaves, q, near in zip(some["search"].to_pylist(), some["leaves"].to_pylist(), asked_for, unit(asked_for) @ normed.T):
                    here = np.flatnonzero(np.isin(leaf, leaves))
                    near = near[here]
                    # The product rounds by position: take all that could tie, then score exactly.
                    least = np.partition(near, -k - 1)[-k - 1] if len(near) > k + 1 else -2.0
                    close = here[near >= least - 1e-9]
                    exact = cosines(q, x[close])
                    found += [(search, int(ids[close[i]]), float(exact[i])) for i in best(ids[close], exact, k + 1)]
        s, i, c = zip(*found) if found else ((), (), ())
        return pa.table({"search": pa.array(s, pa.int64()), "vec_id": pa.array(i, pa.int64()), "score": pa.array(c, pa.float64())})

    place_of = ["shelf", "block"]
    met = stored.groupBy(place_of).cogroup(opened.groupBy(place_of)).applyInArrow(score, "search long, vec_id long, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    hits = met.withColumn("r", F.row_number().over(Window.partitionBy("search").orderBy(*order))).where(F.col("r") <= k + 1)
    hits = hits.groupBy("search").agg(F.collect_list(F.struct("vec_id", "score")).alias("hits"))
    answered = searches.join(hits, "search").select("vector", "hits")
    pairs = asked.withColumnRenamed("vec_id", "query_id").join(answered, "vector").select("query_id", F.inline("hits")).where("query_id != vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
