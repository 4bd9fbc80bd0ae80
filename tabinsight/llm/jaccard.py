"""Links between documents whose sets of word shingles are alike, and their groups.

Two sets can only be alike enough if the rarest few shingles of each, their prefixes, have
one in common.  Documents with equal sets are one from the start.  Then each prefix shingle
links its documents to one of them first, which joins most groups of near copies at a cost
in proportion to their size.  What is left are documents of different groups that share a
prefix shingle: those with equal group, size and position are taken together, pairs of such
bundles are filtered, and only the members of the rest are compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.llm.components import components
from tabinsight.llm.rolling import Powers, Substrings, mix
from tabinsight.llm.texts import id_and_text, packed, text_chunks, unpacked_columns
from tabinsight.session import tidied, written_once

#: Counters for how common shingles are; they only set an order, so sharing one is harmless.
COUNTERS = 1 << 20
#: Counters that travel together.
COUNTER_PART = 1 << 14
#: Bits of a set's parity sketch.
SKETCH_BITS = 1024
#: Texts that are compared with one other text in one go.
COMPARED_TOGETHER = 200
#: Numbers made for texts that have no id to themselves start here, so ids come before them.
MADE_KEYS = 1 << 62


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int, powers: Powers) -> list[np.ndarray]:
    """For each text in ``data`` the sorted distinct hashes of its runs of ``width`` words.

    Words are what white space separates, with A-Z in lower case.  A text with fewer words
    has one shingle of all its words, one without words has none.
    """
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    begins = offsets[:-1][offsets[:-1] < len(data)]
    before[begins] = False
    after[begins[begins > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    words = Substrings(data, powers).hashes(starts, ends)
    at = np.searchsorted(starts, offsets)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for j in range(width):
        runs = mix(runs + padded[j : j + len(words)])
    out = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        else:
            alone = np.zeros(min(1, b - a), np.uint64)
            for w in words[a:b]:
                alone = mix(alone + w)
            out.append(alone)
    return out


def common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur, over all texts: a fixed number of counters."""

    def count(batches):
        counters, powers = np.zeros(COUNTERS, np.int64), Powers()
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch):
                found = shingle_hashes(data, offsets, width, powers)
                counters += np.bincount((np.concatenate(found) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        parts = counters.reshape(-1, COUNTER_PART)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts.astype(np.int32)], pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int32).astype(np.int64) for c in table["counts"])
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    # A fixed number of counters comes back, whatever the number of texts.
    rows = texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    if not rows:
        return np.zeros(COUNTERS, np.int64)
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.part)])


def with_keys(docs: DataFrame) -> DataFrame:
    """Add ``key``, which tells texts apart: the id, or a made number where another text has
    that id too, or where there is none.  Rows that repeat both id and text share their key."""
    texts = id_and_text(docs)
    several = texts.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("one"), F.max(F.xxhash64("text")).alias("last"))
    # Few ids, if any, have several texts; written, Spark knows that.
    several = written_once(several.where("one < last").select(F.col("doc_id").alias("_id"), F.col("one").alias("_one")), "ids_of_several_texts")
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    made = F.xxhash64("doc_id", text).bitwiseAND(MADE_KEYS - 1).bitwiseOR(MADE_KEYS)
    met = docs.join(several, docs["doc_id"].cast("long") == F.col("_id"), "left")
    return met.withColumn("key", F.when(docs["doc_id"].isNull() | (F.col("_one") != F.xxhash64(text)), made).otherwise(docs["doc_id"].cast("long"))).drop("_id", "_one")


def shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, digest, parity sketch and prefix of every text's set.

    The prefix holds the rarest shingles: so many that a set without any of them could not
    be alike enough.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, width))

    def measure(batches):
        powers, counts = Powers(), shared.value
        for batch in batches:
            sizes, digests, sketches, prefixes = [], [], [], []
            for _, _, data, offsets in text_chunks(batch):
                for s in shingle_hashes(data, offsets, width, powers):
                    n = len(s)
                    sizes.append(n)
                    digests.append(hashlib.sha256(s.tobytes()).hexdigest()[:32])
                    odd = np.bincount((s >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
                    sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                    kept = n - -(-percent * n // 100) + 1 if n else 0
                    order = np.lexsort((s, counts[(s % np.uint64(COUNTERS)).astype(np.int64)]))[:kept]
                    prefixes.append(s[order].view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(sketches, longs), pa.array(prefixes, longs)],
                ["key", "doc_id", "n", "digest", "sketch", "prefix"],
            )

    return texts.mapInArrow(measure, "key long, doc_id long, n long, digest string, sketch array<long>, prefix array<long>")


def could_be_alike(percent: int, n: Column, m: Column, most_shared: Column) -> Column:
    """Whether sets of n and m shingles, with so many in common at most, can be alike enough."""
    return (100 * most_shared) >= (percent * (n + m - most_shared))


def sketched(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose parity sketches prove that too many shingles differ."""
    one = sets.select(F.col("key").alias("a"), F.col("n").alias("na"), F.col("sketch").alias("sa"))
    two = sets.select(F.col("key").alias("b"), F.col("n").alias("nb"), F.col("sketch").alias("sb"))
    met = pairs.join(one, "a").join(two, "b")
    differ = F.aggregate(F.zip_with("sa", "sb", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
    shared = F.least("na", "nb", F.floor((F.col("na") + F.col("nb") - differ) / 2))
    return met.where(could_be_alike(percent, F.col("na"), F.col("nb"), shared)).select("a", "b")


def compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts are alike enough.

    The texts to compare with text a travel to it in bundles of bounded size.
    """
    bundles = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("bundles"))
    others = pairs.join(bundles, "a").select(F.col("b").alias("key"), "a", F.pmod(F.xxhash64("b"), F.col("bundles")).alias("bundle"))
    firsts = bundles.select(F.col("a").alias("key"), "a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bundles") - 1)).alias("bundle"))
    wanted = written_once(others.union(firsts), "texts_to_compare")

    def compare(table: pa.Table) -> pa.Table:
        a, linked = table["a"][0].as_py(), []
        powers, first, sets = Powers(), None, []
        for batch in table.select(["key", "text"]).combine_chunks().to_batches():
            for lo, hi, data, offsets in text_chunks(batch):
                for key, s in zip(batch.column(0)[lo:hi].to_pylist(), shingle_hashes(data, offsets, width, powers)):
                    sets.append((key, s))
                    first = s if key == a else first
        for key, s in sets:
            both = len(np.intersect1d(first, s, assume_unique=True))
            if key != a and 100 * both >= percent * (len(first) + len(s) - both):
                linked.append(key)
        return pa.table({"a": pa.array([a] * len(linked), pa.int64()), "b": pa.array(linked, pa.int64())})

    return texts.join(wanted, "key").select("a", "bundle", "key", "text").groupBy("a", "bundle").applyInArrow(compare, "a long, b long")


@tidied
def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` or more: doc_id, n_shingles, component_id (smallest id reachable by links).

    A null or empty text, or one without words, links with nothing.  Every row gives one row.
    Rows with the same id and different texts are grouped each by its own text; all but one
    of these texts count as a made number from 2^62 on, and so does a text without an id.
    A row with neither id nor words has a null component_id.
    """
    return grouped_keys(with_keys(docs.select("doc_id", "text")), width, percent).drop("key")


@tidied
def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the text with the smallest id
    stays, and of rows that repeat id and text one.  Rows with neither id nor words all stay."""
    read = ("doc_id", "text")
    rows = packed(docs, read)
    bare = F.col("doc_id").isNull() & ~F.coalesce(F.col("text").cast("string"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    keyed = with_keys(rows.where(~bare))
    copies = grouped_keys(keyed, width, percent).where("component_id != key").select("key")
    return keyed.dropDuplicates(["key"]).join(copies, "key", "left_anti").select(rows.columns).union(rows.where(bare)).select(unpacked_columns(docs, read))


def grouped_keys(keyed: DataFrame, width: int, percent: int) -> DataFrame:
    """``similar_groups`` of documents with keys; component_id is the group's smallest key."""
    texts = keyed.select("key", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    sets = written_once(shingle_sets(texts, width, percent), "shingle_sets")
    # Many rows without an id can have one text; it is compared once.
    texts = texts.where("doc_id is not null").union(texts.where("doc_id is null").dropDuplicates(["key"])).select("key", "text")
    classes = sets.where("n > 0").groupBy("digest", "n").agg(F.min("key").alias("key"))
    one_each = written_once(sets.drop("doc_id").dropDuplicates(["key"]).join(classes.select("key"), "key", "left_semi"), "distinct_sets")
    tokens = one_each.select("key", "n", F.posexplode("prefix").alias("place", "token"))

    # The document with the earliest place for a shingle has the fewest rare ones of its own.
    hub = F.min(F.struct(F.col("place"), F.col("key"), F.col("n"))).alias("hub")
    shared = tokens.groupBy("token").agg(F.count("*").alias("docs"), hub).where("docs > 1")
    rows = written_once(tokens.join(shared, "token"), "shared_shingles")
    room = F.least(F.col("n") - F.col("place"), F.col("hub.n") - F.col("hub.place"))
    near = rows.where((F.col("key") != F.col("hub.key")) & could_be_alike(percent, F.col("n"), F.col("hub.n"), room))
    stars = near.select(F.col("hub.key").alias("a"), F.col("key").alias("b")).distinct()
    links = written_once(compared(sketched(stars, one_each, percent), texts, width, percent), "links_to_hubs")
    groups = written_once(components(links), "first_groups")

    # Shingles that still join different groups: bundles of equal group, size and place.
    labelled = rows.join(groups, rows.key == groups.id, "left").select("token", "key", "n", "place", F.coalesce("component", "key").alias("label"))
    open_tokens = labelled.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("token")
    members = labelled.join(open_tokens, "token")
    bundles = members.select("token", "label", "n", "place").distinct()
    x, y = bundles.alias("x"), bundles.alias("y")
    room = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    kept = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.label") < F.col("y.label")) & could_be_alike(percent, F.col("x.n"), F.col("y.n"), room))
    kept = kept.select(F.col("x.token").alias("token"), *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "xy" for c in ("label", "n", "place")])
    for s, name in (("x", "a"), ("y", "b")):
        side = members.select("token", *[F.col(c).alias(f"{s}_{c}") for c in ("label", "n", "place")], F.col("key").alias(name))
        kept = kept.join(side, ["token", f"{s}_label", f"{s}_n", f"{s}_place"])
    tried = stars.select("a", "b").union(stars.select("b", "a"))
    rest = kept.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti")
    more = compared(sketched(rest, one_each, percent), texts, width, percent)

    found = components(links.union(more)).select(F.col("id").alias("first"), "component")
    first = classes.select("digest", "n", F.col("key").alias("first")).join(found, "first", "left")
    groups = first.select("digest", "n", F.coalesce("component", "first").alias("component_id"))
    component = F.coalesce("component_id", F.when(F.col("doc_id").isNotNull(), F.col("key")))
    found = sets.join(groups, ["digest", "n"], "left").select("key", "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
    return written_once(found, "similar_groups")
