"""Document fingerprints: the k smallest hashes of a text's word shingles.

A fingerprint is an array of at most k hashes in ascending order.  Two fingerprints merge
into the fingerprint of both texts together, and they estimate how alike the texts are, how
much of one is in the other, and how many distinct shingles a text has.  All functions here
are column expressions of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.llm.order import ordered_buckets
from tabinsight.llm.texts import id_and_text, shuffle_width

#: Hashes in a fingerprint: the standard error of a likeness is at most 0.5 / sqrt(K).
K = 128
SHINGLE_WORDS = 5
WORD_BREAK = r"[\x20\x09-\x0D]+"


def with_fingerprint(df: DataFrame, text: str, name: str, k: int = K) -> DataFrame:
    """Add the fingerprint ``name`` of column ``text``.

    Shingles are runs of five words, also those that begin before the first or end behind
    the last word, so that a text of any length has some.  A text without words has an
    empty fingerprint.
    """
    # Separate steps, so that each array is computed once and not inside the next one's loop.
    df = df.withColumn("_words", F.filter(F.split(text, WORD_BREAK), lambda w: w != ""))
    df = df.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))).drop("_words")
    shingle = lambda i: F.xxhash64(*[F.get("_hashes", i + j) for j in range(SHINGLE_WORDS)])
    starts = F.sequence(F.lit(1 - SHINGLE_WORDS), F.size("_hashes") - 1)
    hashes = F.when(F.size("_hashes") > 0, F.transform(starts, shingle)).otherwise(F.array().cast("array<long>"))
    df = df.withColumn("_shingles", hashes).drop("_hashes")
    return df.withColumn(name, F.slice(F.sort_array(F.array_distinct("_shingles")), 1, k)).drop("_shingles")


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def likeness(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two empty ones."""
    both = merged(a, b, k)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.element_at(a, -1) / 2.0**64) + 0.5  # of the range of hashes that a covers
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    shared = likeness(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def fingerprint_text(a: Column) -> Column:
    """A fingerprint as text: its hashes, separated by blanks."""
    return F.array_join(a.cast("array<string>"), " ")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Pair each document with the one before it in id order; the first one gets the last.

    Ids are dealt into ranges by their quantiles.  Each range also gets a copy of the last
    document of the range before, so a window inside a range sees every neighbour and no
    task sorts more than a range.  Null ids come first; equal ids are ordered by text.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("_key", F.coalesce("doc_id", F.lit(-(2**63))))
    placed = ordered_buckets(docs, "_key", 4 * shuffle_width(spark))
    # A row for each range: at most four times as many as there are shuffle partitions.
    ends = sorted(placed.groupBy("bucket").agg(F.max("_key").alias("last")).collect())
    copies = {ends[i - 1]["last"]: ends[i]["bucket"] for i in range(len(ends))}
    if copies:
        to = F.create_map(*[F.lit(x).cast("long") for pair in copies.items() for x in pair])
        both = F.array(F.struct(F.col("bucket").cast("long"), F.lit(False)), F.struct(F.element_at(to, F.col("_key")), F.lit(True)))
        own = F.array(F.struct(F.col("bucket").cast("long"), F.lit(False)))
        places = F.when(F.col("_key").isin(*copies), both).otherwise(own)
    else:
        places = F.array(F.struct(F.col("bucket").cast("long"), F.lit(False)))
    dealt = placed.select("doc_id", "text", "_key", F.explode(places.cast("array<struct<bucket: long, copy: boolean>>")).alias("at"))
    return dealt.select("doc_id", "text", "_key", "at.bucket", "at.copy").repartition(shuffle_width(spark), "bucket")


def edit_fingerprints(docs: DataFrame, k: int = K) -> DataFrame:
    """Fingerprint every text and an edited text, and compare them.

    The edited text has its last half replaced by the beginning of the next document, in
    descending order of ids (after the last: the first).  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness to
    the edited text and to the next document), n_shingles (estimated).  Null texts are
    empty.  Every row gives one row.
    """
    dealt = with_fingerprint(with_next_text(id_and_text(docs)), "text", "own", k)
    before = Window.partitionBy("bucket").orderBy(F.col("copy").desc(), "_key", "text")
    pairs = dealt.withColumns({"next_text": F.lag("text").over(before), "next": F.lag("own").over(before)}).where("not copy")
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left("next_text", half))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), "own", "next", edited.alias("edited"))
    return with_fingerprint(pairs, "edited", "changed", k).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed"), k).alias("near_edited"),
        likeness(F.col("own"), F.col("next"), k).alias("near_next"),
        distinct_shingles(F.col("own"), k).alias("n_shingles"),
    )
