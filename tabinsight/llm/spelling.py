"""Spelling variants of words, found through a reduced alphabet.

Every letter is hashed to one of a few symbols.  The words one edit away from a reduced word
are then few enough to list in full, and they are joined with the reduced vocabulary.  An edit
leaves one half of a word as it was, so the join also asks for that half in its original
letters: words that only look alike in the small alphabet hardly ever meet.  What meets is
compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.llm.rolling import BASE, BASE_INVERSE, mix
from tabinsight.session import written_once

#: Letters of a word: Latin ones, with accents.
LETTERS = "A-Za-zÀ-ÿ"
#: Symbols that letters are hashed to.
SYMBOLS = 4
#: Characters of a text that are searched at once.
SEARCHED = 1 << 20
#: Different words that a task counts before it passes the counts on.
COUNTED = 500_000
#: Keys computed at once.
KEYS = 1 << 20


def slices(text: str) -> Iterator[str]:
    """Cut a long text after about ``SEARCHED`` characters each, never within a word."""
    other, start = re.compile(f"[^{LETTERS}]"), 0
    while len(text) - start > SEARCHED:
        end = other.search(text, start + SEARCHED)
        if end is None:
            break
        yield text[start : end.start()]
        start = end.start()
    yield text[start:] if start else text


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """word, n: how often each word of ``min_length`` letters or more occurs in all texts.
    A-Z count as lower case."""

    def count(batches):
        words, found = re.compile(f"[{LETTERS}]{{{min_length},}}").findall, Counter()

        def passed_on():
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for part in slices(text.as_py() or ""):
                    # Only bytes have a lower case that leaves other letters alone.
                    found.update(words(part.encode().lower().decode()))
                if len(found) > COUNTED:
                    yield passed_on()
                    found.clear()
        yield passed_on()

    counted = docs.select(docs["text"].cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def powers(n: int, base: np.uint64) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64))])


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, ... columns."""
    sums = np.zeros((values.shape[0], values.shape[1] + 1), np.uint64)
    np.cumsum(values, axis=1, out=sums[:, 1:])
    return sums


def keys_of(letters: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of words of one length, given as rows of code points: (own, near).

    A key stands for a reduced word together with one half of the original.  ``own`` are a
    word's two; ``near`` those of the reduced words one edit away.  An insertion is a deletion
    in the other word, and a replacement is listed where the symbol grows, so that one of two
    near words always lists the other.
    """
    n, length = letters.shape
    up, down = powers(length + 1, BASE), powers(length + 1, BASE_INVERSE)
    exact = mix(letters.astype(np.uint64) + np.uint64(1))
    symbol = (exact >> np.uint64(40)) % np.uint64(SYMBOLS)
    value = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))
    reduced, original = running(value[symbol.astype(np.int64)] * up[:length]), running(exact * up[:length])

    def key(word, half, size):
        return mix(mix(word + np.uint64(size)) + half)

    def halves(size, cut):
        """The first letters of a word of ``size``, and its last ones from ``cut`` on."""
        return original[:, size // 2], (original[:, -1] - original[:, cut]) * down[cut] + np.uint64(1)

    first, last = halves(length, length // 2)
    own = np.stack([key(reduced[:, -1], first, length), key(reduced[:, -1], last, length)], axis=1)
    near = [own]
    for step in range(1, SYMBOLS):
        # Where the symbol cannot grow by this step, the word's own key stands in.
        grown = np.minimum(symbol + np.uint64(step), np.uint64(SYMBOLS - 1)).astype(np.int64)
        changed = reduced[:, -1:] + (value[grown] - value[symbol.astype(np.int64)]) * up[:length]
        half = np.where(np.arange(length) >= length // 2, first[:, None], last[:, None])
        near.append(np.where(symbol + np.uint64(step) < SYMBOLS, key(changed, half, length), own[:, :1]))
    if length > shortest:
        rest = length - 1
        first, last = halves(rest, rest // 2 + 1)
        shorter = reduced[:, :-1] + (reduced[:, -1:] - reduced[:, 1:]) * BASE_INVERSE
        half = np.where(np.arange(length) >= rest // 2, first[:, None], last[:, None])
        near.append(key(shorter, half, rest))
    return own.view(np.int64), np.concatenate(near, axis=1).view(np.int64)


def with_keys(words: DataFrame, min_length: int) -> DataFrame:
    """Add the arrays ``own`` and ``near`` to word and n."""

    def add(batches):
        for batch in batches:
            lengths = pa.compute.utf8_length(batch.column(0)).to_numpy()
            for length in np.unique(lengths).tolist():
                same = np.flatnonzero(lengths == length)
                step = max(1, KEYS // (length * (SYMBOLS + 1)))
                for a in range(0, len(same), step):
                    some = batch.take(pa.array(same[a : a + step]))
                    letters = np.array(some.column(0).to_pylist(), f"<U{length}").view(np.uint32).reshape(-1, length)
                    lists = []
                    for keys in keys_of(letters, min_length):
                        keys = np.sort(keys, axis=1)
                        fresh = np.concatenate([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
                        offsets = np.concatenate([[0], np.cumsum(fresh.sum(axis=1))]).astype(np.int32)
                        lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[fresh])))
                    yield pa.RecordBatch.from_arrays([*some.columns, *lists], ["word", "n", "own", "near"])

    return words.select("word", "n").mapInArrow(add, "word string, n long, own array<long>, near array<long>")


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """Every two words that differ by one inserted, deleted or replaced letter, both ways
    round: word, n, near, near_n."""
    keyed = with_keys(words, min_length)
    one = keyed.select("word", "n", F.explode("near").alias("key"))
    two = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("own").alias("key"))
    met = one.join(two, "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    back = [F.col(c).alias(d) for c, d in (("near", "word"), ("near_n", "n"), ("word", "near"), ("n", "near_n"))]
    way = F.array(F.struct("word", "n", "near", "near_n"), F.struct(*back))
    return met.select(F.explode(way).alias("way")).select("way.*").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last one: word, root.  Each turn doubles the steps."""
    found = written_once(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        met = found.join(further, F.col("root") == F.col("_word"), "left")
        found = written_once(met.select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of all texts by the spelling that they are likely variants of.

    Words are runs of Latin letters with A-Z in lower case, of ``min_length`` letters or more,
    that occur ``min_count`` times or more.  A word's form is the most frequent word one edit
    away (of equally frequent ones the first in code-point order), if that is at least
    ``times`` as frequent.  Returns word, form (or null), root (the last form of forms, or the
    word itself), n, n_near (words one edit away) and form_n.  Null and empty texts have no
    words; no words give an empty result.  Only the column ``text`` is read, and repeated rows
    count as often as they come.
    """
    words = written_once(word_counts(docs, min_length).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words, min_length).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    likely = -F.col("best.n") >= times * F.col("n")
    near = near.select("word", "n_near", F.when(likely, F.col("best.word")).alias("form"), F.when(likely, -F.col("best.n")).alias("form_n"))
    near = written_once(near, "near_words")
    out = words.join(near, "word", "left").join(roots(near.where("form is not null")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
