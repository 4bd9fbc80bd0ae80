"""Toxic passages in whole texts, found as maximum-scoring segments.

Words get log-odds of toxic against clean labelled texts, smoothed by a Dirichlet prior.
One linear scan then finds every maximal segment of a text whose words add up to more than
their neighbourhood.  The best segment of a clean text of n words follows an extreme-value
(Gumbel) law; the part of each segment's score above what that law expects is the evidence
against the text, and a logistic curve turns it into a probability.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.llm.texts import id_and_text

#: Labelled texts a model is fitted on, at most; a hash of the id chooses among more.
FIT_TEXTS = 20_000
#: Words with weights a model has, at most: the most significant ones.
MODEL_WORDS = 100_000
#: What a word's log-likelihood ratio must exceed the logarithm of the number of words by.
SIGNIFICANT = 1.0
#: What each other word takes off a segment.
GAP_COST = 0.1
WORD = r"[^\W\d_]+"
#: Letters of a word's beginning, which has a weight of its own: it covers rare forms.
START = 4


def best_segments(hits: list[tuple[int, float]], gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score), in text order.

    ``hits`` are the (position, positive score) pairs of a text; every word between two
    hits costs ``gap_cost``.  Each segment on the stack keeps the running total before and
    after it, so every hit is pushed once and merged at most once.
    """
    stack: list[tuple[int, int, float, float]] = []
    total, at = 0.0, -1
    for i, score in hits:
        total -= gap_cost * (i - at - 1)
        first, low = i, total
        total += score
        at = i
        while True:
            # The nearest segment that began at a lower total.
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= low:
                k -= 1
            if k < 0 or stack[k][3] >= total:
                break
            first, low = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, i, low, total))
    return [(a, b, high - low) for a, b, low, high in stack]


def word_hits(text: str, weights: dict[str, float], words=re.compile(WORD).findall) -> tuple[int, list[tuple[int, float]]]:
    """How many words a text has, and the (position, weight) of those that mark toxic texts.

    A word without a weight of its own has that of its beginning (``weights["~"]``).
    """
    found = words(text.lower())
    get, starts = weights.get, weights["~"]
    return len(found), [(i, s) for i, w in enumerate(found) if (s := get(w) or starts.get(w[:START]))]


def evidence(segments: list[tuple[int, int, float]], n_words: int, scale: float, shift: float) -> float:
    """Sum of the segments' scores, in units of the clean texts' Gumbel law, above its mode."""
    mode = shift + scale * math.log(max(n_words, 1))
    return sum(max(0.0, (s - mode) / scale) for _, _, s in segments)


def word_weights(texts: DataFrame) -> dict:
    """Log-odds of the words that mark toxic texts, from (text, toxic) rows.

    A word counts once for each distinct text that has it.  Half a text on either side is
    the Dirichlet prior.  Among many words some mark toxic texts by luck, so a word needs a
    likelihood ratio that beats the number of words.
    """
    texts = texts.dropDuplicates(["text", "toxic"])
    sizes = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n1, n0 = (sizes[0] or 0) + 1.0, (sizes[1] or 0) + 1.0
    texts = texts.select("toxic", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}]+)"), 1)).alias("words"))
    starts = F.array_distinct(F.transform("words", lambda w: F.concat(F.left(w, F.lit(START)), F.lit("~"))))
    words = texts.select("toxic", F.explode(F.concat("words", starts)).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("k1"), F.sum(1 - F.col("toxic")).alias("k0")).where("k1 > 1")
    y1, y0, k1, k0 = F.col("k1") + 0.5, F.col("k0") + 0.5, F.col("k1"), F.col("k0")
    odds = F.log(y1 / (n1 - k1)) - F.log(y0 / (n0 - k0))
    part = lambda k, share: F.when(k > 0, k * F.log(k / (k1 + k0) / share)).otherwise(0.0)
    ratio = part(k1, n1 / (n1 + n0)) + part(k0, n0 / (n1 + n0))
    scored = counts.select("word", odds.alias("odds"), ratio.alias("ratio")).persist()
    least = math.log(max(scored.count(), 1)) + SIGNIFICANT
    kept = scored.where((F.col("odds") > 0) & (F.col("ratio") > least)).orderBy(F.col("ratio").desc(), "word").limit(MODEL_WORDS)
    found = {r.word: r.odds for r in kept.collect()}
    scored.unpersist()
    starts = {w[:-1]: odds for w, odds in found.items() if w.endswith("~")}
    return {w: odds for w, odds in found.items() if not w.endswith("~")} | {"~": starts}


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> dict:
    """Fit a model on the labelled documents (labels: doc_id, toxic 0 or 1).

    Four fifths of them give the word weights, the rest the extreme-value law and the
    probability curve.  At most FIT_TEXTS labelled texts are used.  Rows with a null id or
    label are left out; without any toxic example every text gets a low score.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("toxic") > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(FIT_TEXTS)
    )
    texts = id_and_text(docs).join(F.broadcast(chosen), "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)))
    weights = word_weights(texts.where("part > 0"))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def measure(batches):
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column(0), batch.column(1)):
                n, hits = word_hits(text.as_py(), shared.value)
                scores = sorted((s for _, _, s in best_segments(hits)), reverse=True)[:50]
                rows.append((toxic.as_py(), n, scores))
            y, n, s = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(y, pa.int32()), pa.array(n, pa.int64()), pa.array(s, pa.list_(pa.float64()))], ["toxic", "n", "scores"])

    rows = texts.where("part = 0").select("text", "toxic").mapInArrow(measure, "toxic int, n long, scores array<double>").collect()
    clean = [(r.scores[0] if r.scores else 0.0, math.log(max(r.n, 1))) for r in rows if not r.toxic]
    best, size = np.array(clean or [(0.0, 0.0)]).T
    # Moments of a Gumbel law whose mode grows with the logarithm of the length.
    scale = max(0.5, float(np.std(best)) * math.sqrt(6) / math.pi)
    shift = float(np.mean(best - scale * size)) - 0.5772 * scale
    x = np.array([evidence([(0, 0, s) for s in r.scores], r.n, scale, shift) for r in rows])
    y = np.array([float(r.toxic) for r in rows])
    slope, base = logistic(np.log1p(x), y)
    return {"weights": weights, "scale": scale, "shift": shift, "slope": slope, "base": base}


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> tuple[float, float]:
    """Slope and intercept of a ridge-penalised logistic curve, by Newton's steps."""
    w, features = np.zeros(2), np.column_stack([x, np.ones(len(x))])
    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (y - p) - ridge * w
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return (max(float(w[0]), 0.0), float(w[1])) if len(x) else (1.0, -3.0)


def probability(text: str | None, m: dict) -> tuple[float, list[dict]]:
    """A text's score, and the segments that stand out from clean texts of its length."""
    n, hits = word_hits(text or "", m["weights"])
    segments = best_segments(hits) if hits else []
    x = math.log1p(evidence(segments, n, m["scale"], m["shift"]))
    mode = m["shift"] + m["scale"] * math.log(max(n, 1))
    passages = [{"first_word": a, "last_word": b, "score": s} for a, b, s in segments if s > mode]
    return 1 / (1 + math.exp(-max(-30, min(30, m["slope"] * x + m["base"])))), passages


def toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and passages.

    ``passages`` are the segments that stand out from clean texts of that length: first and
    last word (from 0) and score.  Null and empty texts have none and get the score of a
    clean text.  Every row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))

    def score(batches):
        for batch in batches:
            found = [probability(text.as_py(), shared.value) for text in batch.column(1)]
            scores, passages = pa.array([s for s, _ in found], pa.float64()), pa.array([p for _, p in found], passage)
            yield pa.RecordBatch.from_arrays([batch.column(0), scores, passages], ["doc_id", "score", "passages"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double, passages array<struct<first_word: int, last_word: int, score: double>>")


def without_toxic(docs: DataFrame, model: dict, limit: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose texts score below ``limit``; no row is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column = docs.columns.index(text_col)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array([probability(t.as_py(), shared.value)[0] < limit for t in batch.column(column)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
