"""Quality scores of documents from a few statistics of their text.

Random Fourier features approximate a Gaussian kernel over the statistics.  Every partition
adds up its share of the normal equations, the sums give ridge weights, and an isotonic
curve turns the ridge scores into probabilities.
"""

from __future__ import annotations

import math
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.llm.texts import id_and_text
from tabinsight.session import written_once

#: Fourier features, and with them the side of the normal equations.
FEATURES = 256
RIDGE = 1e-3
#: Tasks that add up normal equations, at most; each sends its sums to Spark's driver.
SUMMING_TASKS = 32
#: Steps of the ridge score that the isotonic curve tells apart.
STEPS = 500


def statistics(text: str) -> list[float]:
    """Size, kinds of characters, word lengths and repetition of one text."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n = max(len(data), 1)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    blank, other = counts[9:14].sum() + counts[32], counts[128:].sum()
    signs = len(data) - upper - lower - digits - blank - other
    words = text.split()
    m = max(len(words), 1)
    lines = text.split("\n")
    return [
        math.log1p(len(data)),
        math.sqrt(upper / n),
        math.sqrt(digits / n),
        math.sqrt(signs / n),
        math.sqrt(other / n),
        math.sqrt((counts[33:48].max() + counts[58:65].max() + counts[91:97].max() + counts[123:127].max()) / n),
        math.log1p((len(data) - blank) / m),
        len(set(words)) / m,
        sum(map(eq, words, words[1:])) / m,
        len(set(lines)) / len(lines),
        math.log1p(m / len(lines)),
    ]


N_STATISTICS = len(statistics(""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text (null: empty)."""

    def measure(batches):
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return id_and_text(docs).mapInArrow(measure, "doc_id long, stats array<double>")


def fourier(stats: np.ndarray, model: dict) -> np.ndarray:
    """Random Fourier features of standardized statistics, and a constant."""
    x = np.clip((stats - model["mean"]) / model["spread"], -8, 8)
    waves = np.cos(x @ model["frequencies"] + model["phases"]) * math.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(x))])


def fit_quality(stats: DataFrame, labels: DataFrame, seed: int = 0) -> dict:
    """Fit a model on all labelled rows (stats: doc_id, stats; labels: doc_id, quality 0 or 1).

    Four fifths of them give the ridge weights, the rest the isotonic curve.  Rows with a
    null id or label are left out; without any labelled row every score is 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") > 0).cast("double").alias("y")
    )
    rows = stats.join(known, "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(5))).select("stats", "y", "part")
    moments = rows.agg(*[f(F.get("stats", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]).first()
    mean, spread = np.array([x or 0.0 for x in moments]).reshape(2, -1)
    rng = np.random.default_rng(seed)
    model = {
        "mean": mean,
        "spread": np.maximum(spread, 1e-3),
        "frequencies": rng.normal(0, 0.5 / math.sqrt(N_STATISTICS) * 2, (N_STATISTICS, FEATURES)),
        "phases": rng.uniform(0, 2 * math.pi, FEATURES),
    }

    def add_up(batches):
        side = FEATURES + 1
        total = np.zeros((side, side + 1))
        for batch in batches:
            if batch.num_rows:
                z = fourier(np.array(batch.column(0).to_pylist()), model)
                total[:, :side] += z.T @ z
                total[:, side] += z.T @ np.array(batch.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = rows.where("part > 0").select("stats", "y").coalesce(SUMMING_TASKS).mapInArrow(add_up, "sums binary").collect()
    sums = sum((np.frombuffer(p.sums).reshape(FEATURES + 1, FEATURES + 2) for p in parts), np.zeros((FEATURES + 1, FEATURES + 2)))
    n = max(sums[-1, FEATURES], 1.0)
    model["weights"] = np.linalg.solve(sums[:, :-1] / n + RIDGE * np.eye(FEATURES + 1), sums[:, -1] / n)

    # The curve needs only a count and a mean for each step of the score.
    raw = ridge_scores(rows.where("part = 0").select(F.lit(0).cast("long").alias("doc_id"), "stats", "y"), model)
    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), F.col("raw"))) * STEPS)
    steps = raw.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.avg("y").alias("y")).orderBy("step").collect()
    model["curve"] = isotonic([(r.step / STEPS, r.n, r.y) for r in steps])
    return model


def isotonic(steps: list[tuple[float, int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring steps until their means rise: the curve's corners (score, mean).

    Each pool's mean is drawn towards one half by one imagined example of either label.
    """
    pools: list[list[float]] = []  # first score, last score, weight, mean
    for x, n, y in steps:
        pools.append([x, x, n, y])
        while len(pools) > 1 and pools[-2][3] >= pools[-1][3]:
            _, last, n2, y2 = pools.pop()
            first, _, n1, y1 = pools[-1]
            pools[-1] = [first, last, n1 + n2, (n1 * y1 + n2 * y2) / (n1 + n2)]
    corners = [(x, (n * y + 1) / (n + 2)) for a, b, n, y in pools for x in sorted({a, b})] or [(0.0, 0.5)]
    x, y = np.array(corners).T
    return x, np.maximum.accumulate(y)


def ridge_scores(rows: DataFrame, model: dict) -> DataFrame:
    """Add ``raw``, the ridge score, to rows of (doc_id, stats, ...)."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", raw double"

    def score(batches):
        for batch in batches:
            z = fourier(np.array(batch.column(1).to_pylist()).reshape(-1, N_STATISTICS), model)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(z @ model["weights"])], [*batch.schema.names, "raw"])

    return rows.mapInArrow(score, schema)


def quality(stats: DataFrame, model: dict) -> DataFrame:
    """Score every row of ``text_statistics``: doc_id and score (0 to 1, higher is better)."""
    x, y = model["curve"]

    def calibrate(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.interp(batch.column(2).to_numpy(), x, y))], ["doc_id", "score"])

    return ridge_scores(stats, model).mapInArrow(calibrate, "doc_id long, score double")


def quality_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and score them all; texts are read once."""
    stats = written_once(text_statistics(docs), "text_statistics")
    return quality(stats, fit_quality(stats, labels))
