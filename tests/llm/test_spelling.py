"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tabinsight.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts: list[str | None], min_length: int, min_count: int, times: int) -> dict:
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c.isascii() else c for c in run)] += 1
    n = {w: k for w, k in counts.items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@pytest.mark.parametrize("min_length, min_count, times", [(7, 2, 10), (3, 1, 2), (1, 1, 1000)])
def test_variants_match_all_pairs(spark, min_length, min_count, times):
    rng = random.Random(min_length)
    words = ["".join(rng.choices("abéßz", k=rng.randint(max(1, min_length - 1), min_length + 3))) for _ in range(40)]
    texts = [None, "", "÷ ×", "ab" * 3000, "Éa éA ÉA"]
    for i in range(300):
        word = words[int(40 * rng.random() ** 4)]
        for _ in range(rng.choice([0, 0, 0, 0, 1, 2])):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", *"abéßz"]) + word[at + rng.randint(0, 1) :]
        texts.append(f"{word.upper() if i % 7 == 0 else word}, {words[0]} 12 {words[0]}")
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string").repartition(3)
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs, min_length, min_count, times).collect()}
    assert found == variants(texts, min_length, min_count, times)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0 and spelling.spelling_variants(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "SEARCHED", 5)
    text = "one two threeeeeee four, five " * 3
    assert "".join(spelling.slices(text)) == text
    assert [w for part in spelling.slices(text) for w in re.findall("[a-z]+", part)] == re.findall("[a-z]+", text)
