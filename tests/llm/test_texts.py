"""Operators on texts against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabinsight.llm import bpe, fingerprints, jaccard, mixing, quality, repeats, token_counts, toxicity, url_rules
from tabinsight.llm.vocabulary import SPLIT_PATTERN, read_merges, read_ranks

ODD_TEXTS = [None, "", " ", "\n\t", "a", "é", "one two", "same text here again", "same text here again", "x" * 30_000, "日本語 text 😀", "a  b   c\n\n d"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts, and columns named like helpers."""
    rows = [(i, t, None if i % 3 else "s", 1, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n int, block string").repartition(3)


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


def random_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["the", " a", "é", "ß!", "\n", " ", "  ", "12", "'s", "中文", "😀", "\t", "zz", "́", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(n)]


def test_token_counts_match_the_library(spark, odd, none):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(file), token_counts.TokenCounter(*read_merges(file))
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for t in random_texts(2000, 1):
        assert counter.count(t) == size(t)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(odd, file, 3).collect()}
    assert found == {i: (len((t or "").encode()), size(t or ""), size(t or "") > 3) for i, t in enumerate(ODD_TEXTS)}
    assert token_counts.token_counts(none, file, 3).count() == 0


def test_bpe_matches_the_library_and_decodes(spark, odd, none):
    import tiktoken

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = bpe.ByteBpe(read_ranks(file))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for t in random_texts(2000, 2):
        packed = own.encode(t)
        assert list(array("I", packed)) == library.encode_ordinary(t) and own.decode(packed) == t.encode()
    for r in bpe.encoded(odd, file, with_ids=True).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and r.n_tokens == len(r.ids)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.encoded(none, file).count() == 0


def test_bpe_table_survives_edits():
    own = bpe.ByteBpe(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    rng = random.Random(3)
    for _ in range(30):
        data = bytes(rng.choices(b"abcdef ", k=600))
        a = rng.randint(0, 300)
        b, new = a + rng.randint(0, 20), bytes(rng.choices(b"xyz", k=rng.randint(0, 9)))
        after, table = own.replaced(data, own.last_tokens(data, []), a, b, new)
        assert after == data[:a] + new + data[b:] and table == own.last_tokens(after, [])


def removed_bytes(docs: list[tuple[int, str | None]], length: int) -> dict:
    """By comparing every window with all earlier ones."""
    seen, out = set(), {}
    for i, t in sorted(docs):
        data = (t or "").encode()
        keep = np.ones(len(data), bool)
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                keep[p : p + length] = False
            seen.add(data[p : p + length])
        runs = int((np.diff(np.concatenate([[0], ~keep])) == 1).sum()) if len(data) else 0
        out[i] = (len(data), runs, bytes(np.frombuffer(data, np.uint8)[keep]))
    return out


@pytest.mark.parametrize("length, together", [(5, 1000), (20, 2), (100, 1000), (100, 2)])
def test_repeats_match_a_search_of_every_window(spark, monkeypatch, length, together):
    monkeypatch.setattr(repeats, "COMPARED_TOGETHER", together)
    rng = random.Random(length + together)
    pool = ["".join(rng.choices("ab é", k=rng.randint(1, 3 * length))) for _ in range(10)]
    docs = [(i, "".join(rng.choices(pool, k=rng.randint(0, 5))) + "a" * rng.choice([0, length + 3])) for i in range(60)]
    docs += [(100, None), (101, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in repeats.without_repeats(df, length).collect()}
    assert found == removed_bytes(docs, length)


def test_repeats_of_odd_rows(odd, none):
    found = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(odd).collect()}
    expected = removed_bytes(list(enumerate(ODD_TEXTS)), 100)
    assert found == {i: kept for i, (_, _, kept) in expected.items()}
    assert repeats.without_repeats(none).count() == 0


def test_repeats_keep_one_of_repeated_rows(spark):
    long, other = "".join(map(str, range(100))), "".join(map(str, range(900, 800, -1)))
    rows = [(1, long, "x"), (1, long, "x"), (2, "short", "y"), (2, "short", "y"), (3, other, "z"), (3, "another text", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    found = sorted((r.doc_id, bytes(r.kept).decode(), r.spans) for r in repeats.without_repeats(df, carried=["spans"]).collect())
    assert found == sorted([(1, "", "x"), *rows[1:]])


def test_corpus_stages_keep_rows_without_id(spark):
    a, b = "".join(map(str, range(100))), "".join(f"{i} " for i in range(900, 800, -1))
    rows = [(None, a, "x"), (1, a, "x"), (None, b, "y"), (None, b, "y"), (None, "short", None), (None, None, "z"), (None, None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    cut = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in repeats.without_repeats(df).collect())
    assert cut == sorted([(0, len(a), 0), (1, len(a), len(a)), (0, len(b), 0), (0, len(b), len(b)), (0, 5, 5), (0, 0, 0), (0, 0, 0)])
    groups = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_groups(df).collect()]
    assert len(groups) == len(rows) and groups.count((None, 1, 1)) == 1 and groups.count((None, 0, None)) == 2
    assert len({c for i, n, c in groups if n == 96}) == 1
    left = corpus_pipeline.drop_near_copies(spark, df.withColumn("n_chars", F.length("text").cast("long")), "")
    left = corpus_pipeline.cut_repeated_passages(spark, left, "")
    order = lambda found: sorted(found, key=str)
    assert order(tuple(r)[:3] for r in left.collect()) == order([(1, a, "x"), (None, b, "y"), (None, "short", None), (None, "", "z"), (None, "", "z")])


def grouped(docs: list[tuple[int, str | None]], width: int, percent: int) -> dict:
    """By comparing every pair of sets."""
    sets = {}
    for i, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(w[j : j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(4, 85), (1, 60)])
def test_similar_groups_match_all_pairs(spark, width, percent):
    rng = random.Random(width)
    words = [f"w{i}" for i in range(60)]
    bases = [rng.choices(words, k=rng.randint(3, 60)) for _ in range(12)]
    docs = []
    for i in range(150):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(words).upper()
        docs.append((i, " ".join(text)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(df, width, percent).collect()}
    assert found == grouped(docs, width, percent)


def test_similar_groups_of_odd_rows(odd, none):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(odd, 4, 85).collect()}
    assert found == grouped(list(enumerate(ODD_TEXTS)), 4, 85)
    assert jaccard.similar_groups(none).count() == 0


def test_near_copies_of_repeated_ids(spark):
    a, b, c = ("one two three four five six", "seven eight nine ten eleven", "red green blue white black")
    rows = [(1, a), (1, a), (2, b), (2, c), (3, a.upper()), (4, c), (5, ""), (5, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in jaccard.one_of_each_group(df).collect()]
    assert len(kept) == 4 and (1, a) in kept and (5, "") in kept and {t for _, t in kept} == {a, b, c, ""}
    assert sorted(r.doc_id for r in jaccard.similar_groups(df).collect()) == [i for i, _ in rows]


def test_fingerprints_of_edited_texts(spark, odd, none):
    found = {r.doc_id: r for r in fingerprints.edit_fingerprints(odd).collect()}
    texts = [t or "" for t in ODD_TEXTS]
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        half = len(t) // 2
        edited = t[: len(t) - half] + texts[i - 1][:half]
        assert found[i].n_chars == len(t)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
    assert found[7].fingerprint == found[8].fingerprint and found[8].near_next == 1
    assert fingerprints.edit_fingerprints(none).count() == 0


def test_fingerprints_estimate_likeness_and_containment(spark):
    a, b = [f"a{i}" for i in range(4000)], [f"b{i}" for i in range(4000)]
    df = spark.createDataFrame([(" ".join(a + b[:2000]), " ".join(a))], "x string, y string")
    for c in "xy":
        df = fingerprints.with_fingerprint(df, c, f"f{c}", 1024)
    x, y = F.col("fx"), F.col("fy")
    r = df.select(fingerprints.likeness(x, y, 1024), fingerprints.containment(y, x, 1024), fingerprints.distinct_shingles(x, 1024)).first()
    assert r[0] == pytest.approx(2 / 3, abs=0.06) and r[1] == pytest.approx(1, abs=0.12) and r[2] == pytest.approx(6000, rel=0.12)


def test_url_verdicts(spark):
    rules = url_rules.url_rules(spark, [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "bad.org")])
    cases = {
        "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://WWW.Example.com/en/x?y=/de/": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://a.b.example.com/en": ("a.b.example.com", "/en", "com/", "allow"),
        "ftp://x.net/es/#top": ("x.net", "/es/", "net/es/", "block"),
        "http://notexample.net/fr/": ("notexample.net", "/fr/", None, "allow"),
        "http://very.bad.org?q": ("very.bad.org", "", "bad.org", "block"),
        "http://com": ("com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judged_urls(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))
    assert url_rules.judged_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judged_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_best_segments_match_a_search_of_all():
    rng = random.Random(5)
    for _ in range(200):
        hits = [(i, rng.choice([0.5, 1.0, 3.0])) for i in sorted(rng.sample(range(60), rng.randint(1, 12)))]
        score = np.full(60, -0.7)
        for i, s in hits:
            score[i] = s
        best = max(score[a : b + 1].sum() for a in range(60) for b in range(a, 60))
        assert max(s for _, _, s in toxicity.best_segments(hits, 0.7)) == pytest.approx(best)


def labelled(spark, n: int = 400):
    """Made-up texts: every fourth has marked words, every fifth shouts."""
    rng = random.Random(6)
    rows = []
    for i in range(n):
        words = rng.choices([f"word{chr(97 + k)}" for k in range(26)], k=80)
        if i % 4 == 0:
            words[10:14] = ["grumble", "snarl"] * 2
        text = " ".join(words)
        rows.append((i, text.upper() + "!!!" if i % 5 == 0 else text, int(i % 4 == 0), int(i % 5 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_and_quality_learn_from_labels(spark, odd, none):
    docs = labelled(spark)
    known = docs.where("doc_id % 3 != 1").select("doc_id", "toxic", "quality")
    model = toxicity.fit_toxicity(docs, known)
    for r in docs.join(toxicity.toxicity(docs, model), "doc_id").collect():
        assert (r.score >= 0.7) == bool(r.toxic) and bool(r.passages) == bool(r.toxic)
    for r in docs.join(quality.quality_of(docs, known), "doc_id").collect():
        assert (r.score >= 0.5) == bool(r.quality)
    assert toxicity.toxicity(odd, model).where("score between 0 and 1").count() == len(ODD_TEXTS)
    assert toxicity.toxicity(odd, toxicity.fit_toxicity(odd, known.limit(0))).where("score < 0.5").count() == len(ODD_TEXTS)
    assert quality.quality_of(odd, known.limit(0)).where("score between 0 and 1").count() == len(ODD_TEXTS)
    assert toxicity.toxicity(none, model).count() == 0 and quality.quality_of(none, known).count() == 0


def test_mixing_meets_its_targets(spark, odd, none):
    shares = {"a": 9000.0, "b": 900.0, "c": 100.0}
    a = mixing.mixing_exponent(shares, 10_000, False, entropy_share=0.8)
    assert mixing.entropy(mixing.weights_at(shares, a)) == pytest.approx(0.8 * np.log(3))
    a = mixing.mixing_exponent(shares, 10_000, False, most_passes=3)
    assert mixing.most_repeated(shares, mixing.weights_at(shares, a), 10_000, False)[1] == pytest.approx(3)

    docs = spark.range(6000).selectExpr("id AS doc_id", "if(id % 10 < 8, 'big', concat('s', id % 10)) AS source", "'ten words' AS text")
    drawn = mixing.mixed(docs, entropy_share=0.9)
    tokens = {r.source: r.n for r in docs.groupBy("source").agg(F.count("*").alias("n")).collect()}
    wanted = mixing.weights_at(tokens, mixing.mixing_exponent(tokens, 6000, False, 0.9, 4.0))
    got = {r.source: r.n for r in drawn.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert all(got[s] == pytest.approx(6000 * w, rel=0.05) for s, w in wanted.items())
    assert drawn.select("doc_id", "pass").distinct().count() == drawn.count()
    assert mixing.mixed(docs, whole=True).select("doc_id").distinct().count() == 6000
    assert mixing.mixed(odd, whole=True).select("doc_id").distinct().count() == len(ODD_TEXTS)
    assert mixing.mixed(none).count() == 0


def test_stages_leave_other_columns_alone(spark):
    """Columns named like the helpers of the operators come back with their own values."""
    names = ["key", "kept", "removed", "n_bytes", "s", "passes", "blocks", "share", "b2", "pass", "place", "rest", "row", "n_chars"]
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices([f"word{k}" for k in range(500)], k=60)), "ab"[i % 2], "en", *[i * 100 + k for k in range(len(names))]) for i in range(40)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, source string, lang string", *[f"`{n}` long" for n in names]]))
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    stages = {
        "toxicity": toxicity.without_toxic(docs, model, corpus_pipeline.TOXIC),
        "near copies": corpus_pipeline.drop_near_copies(spark, docs, ""),
        "repeated passages": corpus_pipeline.cut_repeated_passages(spark, docs, ""),
        "source mix": corpus_pipeline.mix_sources(spark, docs, ""),
    }
    assert list(stages) == [name for name, _ in corpus_pipeline.STAGES[:-1]]
    for name, left in stages.items():
        assert left.columns == docs.columns, name
        found = {tuple(r) for r in left.drop("n_chars").collect()}
        assert found == {r[:-1] for r in rows}, name
    assert corpus_pipeline.cut_repeated_passages(spark, docs.drop("n_chars"), "").columns == docs.columns[:-1]


def test_rare_characters_are_cut_as_the_library_does():
    """Letters, numbers and signs that only some Unicode versions know, from all planes."""
    import tiktoken

    own = bpe.ByteBpe(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for c in [*range(0x250, 0x33000, 61), *range(0x33000, 0x110000, 4099)]:
        if not 0xD800 <= c < 0xE000:
            text = f"a{chr(c)}a1{chr(c)}1 {chr(c)}!"
            assert list(array("I", own.encode(text))) == library.encode_ordinary(text), hex(c)
