"""Secrets in texts.  All passwords, keys and tokens here are made up for the tests."""

from __future__ import annotations

import random
import re

from tabinsight.llm import secrets

HEX = "0123456789abcdef0123456789abcdef"
ODD = [None, "", " ", "token", "token=" + "x" * 50_000, "secret : \"abc12\" secret: token: abcdef1", "AKIA" + "A" * 15, "😀 AKIA" + "B" * 16 + " é password='hunter22'", HEX[:23], f"x{HEX}y", "AKIA"]


def by_form(text: str) -> list[tuple[str, int, int]]:
    """Every form searched by itself, short matches dropped afterwards."""
    named = re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
    found = [(m.start(), 0, m.end()) for m in named if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secrets.FORMS[k], a, b) for a, k, b in sorted(found)]


def test_forms_match_a_plain_search(spark):
    rng = random.Random(1)
    parts = ["token", "Secret", "api_key", "apiKey", "ſecret", "=", ": ", "'", '"', " ", "AKIA", "AKIAQQQQQQQQQQ", "ABC123", "deadbeef", "0123456789", "x", "é", "\n", "-"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(2000)]
    docs = spark.createDataFrame([(None if i % 50 == 9 else i // 2, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, secrets string").repartition(1)
    found = secrets.with_secrets(docs.sortWithinPartitions("doc_id")).collect()
    assert len(found) == len(texts)
    forms = lambda spans: tuple((s[0], s[1], s[2]) for s in spans if s[0] != "novel")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    expected = [(None if i % 50 == 9 else i // 2, tuple(by_form(t or ""))) for i, t in enumerate(texts)]
    assert sorted([(r.doc_id, forms(r.secrets)) for r in found], key=key) == sorted(expected, key=key)
    assert secrets.with_secrets(docs.limit(0)).count() == 0


def test_new_strings_are_told_from_identifiers():
    known = "connection settings service_account authentication configuration token_provider".encode()
    novelty = secrets.novelty_after(known)
    spans = lambda text: [text[s.start : s.end] for s in secrets.secret_spans(text, novelty)]
    assert spans("private key: Zx81kQpLm29vTr5sYw00b, done") == ["Zx81kQpLm29vTr5sYw00b"]
    assert spans("pwd=Zx81kQpLm29vTr5sYw== and more") == ["Zx81kQpLm29vTr5sYw=="]
    assert spans("the secret of configuration_settings_service_account2") == []
    assert spans("Zx81kQpLm29vTr5sYw00b has no word that gives it away") == []
    assert spans("bearer " + "x" * 100 + " Zx81kQpLm29vTr5sYw00b") == []


def test_dictionary_holds_frequent_identifiers_near_sensitive_words(spark):
    texts = ["client_name has a token for client_name", "client_name other_name secret", "far_away " + "." * 600 + " password other_name", "never_near never_near", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert secrets.identifier_dictionary(docs).split() == [b"other_name", b"client_name"]
    assert secrets.identifier_dictionary(docs, most=1) == b"client_name"
