"""Secrets in texts: by their form, and by how little a compressor can make of them.

Passwords, access keys and long hexadecimal strings have forms of their own.  Other secrets
stand out because nothing around them, and no identifier in use, says anything about them.  So
every long string near a word like "token" is compressed after its surroundings, by a
compressor that is primed with the identifiers found near such words.  What adds as many bytes
as it is long is new, and reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets with a form of their own, in the order in which equal starts are listed.
FORMS = ("assign", "access", "hex")
#: A name, a colon or equals sign, and a value.
ASSIGNED = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
SHORTEST_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")

#: Words near which a string may be a secret, and parts of them that are quick to look for.
SENSITIVE = re.compile(r"(?ai)pass(?:word|wd|phrase|code)|pwd|secret|token|credential|authorization|bearer|signature|(?:api|access|private|client|account|encryption|ssh)[ _-]?key")
SENSITIVE_PARTS = ("pass", "pwd", "secret", "token", "credential", "authorization", "bearer", "signature", "key")
#: How far from such a word a string may start.
REACH = 48
#: Strings that may be secrets: long, with letters and digits.
LONG = 16
LONG_STRING = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{16}")
CANDIDATE = re.compile(r"(?=[A-Za-z+/_.-]*[0-9])(?=[0-9+/_.-]*[A-Za-z])[A-Za-z0-9+/_.-]+={0,2}")
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z_]{4,40}(?![A-Za-z0-9+/_=.-])")
#: Characters before and after a candidate that its novelty is measured against.
BEFORE, AFTER = 240, 80
#: Bytes that a candidate must add for each of its own.
NOVEL = 0.95
#: The dictionary holds the most frequent identifiers, up to this many.
DICTIONARY_WORDS = 8000
LEVEL = 12


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())]))


def formed(text: str, lower: str) -> list[tuple[str, int, int]]:
    """Secrets with a form of their own.  A name whose value is short hides no other name in it."""
    found = []
    if any(name in lower for name in ASSIGNED_NAMES):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [("hex", *m.span()) for m in LONG_HEX.finditer(text)]


def sensitive_places(text: str, lower: str) -> Iterator[int]:
    """Where words end near which a string may be a secret."""
    if any(part in lower for part in SENSITIVE_PARTS):
        for m in SENSITIVE.finditer(text):
            yield m.end()


def identifiers(docs: DataFrame) -> DataFrame:
    """word, n: identifiers in the surroundings of sensitive words, over all texts."""

    def count(batches):
        for batch in batches:
            found = Counter()
            for text in batch.column(0).to_pylist():
                done = 0
                for at in sensitive_places(text, text.lower()):
                    start = max(done, at - BEFORE)
                    done = max(start, at + AFTER)
                    found.update(IDENTIFIER.findall(text, start, done))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    texts = docs.where(docs["text"].isNotNull()).select(docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def identifier_dictionary(docs: DataFrame, most: int = DICTIONARY_WORDS) -> bytes:
    """The ``most`` frequent identifiers near sensitive words; the compressor reaches the last
    ones most cheaply, so the most frequent come last."""
    top = identifiers(docs).where("n > 1").orderBy(F.desc("n"), "word").limit(most).collect()
    return " ".join(r.word for r in reversed(top)).encode()


def novelty_after(dictionary: bytes) -> Callable[[str, int, int], float]:
    """A function of (text, start, end): the compressed bytes that a string adds to its
    surroundings, for each byte of its own."""
    primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) >= 8 else None
    if primed:
        primed.precompute_compress(level=LEVEL)
    pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False).compress

    def novelty(text: str, start: int, end: int) -> float:
        around = (text[max(0, start - BEFORE) : start] + text[end : end + AFTER]).encode()
        string = text[start:end].encode()
        return (len(pack(around + string)) - len(pack(around))) / len(string)

    return novelty


def candidates(text: str, lower: str) -> Iterator[tuple[int, int]]:
    """Long strings that start close behind a sensitive word."""
    last = -1
    for at in sensitive_places(text, lower):
        for run in LONG_STRING.finditer(text, max(at, last), at + REACH + LONG):
            m = CANDIDATE.match(text, run.start())
            if m:
                last = m.end()
                yield m.span()
                break


def secret_spans(text: str, novelty: Callable[[str, int, int], float]) -> list[Span]:
    """All secrets of a text by start; novel strings within others are not listed again."""
    lower = text.lower()
    forms = formed(text, lower)
    found = []
    for start, end in candidates(text, lower):
        if not any(a < end and start < b for _, a, b in forms) and (share := novelty(text, start, end)) >= NOVEL:
            found.append(Span("novel", start, end, share))
    found += [Span(kind, a, b, novelty(text, a, b)) for kind, a, b in forms]
    order = (*FORMS, "novel")
    return sorted(found, key=lambda s: (s.start, order.index(s.kind)))


def with_secrets(docs: DataFrame, dictionary: bytes | None = None) -> DataFrame:
    """doc_id and ``secrets``: the secrets in each whole text, in order.

    A secret has a kind (assign, access or hex by its form, otherwise novel), start and end in
    characters, and its novelty.  ``dictionary`` holds known identifiers; by default it is made
    from ``docs``.  Null and empty texts have no secrets.  Every row gives one row, also where
    ids repeat or are missing; other columns than doc_id and text are not read.
    """
    known = docs.sparkSession.sparkContext.broadcast(identifier_dictionary(docs) if dictionary is None else dictionary)

    def search(batches):
        novelty = novelty_after(known.value)
        for batch in batches:
            spans = [[s._asdict() for s in secret_spans(text, novelty)] if text else [] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], ["doc_id", "secrets"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(search, "doc_id long, secrets array<struct<kind: string, start: long, end: long, novelty: double>>")
