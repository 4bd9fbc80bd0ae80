"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a byte string, exactly one token can end its encoding.  The table of
these last tokens is filled from left to right: a token fits at the end of a prefix if it
may follow the last token of the shorter prefix before it.  Reading the table backwards
gives the encoding.  Appending bytes only extends the table, and after an edit in the
middle only the entries near the edit change.
"""

from __future__ import annotations

import hashlib
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tabinsight.llm.texts import id_and_text
from tabinsight.llm.token_counts import REMEMBERED, SETTLED_TEXT, remember
from tabinsight.llm.vocabulary import CROWDED_SPACE, SPLIT_PATTERN, read_ranks

NEVER = 1 << 40
#: A letter, a number and another sign, for the kinds of characters the split pattern knows.
KINDS = "a1!"
SPACE = "\u2003"
#: Characters whose kinds are looked up together.
BLOCK = 1024


def kinds_of(characters: set[str]) -> dict[str, str]:
    """What the tokenizer library takes each character for: a letter, a number, another sign or
    white space, shown by one that all Unicode versions agree on.

    The library has no table to ask.  But it gives a text one token if that is in its
    vocabulary and the split pattern leaves it whole.
    """
    import tiktoken

    order = sorted(characters)
    whole = {(k + c).encode(): 256 + i for i, (k, c) in enumerate((k, c) for c in order for k in KINDS)}
    probe = tiktoken.Encoding("kinds", pat_str=SPLIT_PATTERN, mergeable_ranks={bytes([b]): b for b in range(256)} | whole, special_tokens={})
    return {c: next((k for k in KINDS if len(probe.encode_ordinary(k + c)) == 1), SPACE) for c in order}


class ByteBpe:
    """Encoder and decoder for a vocabulary of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.fits: dict[tuple[int, int], bool] = {}
        self.known_words: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}
        self.cut = regex.compile(SPLIT_PATTERN).findall
        self.settled = regex.compile(SETTLED_TEXT).fullmatch
        self.kinds: dict[str, str] = {}
        # The tokens at a token's left (right) edge while merging builds it, smallest first.
        self.left_edge: dict[int, tuple[int, ...]] = {}
        self.right_edge: dict[int, tuple[int, ...]] = {}

    def _edges(self, t: int) -> None:
        """Find the two parts that merging joins last to build token ``t``."""
        text = self.token[t]
        if len(text) == 1:
            self.left_edge[t] = self.right_edge[t] = (t,)
            return
        for cut in range(1, len(text)):
            a, b = self.ranks.get(text[:cut], NEVER), self.ranks.get(text[cut:], NEVER)
            if a < t and b < t and self.may_follow(a, b, t):
                self.left_edge[t] = (*self.edge(self.left_edge, a), t)
                self.right_edge[t] = (*self.edge(self.right_edge, b), t)
                return
        raise ValueError(f"token {t} cannot be built by merging")

    def edge(self, side: dict[int, tuple[int, ...]], t: int) -> tuple[int, ...]:
        if t not in side:
            self._edges(t)
        return side[t]

    def may_follow(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether the bytes of tokens a and b encode as just these two tokens, when only
        merges of a rank under ``before`` are made.

        Merges happen in rank order.  While both tokens grow, the parts that touch at the
        border must never be the next pair to merge; of equal ranks the left one is first.
        """
        left, right = self.edge(self.right_edge, a), self.edge(self.left_edge, b)
        i = j = 0
        while True:
            grow_a = left[i + 1] if i + 1 < len(left) else NEVER
            grow_b = right[j + 1] if j + 1 < len(right) else NEVER
            across = self.ranks.get(self.token[left[i]] + self.token[right[j]], NEVER)
            if across < before and across < grow_a and across <= grow_b:
                return False
            if grow_a == grow_b == NEVER:
                return True
            if grow_a <= grow_b:
                i += 1
            else:
                j += 1

    def last_tokens(self, data: bytes, table: list[int], end: int | None = None) -> list[int]:
        """Extend ``table`` (the last token of each non-empty prefix so far) over ``data``."""
        ranks, fits = self.ranks, self.fits
        for stop in range(len(table) + 1, (len(data) if end is None else end) + 1):
            for start in range(max(0, stop - self.longest), stop):
                t = ranks.get(data[start:stop])
                if t is None:
                    continue
                if start:
                    pair = (table[start - 1], t)
                    fit = fits.get(pair)
                    if fit is None:
                        if len(fits) >= REMEMBERED:
                            fits.clear()
                        fit = fits[pair] = self.may_follow(*pair)
                    if not fit:
                        continue
                table.append(t)
                break
        return table

    def read_back(self, table: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        ids, at = [], len(table)
        while at:
            ids.append(table[at - 1])
            at -= len(self.token[ids[-1]])
        return ids[::-1]

    def replaced(self, data: bytes, table: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Data and table after ``data[start:stop]`` became ``new``.

        Entries before the edit stay.  Behind it, once as many entries in a row as the
        longest token has bytes equal the old ones, all later ones do too.
        """
        after = data[:start] + new + data[stop:]
        shift = len(after) - len(data)
        fresh, same = table[:start], 0
        while len(fresh) < len(after):
            self.last_tokens(after, fresh, len(fresh) + 1)
            old = len(fresh) - shift
            same = same + 1 if old > stop and table[old - 1] == fresh[-1] else 0
            if same >= self.longest:
                return after, fresh + table[old:]
        return after, fresh

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text.  Characters that not all Unicode versions know are cut as the
        tokenizer library takes them, not as the regex module does."""
        if self.settled(text):
            return self.cut(text)
        rare = {c for c in set(text) if not self.settled(c)}
        while new := rare - self.kinds.keys():
            # Texts use neighbours, so a whole block is looked up at once.
            block = ord(new.pop()) // BLOCK * BLOCK
            self.kinds |= kinds_of({chr(c) for c in range(block, block + BLOCK) if not 0xD800 <= c < 0xE000})
        shown, out, at = text.translate({ord(c): self.kinds[c] for c in rare}), [], 0
        for piece in self.cut(shown):
            out.append(text[at : at + len(piece)])
            at += len(piece)
        return out

    def piece(self, piece: str) -> bytes:
        """Ids of one piece as little-endian unsigned 32-bit integers."""
        ids = self.read_back(self.last_tokens(piece.encode(), []))
        return remember(self.known_pieces, piece, array("I", ids).tobytes())

    def part(self, text: str) -> bytes:
        known, piece = self.known_pieces, self.piece
        return b"".join([known.get(p) or piece(p) for p in self.pieces(text)])

    def word(self, word: str) -> bytes:
        return remember(self.known_words, word, self.part(" " + word))

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed; each match of the split pattern is encoded by itself."""
        if CROWDED_SPACE.search(text):
            return self.part(text)
        known, word = self.known_words, self.word
        first, *words = text.split(" ")
        return self.part(first) + b"".join([known.get(w) or word(w) for w in words])

    def decode(self, packed: bytes) -> bytes:
        ids = array("I", packed)
        return b"".join(map(self.token.__getitem__, ids))


def encoded(docs: DataFrame, ranks_file: str, with_ids: bool = False) -> DataFrame:
    """Encode whole texts and decode the ids again: doc_id, n_tokens, ids_sha256 (of the ids
    as little-endian unsigned 32-bit integers), decoded_sha256 (of the decoded bytes).

    ``with_ids`` adds the column ``ids`` (array of int).  A null text encodes as an empty
    one.  No special tokens are added or recognised.  Every row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": read_ranks(ranks_file)})
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def encode(batches):
        kept = shared.value
        bpe = kept.get("bpe") or ByteBpe(kept["ranks"])
        kept["bpe"] = bpe
        for batch in batches:
            n, digests, decoded, ids = [], [], [], []
            for text in batch.column(1):
                packed = bpe.encode(text.as_py())
                n.append(len(packed) // 4)
                digests.append(hashlib.sha256(packed).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(packed)).hexdigest())
                if with_ids:
                    ids.append(packed)
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            if with_ids:
                ends = np.cumsum([0, *n]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays(columns, schema=None, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: len(columns)])

    return id_and_text(docs).mapInArrow(encode, schema)
