"""Exact token counts of whole texts, without producing the tokens.

Each piece of the split text starts as a linked list of byte symbols.  A heap gives the
adjacent pair of lowest merge rank, which is joined in place; the piece's token count is
its number of symbols less the number of merges.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tabinsight.llm.texts import id_and_text
from tabinsight.llm.vocabulary import CROWDED_SPACE, SPLIT_PATTERN, read_merges

#: Results for words, and for pieces of words, that a worker remembers.
REMEMBERED = 250_000
#: The same for counts, which are small: most texts bring new words, and each costs a merge.
REMEMBERED_COUNTS = 1_000_000
#: Scripts whose character classes are the same in every Unicode version in use.
SETTLED_TEXT = r"[\x00-\u024f\u0391-\u03c9\u0410-\u044f\u2010-\u2027\u20ac\u4e00-\u9fa5]*"


class PairRanks:
    """Merges by the number a * width + b of a pair (a, b), which is faster to look up."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        self.width = 1 + max((max(a, b, new) for (a, b), (_, new) in merges.items()), default=0)
        self.ranks = {a * self.width + b: rank for (a, b), (rank, _) in merges.items()}
        self.joined = dict(merges.values())


def merged_count(symbols: list[int], merges: PairRanks) -> int:
    """How many symbols are left after all merges, lowest rank and then leftmost first."""
    find, width, joined = merges.ranks.get, merges.width, merges.joined
    n = left = len(symbols)
    ranks = [find(a * width + b) for a, b in zip(symbols, symbols[1:])] + [None]
    heap = [rank * n + i for i, rank in enumerate(ranks) if rank is not None]
    heapify(heap)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    while heap:
        rank, i = divmod(heappop(heap), n)
        if ranks[i] != rank:
            continue  # one of the two has been joined meanwhile
        symbols[i] = new = joined[rank]
        left -= 1
        j = after[i]
        after[i] = k = after[j]
        ranks[i] = ranks[j] = None
        if k < n:
            before[k] = i
            if (found := find(new * width + symbols[k])) is not None:
                ranks[i] = found
                heappush(heap, found * n + i)
        if (h := before[i]) >= 0:
            ranks[h] = found = find(symbols[h] * width + new)
            if found is not None:
                heappush(heap, found * n + h)
    return left


def remember(known: dict, key: str, value, most: int = REMEMBERED):
    """Keep a result for later texts, in bounded memory; very long keys are not worth it.

    Common words are met early, so the older half stays when the memory is full.
    """
    if len(known) >= most:
        for late in list(known)[most // 2 :]:
            del known[late]
    if len(key) <= 64:
        known[key] = value
    return value


class TokenCounter:
    """Counts tokens with a vocabulary read by ``read_merges``."""

    def __init__(self, byte_ids, merges, special):
        self.byte_ids, self.merges, self.special = byte_ids, PairRanks(merges), special
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.settled = regex.compile(SETTLED_TEXT).fullmatch
        self.cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))).split
        self.known_words: dict[str, int] = {}
        self.known_pieces: dict[str, int] = {}

    def split(self, text: str) -> list[str]:
        """Pieces of a text.  Rare scripts are cut by the tokenizer library, whose tables
        may know other letters than those of the regex module."""
        if self.settled(text):
            return self.pieces(text)
        from tokenizers.pre_tokenizers import ByteLevel

        cut = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in cut]

    def piece(self, piece: str) -> int:
        count = merged_count([self.byte_ids[b] for b in piece.encode()], self.merges)
        return remember(self.known_pieces, piece, count, REMEMBERED_COUNTS)

    def part(self, text: str) -> int:
        known, piece = self.known_pieces, self.piece
        return sum([known.get(p) or piece(p) for p in self.split(text)])

    def word(self, word: str) -> int:
        return remember(self.known_words, word, self.part(" " + word), REMEMBERED_COUNTS)

    def count(self, text: str) -> int:
        parts = self.cut(text) if any(s in text for s in self.special) else [text]
        total, known, word = len(parts) - 1, self.known_words, self.word
        for part in parts:
            if CROWDED_SPACE.search(part):
                total += self.part(part)
            else:
                first, *words = part.split(" ")
                total += self.part(first) + sum([known.get(w) or word(w) for w in words])
        return total


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Tokens per document: doc_id, n_bytes, n_tokens, over_limit (n_tokens > limit).

    ``tokenizer_file`` is a byte-level BPE vocabulary in JSON, read on Spark's driver; its
    special strings count as one token each.  A null text counts as empty (0 tokens); every
    row gives one row, repeated or not.
    """
    byte_ids, merges, special = read_merges(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast({"spec": (byte_ids, merges, special)})

    def count(batches):
        kept = shared.value
        counter = kept.setdefault("counter", None) or TokenCounter(*kept["spec"])
        kept["counter"] = counter
        for batch in batches:
            texts = batch.column(1)
            n_bytes = [len(t.as_buffer()) if t.is_valid else 0 for t in texts.cast(pa.large_binary())]
            counts = [counter.count(t.as_py()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(counts, pa.int64()), pa.array([c > limit for c in counts])],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return id_and_text(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
