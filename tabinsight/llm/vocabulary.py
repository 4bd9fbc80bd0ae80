"""Readers of byte-level BPE vocabulary files."""

from __future__ import annotations

import base64
import json
import re

#: How text is cut before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A space between white space.  Without one, a text can also be cut before every space,
#: and the pattern then splits each word by itself as it would split the whole text.
CROWDED_SPACE = re.compile(r"\s \s")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def printable_bytes() -> list[str]:
    """The character that stands for each byte in a JSON vocabulary: visible Latin-1
    characters stand for themselves, the rest are numbered from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def read_merges(path: str) -> tuple[list[int], dict[tuple[int, int], tuple[int, int]], list[str]]:
    """A JSON vocabulary as (id of each byte, merges, special strings).

    ``merges`` maps a pair of ids to (rank, id of the joined token).
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, cut = spec["model"], spec["pre_tokenizer"] or {}
    if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} has added tokens that absorb the text around them")
    ids = model["vocab"]
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
    return [ids[c] for c in printable_bytes()], merges, [t["content"] for t in spec["added_tokens"]]
