"""Token ids of whole texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import re
from array import array
from functools import lru_cache
from pathlib import Path

import tiktoken

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space inside a longer run of white space, where a text can't be cut.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


def added_tokens(file: Path) -> tuple[tuple[str, int], ...]:
    """Text and id of the tokens that a tokenizer's JSON file adds to its vocabulary."""
    added = json.loads(file.read_text("utf-8"))["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError("added tokens must match their text alone")
    return tuple((t["content"], t["id"]) for t in added)


class WordTokens(dict):
    """Ids of `` word`` (with its leading space) as bytes of 16-bit integers,
    filled on demand and emptied when it holds ``LIMIT`` words. Texts are cut at
    the ``added`` tokens, which have ids of their own."""

    LIMIT = 200_000

    def __init__(self, ranks: bytes, added: tuple[tuple[str, int], ...] = ()):
        super().__init__()
        table = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks.splitlines() if line)}
        if max([*table.values(), *(i for _, i in added)]) > 0xFFFF:
            raise ValueError("the vocabulary must have at most 65536 tokens")
        self._encode = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=table,
                                         special_tokens={}).encode_ordinary
        self._added = {token: array("H", [i]).tobytes() for token, i in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._cuts = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(" " + word)
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("H", self._encode(text)).tobytes()

    def text(self, text: str) -> bytes:
        """Ids of ``text``, added tokens included."""
        parts = self._cuts.split(text) if self._cuts else [text]
        return b"".join(self._added[part] if i % 2 else self._between(part) for i, part in enumerate(parts))

    def _between(self, text: str) -> bytes:
        """Ids of a text without added tokens. The split pattern always cuts before a space and a
        following word, so words can be looked up one by one."""
        if INNER_SPACE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def word_tokens(ranks: bytes, added: tuple[tuple[str, int], ...] = ()) -> WordTokens:
    """One table per Python worker, kept across its tasks."""
    return WordTokens(ranks, added)
