"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding has a useful property: the encoding of a prefix ends with one certain token,
whatever follows it later decides only between such prefixes.  For each prefix of a word that last
token is the longest vocabulary entry ending there that may follow the last token of what precedes it.
Whether two tokens may stand side by side depends on these two alone.  The ids are read off backwards.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level vocabularies split a text into words before merging bytes.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Words, and pairs of tokens, that a Python worker remembers; beyond that it starts anew.
REMEMBERED = 300_000
# Texts that a task holds encoded and decoded at once.
TEXTS = 500


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def word_pieces(tokenizer_json: str) -> tuple[tuple[bytes, ...], tuple[bytes, ...]]:
    """The vocabulary's tokens that follow a space, without it, and those that don't, as bytes."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    tokens = [bytes(byte_of[c] for c in token) for token in json.loads(tokenizer_json)["model"]["vocab"]]
    return tuple(t[1:] for t in tokens if t[:1] == b" " and t != b" "), tuple(t for t in tokens if t[:1] != b" ")


class BytePairs:
    """Encoder and decoder for the content of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        characters = byte_characters()
        byte_of = {c: bytes([b]) for b, c in enumerate(characters)}
        vocabulary = content["model"]["vocab"]
        self.spelling = {i: b"".join(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.automaton = ahocorasick.Automaton()
        for i, spelling in self.spelling.items():
            self.automaton.add_word(spelling.decode("latin-1"), (i, len(spelling)))
        self.automaton.make_automaton()
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(content["model"]["merges"]):
            pair, merged = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.rank[pair] = rank
            self.parts.setdefault(merged, (rank, *pair))
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.spelling |= {i: text.encode() for text, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; the strings of special tokens give their ids."""
        parts = self.split_special.split(text) if self.split_special else [text]
        known = self.words
        found = []
        for part in parts:
            if part in self.special:
                found.append(np.int32(self.special[part]).tobytes())
                continue
            for word in WORDS.findall(part):
                ids = known.get(word)
                if ids is None:
                    ids = np.array(self.encode_word(word), np.int32).tobytes()
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = ids
                found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def encode_word(self, word: str) -> list[int]:
        data = word.encode().decode("latin-1")
        last: list[tuple[int, int]] = [(-1, 0)] * (len(data) + 1)  # per prefix: its last token and where that starts
        done = 0
        for end, (token, length) in self.automaton.iter(data):
            # Matches come by their end, the longest first.
            start = end + 1 - length
            if end >= done and (not start or self.fit_together(last[start][0], token)):
                last[end + 1] = token, start
                done = end + 1
        ids, at = [], len(data)
        while at:
            token, at = last[at]
            ids.append(token)
        return ids[::-1]

    def fit_together(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again."""
        pair = left, right
        fits = self.pairs.get(pair)
        if fits is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            fits = self.pairs[pair] = self._fit_together(left, right)
        return fits

    def _fit_together(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens, latest first, looking at the two tokens that meet each time.

        They would have been merged across the border if that merge ranks before the one undone last.
        Of two equal merges the left one comes first.
        """
        none = (-1, -1, -1)
        limit = len(self.rank)
        while True:
            across = self.rank.get((left, right))
            if across is not None and across < limit:
                return False
            left_rank, _, left_end = self.parts.get(left, none)
            right_rank, right_start, _ = self.parts.get(right, none)
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                limit, left = left_rank, left_end
            else:
                limit, right = right_rank + 1, right_start


@lru_cache(maxsize=2)
def _byte_pairs(tokenizer_json: str) -> BytePairs:
    return BytePairs(tokenizer_json)


def encode(text: Column, tokenizer_json: str) -> Column:
    """The token ids of each text as an array of integers; a NULL text counts as empty."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        pairs = _byte_pairs(tokenizer_json)
        return pd.Series([pairs.encode(t or "") for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, tokenizer_json: str) -> Column:
    """The text of each array of token ids; NULL gives the empty text."""

    @F.pandas_udf("string")
    def text(lists: pd.Series) -> pd.Series:
        pairs = _byte_pairs(tokenizer_json)
        return pd.Series(["" if x is None else pairs.decode(x) for x in lists], dtype=object)

    return text(ids)


def round_trip(text: Column, tokenizer_json: str) -> Column:
    """A struct of each text's ``ids`` and the ``text`` decoded from them, for when both are wanted."""

    @F.pandas_udf("ids array<int>, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = _byte_pairs(tokenizer_json)
        for texts in (b[i : i + TEXTS] for b in batches for i in range(0, len(b), TEXTS)):
            ids = [pairs.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "text": [pairs.decode(x) for x in ids]})

    return both(text)
