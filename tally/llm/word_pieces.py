"""Token counts by greedy word pieces, without building the pieces.

The vocabulary forms a trie with failure links.  Where a word leaves the trie, the link leads to the
node that stands for what is left after the longest pieces are taken off, and tells how many they are.
So a word is read once, character by character, and only numbers are added up.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words whose length a Python worker remembers; beyond that it starts anew.
REMEMBERED_WORDS = 500_000


class PieceCounter:
    """Counts the pieces of words: one of ``first``, then any of ``later``, always the longest that fits."""

    def __init__(self, first: Iterable[bytes], later: Iterable[bytes]):
        self.children: list[dict[int, int]] = [{}, {}]  # node 0 begins a word, node 1 continues one
        complete = {node for root, pieces in ((0, first), (1, later)) for p in pieces if p for node in [self._add(root, p)]}
        self.link: list[int] = [-1] * len(self.children)
        self.popped: list[int] = [0] * len(self.children)
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for byte, child in self.children[node].items():
                if child in complete:
                    self.link[child], self.popped[child] = 1, 1
                else:
                    target, popped = self.link[node], self.popped[node]
                    while target >= 0 and byte not in self.children[target]:
                        popped += self.popped[target]
                        target = self.link[target]
                    if target >= 0:
                        self.link[child], self.popped[child] = self.children[target][byte], popped
                queue.append(child)
        self.known: dict[bytes, int] = {}

    def _add(self, node: int, piece: bytes) -> int:
        for byte in piece:
            if byte not in self.children[node]:
                self.children[node][byte] = len(self.children)
                self.children.append({})
            node = self.children[node][byte]
        return node

    def count(self, word: bytes) -> int:
        """The number of pieces, or 0 for a word that can't be put together."""
        children, link, popped = self.children, self.link, self.popped
        node = total = 0
        for byte in word:
            while (child := children[node].get(byte)) is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 0
            node = child
        while node != 1:
            total += popped[node]
            node = link[node]
            if node < 0:
                return 0
        return total

    def lengths(self, text: str | None) -> tuple[int, int, int]:
        """Words, pieces and words that can't be put together, which are one piece each."""
        known = self.known
        words = (text or "").encode().split()
        total = unknown = 0
        for word in words:
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                n = known[word] = self.count(word)
            total += n or 1
            unknown += not n
        return len(words), total, unknown


@lru_cache(maxsize=2)
def _counter(first: tuple[bytes, ...], later: tuple[bytes, ...]) -> PieceCounter:
    return PieceCounter(first, later)


def piece_counts(text: Column, first: tuple[bytes, ...], later: tuple[bytes, ...]) -> Column:
    """A struct of ``n_words``, ``n_tokens`` and ``n_unknown`` for each whole text.

    Words are what ASCII white space separates.  ``first`` and ``later`` are the vocabulary's pieces for
    the beginning and the rest of a word.  A NULL text has no words.
    """

    @F.pandas_udf("n_words long, n_tokens long, n_unknown long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        counter = _counter(first, later)
        return pd.DataFrame([counter.lengths(t) for t in texts], columns=["n_words", "n_tokens", "n_unknown"])

    return counts(text)
