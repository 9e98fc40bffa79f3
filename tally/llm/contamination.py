"""Passages of test sets in a corpus, by a multi-pattern search that skips most words of a text.

A test item's windows are its runs of ten words.  A table says for every pair of neighbouring words how
far the next possible end of a window lies behind it, so a text is read in steps of up to nine words.
Where a window may end, those that end in this pair are in one bucket, and their words are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, LongType, StructField, StructType

from tally.llm.row_keys import with_row_keys
from tally.sources.snapshots import shared_folder

# In UTF-8, with A to Z in lower case: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
NO_WORD = re.compile(rb"[^0-9a-z\x80-\xff]")
# Neighbouring words that are looked up together.
BLOCK_WORDS = 2
# Texts are read in slices of about so many bytes.
SLICE_BYTES = 1 << 20
# Windows that begin in one piece of a test item, and the bytes of pieces that are searched for at once.
PIECE_WINDOWS = 1000
SEARCHED_BYTES = 1 << 21


class WindowSearch:
    """Finds windows of ``length`` words; ``windows`` has their words and what to report for each."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[int]]):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.step: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[int]]] = {}
        for window, found in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.step[block] = min(self.step.get(block, length), length - end)
            self.buckets.setdefault(window[-self.block :], {})[window] = found

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Where each window begins that occurs in ``words``, and what to report for it."""
        length, block, step = self.length, self.block, self.step
        end, longest = length, length - block + 1
        while end <= len(words):
            last = tuple(words[end - block : end])
            ahead = step.get(last, longest)
            if not ahead:
                found = self.buckets[last].get(tuple(words[end - length : end]))
                if found is not None:
                    yield end - length, found
            end += ahead or 1


class PassageSearch:
    """Finds the windows of several test items, each a list of words, in texts."""

    def __init__(self, items: Iterable[list[bytes]], window_words: int):
        by_length: dict[int, dict[tuple[bytes, ...], set[int]]] = {}
        for i, words in enumerate(items):
            length = min(window_words, len(words))
            windows = by_length.setdefault(length, {})
            for start in range(len(words) - length + 1 if length else 0):
                windows.setdefault(tuple(words[start : start + length]), set()).add(i)
        self.searches = [WindowSearch(length, windows) for length, windows in by_length.items() if length]
        self.overlap = window_words - 1

    def search(self, text: str | None) -> tuple[int, list[int], set[int]]:
        """The number of words, the places of those inside a window, and the items whose windows occur."""
        hit: set[int] = set()
        items: set[int] = set()
        words: list[bytes] = []
        before = 0  # words of the text before this slice
        for part in _slices((text or "").encode().lower()):
            kept = words[-self.overlap :] if self.overlap else []
            before += len(words) - len(kept)
            words = kept + part
            for search in self.searches:
                for start, found in search.find(words):
                    hit.update(range(before + start, before + start + search.length))
                    items |= found
        return before + len(words), sorted(hit), items


def _slices(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, many at a time; no word is cut."""
    start = 0
    while start < len(text):
        gap = NO_WORD.search(text, start + SLICE_BYTES) if len(text) - start > SLICE_BYTES else None
        end = gap.start() if gap else len(text)
        yield WORD.findall(text, start, end)
        start = end


@lru_cache(maxsize=1)
def _search(items: tuple[bytes, ...], window_words: int) -> PassageSearch:
    return PassageSearch((item.split() for item in items), window_words)


def contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
    searched_bytes: int = SEARCHED_BYTES,
) -> DataFrame:
    """What each row of ``docs`` shares with the test items of ``benchmark``.

    Columns: ``doc_id``, ``n_words``, ``hit_words`` (places, from 0, of the words inside an occurrence of a
    window) and ``items`` (the different items whose windows occur).  Words are runs of letters, digits
    and characters beyond ASCII; A to Z count as lower case.  An item of fewer than ``window_words`` words
    is one window.

    A NULL or blank text has no words and no hits, and a blank item is never found.  Items without an id
    are searched for but not listed.  Repeated rows are each searched; repeated items count once.  Other
    columns of both tables are not read.  Without documents the result is empty.

    A benchmark of up to ``searched_bytes`` is searched for in one pass over the texts.  A larger one is
    dealt into parts of about that size, and each takes a pass of its own.
    """
    pieces = _pieces(benchmark, item_col, item_text_col, window_words).checkpoint()
    size = pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    parts = max(1, -(-size // searched_bytes))
    part = F.pmod(F.xxhash64("words"), F.lit(parts))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    item_type = pieces.schema["item"].dataType
    if parts == 1:
        found = texts.select("doc_id", _shared(F.col("text"), pieces.toArrow(), item_type, window_words).alias("found"))
        return found.select("doc_id", "found.*")
    rows = with_row_keys(texts)
    passes = (
        rows.select(
            "row_key", "row.doc_id", _shared(F.col("row.text"), pieces.where(part == i).toArrow(), item_type, window_words).alias("found")
        ).select("row_key", "doc_id", "found.*")
        for i in range(parts)
    )
    return (
        reduce(DataFrame.union, passes)
        .groupBy("row_key")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        )
        .drop("row_key")
    )


def _pieces(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """The words of each ``item``; those of a long item in pieces that share no window."""
    shared_folder(benchmark.sparkSession)
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("words"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["words"].to_pylist()):
                words = WORD.findall((text or "").encode().lower())
                starts = range(0, max(1, len(words) - window_words + 1), PIECE_WINDOWS)
                pieces = [b" ".join(words[s : s + PIECE_WINDOWS + window_words - 1]) for s in starts]
                yield pa.record_batch({
                    "item": pa.repeat(batch["item"][i], len(pieces)), "words": pa.array(pieces, pa.binary())
                })

    return items.mapInArrow(cut, StructType([items.schema["item"], StructField("words", BinaryType())]))


def _shared(text: Column, pieces: pa.Table, item_type: DataType, window_words: int) -> Column:
    """A struct of ``n_words``, ``hit_words`` and ``items`` for each text."""
    words, items = tuple(pieces["words"].to_pylist()), pieces["item"].to_pylist()
    fields = StructType([
        StructField("n_words", LongType()),
        StructField("hit_words", ArrayType(IntegerType())),
        StructField("items", ArrayType(item_type)),
    ])

    @F.pandas_udf(fields)
    def shared(texts: pd.Series) -> pd.DataFrame:
        search = _search(words, window_words)
        rows = ((n, hit, list({items[i] for i in found} - {None})) for n, hit, found in map(search.search, texts))
        return pd.DataFrame(rows, columns=fields.names)

    return shared(text)
