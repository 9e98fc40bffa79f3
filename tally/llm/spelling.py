"""Spelling variants: words one letter apart, each led back to the frequent form it was meant to be.

One inserted, deleted or replaced letter changes the counts of a word's letters by two at most.  The counts
are points in k-d trees, one per word length; a search leaves out every box further away than that.
Only for the points found are the letters compared in order.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.relational import join_group_values
from tally.sources.snapshots import shared_folder

# Letters of western European languages, with A to Z in lower case.
WORD = re.compile("[a-zÀ-ÿ]+")
# Different words that a task gathers before it passes their counts on.
COUNTED_WORDS = 1 << 18
# Letters share 32 places, each with two bits: whether the letter occurs, and whether it does so twice.
PLACES = 32
FURTHEST = 2
# Two points that near agree on all letters of at least one of three parts of the alphabet.
PARTS = [sum(3 << 2 * place for place in range(part, PLACES, FURTHEST + 1)) for part in range(FURTHEST + 1)]
LEAF_POINTS = 8
SEARCHED_AT_ONCE = 1 << 13


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` for the words of at least so many letters that occur at least so often in ``docs``.

    A NULL text has no words.  Other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) >= COUNTED_WORDS:
                    yield _counted(seen)
                    seen.clear()
        yield _counted(seen)

    def _counted(seen: Counter[str]) -> pa.RecordBatch:
        long = [word for word in seen if len(word) >= least_letters]
        return pa.record_batch({"word": pa.array(long, pa.string()), "n": pa.array([seen[w] for w in long], pa.int64())})

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def variant_groups(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Every ``word`` with its ``form`` and ``root``; ``words`` has different ones and how often each occurs, ``n``.

    Words are near if one inserted, deleted or replaced letter turns one into the other.  A word's ``form``
    is the most frequent near word, the first in the alphabet among several, if it occurs at least
    ``ratio`` times as often; ``form_n`` says how often.  ``root`` is where the forms lead in the end, the word
    itself if it has none.  ``n_near`` counts all near words.  NULL words are left out.  Other columns are
    not read.
    """
    shared_folder(words.sparkSession)
    known = words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")).checkpoint()
    found = _near_words(known).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    best = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    formed = known.join(found, "word", "left").select(
        "word", "n", best["near"].alias("form"), F.coalesce("n_near", F.lit(0)).alias("n_near"), (-best["less"]).alias("form_n")
    ).checkpoint()
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each step to a form multiplies the count, so the greatest one bounds the steps; a round doubles those taken.
    most = known.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1, math.log(most, ratio)))) if most > 1 else 0):
        onward = roots.select(F.col("word").alias("reached"), F.col("root").alias("further"))
        roots = join_group_values(roots.withColumnRenamed("root", "reached"), onward, ["reached"], "left").select(
            "word", F.coalesce("further", "reached").alias("root")
        ).checkpoint()
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _near_words(words: DataFrame) -> DataFrame:
    """Per part of the alphabet and word: ``n_near`` and the ``best`` near word, with its count below zero.

    A pair is only reported for the first part on whose letters both agree.
    """
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.zeros(len(batch), np.uint64)
            for _, rows, letters in _by_length(batch["word"].to_pylist()):
                points[rows] = letter_counts(letters)
            for part, letters in enumerate(PARTS):
                yield pa.record_batch({
                    "part": np.full(len(batch), part), "shared": (points & np.uint64(letters)).view(np.int64),
                    "point": points.view(np.int64), "word": batch["word"], "n": batch["n"],
                })

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches).sort_by("word")
        for part in range(len(PARTS)):
            here = table.filter(pc.equal(table["part"], part))
            pairs = near_pairs(here["word"].to_pylist(), here["point"].to_numpy().view(np.uint64), part)
            if len(pairs[0]):
                yield _best(here, *pairs)

    dealt = words.mapInArrow(deal, "part long, shared long, point long, word string, n long")
    return dealt.repartition(partitions, "part", "shared").mapInArrow(
        join, "word string, n_near long, best struct<less: long, near: string>"
    )


def _best(table: pa.Table, word: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    """The pairs added up per word; ``table`` is sorted by word, so of equal counts the lower row comes first."""
    less = -table["n"].to_numpy()
    order = np.lexsort((near, less[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words = table["word"].combine_chunks()
    best = pa.StructArray.from_arrays([pa.array(less[near[first]]), words.take(pa.array(near[first]))], ["less", "near"])
    return pa.record_batch({
        "word": words.take(pa.array(word[first])), "n_near": np.diff(np.append(first, len(word))), "best": best
    })


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length its words' places in the list and their letters, one row per word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        text = "".join(words[i] for i in rows.tolist())
        yield length, rows, np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """The point of each word: bits of the letters that occur once, and of those that occur twice or more.

    The bits in which two points differ are never more than the steps by which the words' counts differ.
    """
    once, twice = np.zeros(len(letters), np.uint64), np.zeros(len(letters), np.uint64)
    for column in letters.T:
        bit = np.uint64(1) << (2 * (column % PLACES)).astype(np.uint64)
        twice |= once & bit
        once |= bit
    return once | twice << np.uint64(1)


class PointTree:
    """A k-d tree over letter counts; each node knows the bits that all, and that any, of its points have."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.start, self.end, self.child, self.all, self.any = [0], [len(points)], [0], [], []
        node = 0
        while node < len(self.start):
            rows = self.order[self.start[node] : self.end[node]]
            here = points[rows]
            self.all.append(np.bitwise_and.reduce(here))
            self.any.append(np.bitwise_or.reduce(here))
            if len(here) > LEAF_POINTS and self.all[-1] != self.any[-1]:
                bits = np.unpackbits(here.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                even = bits[:, np.argmin(np.abs(2 * bits.sum(axis=0, dtype=np.int64) - len(here)))].astype(bool)
                self.order[self.start[node] : self.end[node]] = np.concatenate([rows[~even], rows[even]])
                middle = self.end[node] - int(even.sum())
                self.child[node] = len(self.start)
                self.start += [self.start[node], middle]
                self.end += [middle, self.end[node]]
                self.child += [0, 0]
            node += 1
        self.start, self.end, self.child = map(np.array, (self.start, self.end, self.child))
        self.all, self.any = np.array(self.all, np.uint64), np.array(self.any, np.uint64)
        self.points = points[self.order]

    def near(self, searched: np.ndarray, same: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a searched point and a point of the tree that agree on the bits ``same`` and differ in few others."""
        same = np.uint64(same)
        for begin in range(0, len(searched), SEARCHED_AT_ONCE):
            query = np.arange(begin, min(begin + SEARCHED_AT_ONCE, len(searched)))
            node = np.zeros(len(query), np.int64)
            while len(query):
                point = searched[query]
                outside = self.all[node] & ~point | point & ~self.any[node]
                close = (np.bitwise_count(outside) <= FURTHEST) & (outside & same == 0)
                query, node = query[close], node[close]
                leaf = self.child[node] == 0
                start, size = self.start[node[leaf]], self.end[node[leaf]] - self.start[node[leaf]]
                asked = np.repeat(query[leaf], size)
                place = np.arange(len(asked)) + np.repeat(start - np.cumsum(size) + size, size)
                apart = searched[asked] ^ self.points[place]
                close = (np.bitwise_count(apart) <= FURTHEST) & (apart & same == 0)
                yield asked[close], self.order[place[close]]
                query, node = query[~leaf], self.child[node[~leaf]]
                query, node = np.concatenate([query, query]), np.concatenate([node, node + 1])


def near_pairs(words: list[str], points: np.ndarray, part: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of different words one edit apart, in both directions, as places in the list.

    Only those that agree on the letters of this part of the alphabet, and on no earlier part.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    shorter, before = -1, (np.zeros(0, np.int64), np.zeros((0, 0), np.uint32))
    for length, rows, letters in _by_length(words):
        tree = PointTree(points[rows])
        searches = [(rows, letters)] + ([before] if shorter == length - 1 else [])
        for asked_rows, asked_letters in searches:
            for a, b in tree.near(points[asked_rows], PARTS[part]):
                apart = points[asked_rows[a]] ^ points[rows[b]]
                first = np.ones(len(a), bool)
                for earlier in PARTS[:part]:
                    first &= apart & np.uint64(earlier) != 0
                a, b = a[first], b[first]
                edited = _one_edit(asked_letters[a], letters[b])
                a, b = asked_rows[a[edited]], rows[b[edited]]
                found.append((a, b))
                if asked_letters is not letters:
                    found.append((b, a))
        shorter, before = length, (rows, letters)
    return tuple(np.concatenate(side) for side in zip(*found))


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each word differs in one letter from its partner, which has as many letters or one more."""
    length = short.shape[1]
    if long.shape[1] == length:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :length], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= length
