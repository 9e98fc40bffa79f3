"""Prediction by partial matching: how probable a text is under a trie of byte contexts.

The trie holds which symbols follow each context of up to ``order`` bytes, and how often.  A symbol is
looked up in the longest known context.  If it never followed there, an escape is paid and the next
shorter context is asked, without the symbols that the longer one has already ruled out.

A gram is a context with its follower.  :func:`with_scores` never holds all grams in one place: they are
dealt into buckets by the end of their context, where all the longer contexts meet.  Contexts so frequent
that their followers are spread over many buckets are few, and their counts go to every bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# A symbol is a byte or the end of a text, which also stands before its first byte.
END = 256
SYMBOLS = 257
SYMBOL_BITS = 9
# The part of a follower's occurrences that stands for followers not seen yet.
NEW = 0.5
# Texts are taken in slices of so many symbols, whatever their length.
SLICE = 1 << 18
# Grams that a task gathers before it adds them up.
COUNTED_GRAMS = 1 << 21
# Texts are scored in portions of about so many bytes, taken so many rows at a time.
PORTION_BYTES = 1 << 24
PORTION_ROWS = 500
# How hard the rows of a portion are compressed: a tenth smaller than at level 1, for little time.
ROWS_LEVEL = 3
# Buckets of grams: one for so many symbols of text, but not fewer than the second number.
BUCKET_SYMBOLS = 1 << 25
LEAST_BUCKETS = 256
# Contexts of up to so many symbols are spread over buckets when they are frequent in a sample of the
# texts.  The sample decides how even the buckets are, not what is counted.
SPREAD_SYMBOLS = 3
SAMPLE = 0.01
MOST_SPREAD = 1 << 16


class Lookup:
    """Positions of 64-bit keys in a fixed array of different keys, for many keys at once."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.append(keys, -1)  # place -1 holds no key
        self.places = np.full(1 << self.bits, -1, np.int32)
        for start in range(0, len(keys), SLICE):
            slot = self._slot(keys[start : start + SLICE])
            left = np.arange(start, start + len(slot))
            while len(left):
                free = self.places[slot] < 0
                self.places[slot[free]] = left[free]
                settled = self.places[slot] == left
                left, slot = left[~settled], (slot[~settled] + 1) & (len(self.places) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        slot = self._slot(keys)
        found = self.places[slot]
        open_ = np.flatnonzero((self.keys[found] != keys) & (found >= 0))
        slot = slot[open_]
        while len(open_):
            slot = (slot + 1) & (len(self.places) - 1)
            found[open_] = self.places[slot]
            going = (self.keys[found[open_]] != keys[open_]) & (found[open_] >= 0)
            open_, slot = open_[going], slot[going]
        return found


@dataclass
class Level:
    """The contexts of one length; all values are log10."""

    followers: Lookup  # context and symbol
    share: np.ndarray  # probability that the symbol follows
    count: np.ndarray  # how often it did
    contexts: Lookup
    escape: np.ndarray  # probability that none of a context's followers follows
    next_whole: np.ndarray  # total of the next shorter context without the followers of this one
    next_escape: np.ndarray


class ContextTrie:
    """The model: for each context length from 0 its followers and its contexts.

    ``followers[k]`` are ``(grams, n)``: contexts of ``k`` symbols with their follower, packed, and how
    often they occur.  ``contexts[k]`` are ``(keys, escapes)``: the contexts of these grams, and how often
    an escape is counted to occur.  A gram's suffix must be among the grams one shorter.
    """

    def __init__(self, followers: list[tuple[np.ndarray, ...]], contexts: list[tuple[np.ndarray, ...]]):
        self.levels: list[Level] = []
        self.order = len(followers) - 1
        shorter: tuple[np.ndarray, ...] = ()
        for length, (level_grams, level_contexts) in enumerate(zip(followers, contexts)):
            grams, n = _sorted(*level_grams)
            keys, escapes = _sorted(*level_contexts)
            at = np.searchsorted(keys, grams >> SYMBOL_BITS)
            whole = np.bincount(at, n, len(keys)) + escapes
            if length:
                below_grams, below_n, below_keys, below_escapes, below_whole = shorter
                suffix = np.searchsorted(below_keys, keys & _mask(length - 1))
                ruled_out = np.bincount(at, below_n[np.searchsorted(below_grams, grams & _mask(length))], len(keys))
                next_escapes, next_whole = below_escapes[suffix], below_whole[suffix] - ruled_out
            else:
                next_whole = SYMBOLS - np.bincount(at, minlength=len(keys)).astype(float)
                next_escapes = next_whole = np.maximum(next_whole, 1)
            self.levels.append(Level(
                Lookup(grams), np.log10(n / whole[at]), np.log10(n), Lookup(keys), np.log10(escapes / whole),
                np.log10(next_whole), np.log10(next_escapes / next_whole),
            ))
            shorter = grams, n, keys, escapes, whole

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each packed gram's last symbol after the others."""
        result = np.zeros(len(keys))
        place = self.levels[-1].followers.find(keys)
        known = place >= 0
        result[known] = self.levels[-1].share[place[known]]
        at = np.flatnonzero(~known)
        keys = keys[at]
        above = np.full(len(at), -1)  # the longer context that an escape came from
        for length in range(self.order, -1, -1):
            level = self.levels[length]
            if length < self.order:
                place, longer = level.followers.find(keys & _mask(length + 1)), self.levels[length + 1]
                known, escaped = place >= 0, above >= 0
                result[at[known & ~escaped]] += level.share[place[known & ~escaped]]
                both = known & escaped
                result[at[both]] += level.count[place[both]] - longer.next_whole[above[both]]
                at, keys, above = at[~known], keys[~known], above[~known]
                result[at[above >= 0]] += longer.next_escape[above[above >= 0]]
            escaped = above >= 0
            above = level.contexts.find((keys & _mask(length + 1)) >> SYMBOL_BITS)
            first = (above >= 0) & ~escaped
            result[at[first]] += level.escape[above[first]]
        known = above >= 0
        result[at[known]] -= self.levels[0].next_whole[above[known]]
        result[at[~known]] -= np.log10(SYMBOLS)
        return result

    def score(self, texts: Iterable[bytes], size: int) -> np.ndarray:
        """log10 probability of each of ``size`` whole texts, its end included."""
        return _totals(texts, size, self.order, self.log_probabilities)


def _totals(
    texts: Iterable[bytes], size: int, order: int, log_probabilities: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    total = np.zeros(size)
    for keys, bounds, owners in gram_batches(texts, order):
        np.add.at(total, owners, np.add.reduceat(log_probabilities(keys), bounds))
    return total


def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values[order].astype(np.float64)


def _mask(symbols: int) -> int:
    return (1 << SYMBOL_BITS * symbols) - 1


def gram_batches(texts: Iterable[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each symbol of the texts with the ``order`` symbols before it, packed into one integer.

    Yields the grams of many texts at once, or of a slice of a long one, with where each text begins
    and which it is.
    """
    before, end = np.full(order, END, np.uint16), np.array([END], np.uint16)
    parts, owners, size = [], [], 0
    for i, text in enumerate(texts):
        symbols = np.concatenate([before, np.frombuffer(text, np.uint8), end])
        for start in range(0, len(symbols) - order, SLICE):
            parts.append(packed(symbols[start : start + SLICE + order], order))
            owners.append(i)
            size += len(parts[-1])
            if size >= SLICE:
                yield _batch(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _batch(parts, owners)


def _batch(parts: list[np.ndarray], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])]), np.array(owners)


def packed(symbols: np.ndarray, order: int) -> np.ndarray:
    """Every run of ``order + 1`` symbols as one integer."""
    size = len(symbols) - order
    keys = symbols[:size].astype(np.int64)
    for i in range(1, order + 1):
        keys <<= SYMBOL_BITS
        keys |= symbols[i : i + size]
    return keys


def normalized(text: str | None) -> bytes:
    """The text's words, A to Z in lower case, with one space between them."""
    return b" ".join((text or "").encode().lower().split())


def fit(docs: DataFrame, text_col: str = "text", order: int = 6) -> ContextTrie:
    """Learn from every row of ``docs``, whose different grams must fit in memory; a NULL text counts as empty.

    Without rows, every symbol is equally likely.  :func:`with_scores` scores by the same model, for a
    corpus of any size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, n = _counted((normalized(t.as_py()) for t in batch["text"]), order)
            yield pa.record_batch({"gram": grams, "n": n})

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "gram long, n long")
    grams, n = (c.to_numpy() for c in counted.groupBy("gram").agg(F.sum("n")).toArrow().columns)
    return _trie(grams, n, order)


def _counted(texts: Iterable[bytes], order: int) -> np.ndarray:
    """The different grams of the texts, sorted, and how often each occurs."""
    seen = np.zeros((2, 0), np.int64)
    waiting: list[np.ndarray] = []
    for keys, _, _ in gram_batches(texts, order):
        waiting.append(keys)
        if sum(map(len, waiting)) >= COUNTED_GRAMS:
            seen = _with_more(seen, waiting)
    return _with_more(seen, waiting) if waiting else seen


def _with_more(seen: np.ndarray, waiting: list[np.ndarray]) -> np.ndarray:
    """The counted grams with those that are ``waiting``, which is emptied."""
    keys = np.concatenate(waiting)
    waiting.clear()
    grams, n = np.unique(keys, return_counts=True)
    del keys
    if not seen.size:
        return np.stack([grams, n])
    at = np.searchsorted(seen[0], grams)
    known = seen[0].take(at, mode="clip") == grams
    seen[1, at[known]] += n[known]
    return np.insert(seen, at[~known], np.stack([grams[~known], n[~known]]), axis=1)


def _added(counts: list[np.ndarray]) -> np.ndarray:
    """Several counts of grams, each with rows for grams and numbers, as one that is sorted."""
    grams = np.concatenate([part[0] for part in counts])
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    n = np.concatenate([part[1] for part in counts])[order]
    del order  # as large as the grams
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    added = np.zeros((2, len(first)), np.int64)
    if len(first):
        added[0] = grams[first]
        np.add.reduceat(n, first, out=added[1])
    return added


def _trie(grams: np.ndarray, n: np.ndarray, order: int, spread: list[np.ndarray] | None = None) -> ContextTrie:
    """The model of the counted grams; half an occurrence of each follower goes to its context's escapes.

    ``spread`` has, for each context length from 0, the counted followers of contexts of which ``grams``
    only has a part.
    """
    followers, contexts = [], []
    counts = np.stack([grams, n])
    for length in range(order, -1, -1):
        counts = _added([np.stack([counts[0] & _mask(length + 1), counts[1]])])
        level = counts
        if spread and length < len(spread):
            own = ~np.isin(counts[0] >> SYMBOL_BITS, spread[length][0] >> SYMBOL_BITS)
            level = np.concatenate([counts[:, own], spread[length]], axis=1)
        keys, different = np.unique(level[0] >> SYMBOL_BITS, return_counts=True)
        followers.append((level[0], level[1] - NEW))
        contexts.append((keys, different * NEW))
    return ContextTrie(followers[::-1], contexts[::-1])


def with_scores(docs: DataFrame, training: Column, text_col: str = "text", order: int = 6) -> DataFrame:
    """``docs`` with ``score``: log10 probability of each whole text, its end included.

    The model learns every gram of the rows where ``training`` holds.  A NULL text counts as empty.
    ``docs`` is read several times and must have the same rows each time.

    Each portion of texts asks once for each of its different grams.  A bucket adds up what all portions
    have counted of its grams and answers each portion with what gives their probabilities.  The texts are
    shuffled once: those that ask and those that meet the answers come from the same exchange.
    """
    marked = docs.withColumn("_training", F.coalesce(training, F.lit(False)))
    spread, bits = _spread_contexts(docs, text_col, order)
    shared = _spread_followers(marked.where("_training"), text_col, spread)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, rows in enumerate(_portions(batches)):
            portion = (TaskContext.get().partitionId() << 32) + i
            yield pa.record_batch({"portion": pa.array([portion], pa.int64()), "rows": pa.array([_stored(rows)], pa.binary())})

    def ask(table: pa.Table) -> pa.Table:
        rows = _unpacked(table)
        learnt = rows["_training"].to_pylist()
        known, asked = (
            _counted((normalized(t.as_py()) for t, yes in zip(rows[text_col], learnt) if yes is kind), order)
            for kind in (True, False)
        )
        asked[1] = 0
        grams, n = _added([known, asked])
        del known, asked
        slices = range(0, len(grams), SLICE)
        bucket = np.concatenate([_buckets(grams[i : i + SLICE], spread, bits, order) for i in slices])
        by_bucket = np.argsort(bucket, kind="stable")
        buckets, starts = np.unique(bucket[by_bucket], return_index=True)
        parts = np.split(by_bucket, starts[1:])
        return pa.table({
            "portion": pa.array([table["portion"][0].as_py()] * len(parts), pa.int64()),
            "bucket": pa.array(buckets, pa.int64()),
            "size": pa.array([*map(len, parts)], pa.int64()),
            "grams": pa.array([_squeezed(np.diff(grams[p], prepend=0)) for p in parts], pa.binary()),
            "n": pa.array([_squeezed(n[p]) for p in parts], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_pylist()
        asked = [_restored(g.as_py(), size).cumsum() for g, size in zip(table["grams"], sizes)]
        numbers = [_restored(n.as_py(), size) for n, size in zip(table["n"], sizes)]
        grams, n = _added([np.stack(part) for part in zip(asked, numbers)])
        near = [
            counts[:, np.isin(counts[0] >> SYMBOL_BITS, grams >> SYMBOL_BITS & _mask(length))]
            for length, counts in enumerate(shared)
        ]
        logs = np.zeros(len(grams))
        logs[n == 0] = _trie(grams[n > 0], n[n > 0], order, near).log_probabilities(grams[n == 0])
        starts = _context_starts(grams)
        whole = np.repeat(np.add.reduceat(n, starts), np.diff(starts, append=len(grams)))
        places = (np.searchsorted(grams, part) for part in asked)
        answers = [_answer(grams[at], n[at], whole[at], logs[at]) for at in places]
        return table.select(["portion", "size", "grams"]).append_column("answer", pa.array(answers, answer_type))

    def score(answers: pa.Table, table: pa.Table) -> pa.Table:
        rows = _unpacked(table).drop_columns("_training")
        ends = np.cumsum(answers["size"].to_numpy())
        grams, log = np.empty(ends[-1], np.int64), np.empty(ends[-1])
        for end, size, part, found in zip(ends, *(answers[name] for name in ("size", "grams", "answer"))):
            own = slice(end - size.as_py(), end)
            grams[own] = _restored(part.as_buffer(), size.as_py()).cumsum()
            log[own] = _answered(grams[own], found.as_py())
        places = Lookup(grams)
        del grams
        texts = (normalized(t.as_py()) for t in rows[text_col])
        return rows.append_column("score", pa.array(_totals(texts, len(rows), order, lambda keys: log[places.find(keys)])))

    answer_type = pa.struct({"n": pa.binary(), "whole": pa.binary(), "logs": pa.binary()})
    packed_rows = marked.mapInArrow(pack, "portion long, rows binary")
    asked = packed_rows.groupBy("portion").applyInArrow(ask, "portion long, bucket long, size long, grams binary, n binary")
    answered = asked.groupBy("bucket").applyInArrow(
        answer, "portion long, size long, grams binary, answer struct<n: binary, whole: binary, logs: binary>"
    )
    return answered.groupBy("portion").cogroup(packed_rows.groupBy("portion")).applyInArrow(
        score, StructType([*docs.schema.fields, StructField("score", DoubleType())])
    )


def _context_starts(grams: np.ndarray) -> np.ndarray:
    """Where each context begins among sorted grams."""
    return np.flatnonzero(np.diff(grams >> SYMBOL_BITS, prepend=-1))


def _answer(grams: np.ndarray, n: np.ndarray, whole: np.ndarray, logs: np.ndarray) -> dict[str, bytes]:
    """What gives the probabilities of sorted grams, in few bytes.

    A gram that was learnt needs its number and its context's, both mostly small; only the others need
    their logarithm.
    """
    starts = _context_starts(grams[n > 0])
    return {
        "n": _squeezed(n), "whole": _squeezed(whole[n > 0][starts]),
        "logs": pa.compress(logs[n == 0].tobytes(), "zstd", asbytes=True),
    }


def _answered(grams: np.ndarray, answer: dict[str, bytes]) -> np.ndarray:
    """log10 probability of each of the grams that :func:`_answer` was given."""
    n = _restored(answer["n"], len(grams))
    learnt = n > 0
    starts = _context_starts(grams[learnt])
    whole = np.repeat(_restored(answer["whole"], len(starts)), np.diff(starts, append=learnt.sum()))
    logs = np.empty(len(grams))
    logs[learnt] = np.log10((n[learnt] - NEW) / whole)
    logs[~learnt] = np.frombuffer(pa.decompress(answer["logs"], 8 * int((~learnt).sum()), "zstd"))
    return logs


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting, size = [], 0
    for batch in (b.slice(i, PORTION_ROWS) for b in batches for i in range(0, len(b), PORTION_ROWS)):
        waiting.append(batch)
        size += batch.nbytes
        if size >= PORTION_BYTES:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _spread_contexts(docs: DataFrame, text_col: str, order: int) -> tuple[list[np.ndarray], int]:
    """For each length from 0 the contexts to spread over buckets, and the bits of a bucket's number.

    With a context its suffixes are spread, too, as they are at least as frequent.
    """
    lengths = range(min(SPREAD_SYMBOLS + 1, order))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, _, _ in gram_batches((normalized(t.as_py()) for t in batch["text"]), order):
                for length in lengths:
                    contexts, n = np.unique(keys >> SYMBOL_BITS & _mask(length), return_counts=True)
                    yield pa.record_batch({"length": np.full(len(n), length), "context": contexts, "n": n})

    sample = docs.select(F.col(text_col).alias("text")).sample(SAMPLE, seed=0)
    most = (
        sample.mapInArrow(count, "length long, context long, n long")
        .groupBy("length", "context").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "length").limit(MOST_SPREAD).toArrow()
    )
    length, context, n = (c.to_numpy() for c in most.columns)
    total = n.max(initial=0)
    bits = int(max(LEAST_BUCKETS, total / SAMPLE / BUCKET_SYMBOLS) - 1).bit_length()
    frequent = n << bits > total
    return [np.zeros(1, np.int64), *(np.sort(context[frequent & (length == k)]) for k in lengths[1:])], bits


def _buckets(grams: np.ndarray, spread: list[np.ndarray], bits: int, order: int) -> np.ndarray:
    """The bucket of each gram, by the shortest end of its context that isn't spread."""
    contexts = grams >> SYMBOL_BITS
    symbols = np.full(len(grams), min(1, order))
    for length, keys in enumerate(spread[1:], 1):
        symbols[Lookup(keys).find(contexts & _mask(length)) >= 0] = length + 1
    ends = contexts & (1 << SYMBOL_BITS * symbols) - 1 | symbols << 60
    mixed = (ends ^ ends >> 29).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _spread_followers(learnt: DataFrame, text_col: str, spread: list[np.ndarray]) -> list[np.ndarray]:
    """For each context length from 0 the followers of the spread contexts, and how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, n = _counted((normalized(t.as_py()) for t in batch["text"]), len(spread) - 1)
            for length, keys in enumerate(spread):
                here = Lookup(keys).find(grams >> SYMBOL_BITS & _mask(length)) >= 0
                followers, number = _added([np.stack([grams[here] & _mask(length + 1), n[here]])])
                yield pa.record_batch({"length": np.full(len(number), length), "gram": followers, "n": number})

    texts = learnt.select(F.col(text_col).alias("text"))
    counted = texts.mapInArrow(count, "length long, gram long, n long").groupBy("length", "gram").agg(F.sum("n"))
    length, gram, n = (c.to_numpy() for c in counted.toArrow().columns)
    return [np.stack([gram[length == k], n[length == k]]) for k in range(len(spread))]


def _squeezed(values: np.ndarray) -> bytes:
    """Integers, most of them small, in few bytes: all first bytes, then all second ones and so on."""
    return pa.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _restored(data: bytes | pa.Buffer, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _stored(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", ROWS_LEVEL))
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_table(rows)
    return sink.getvalue().to_pybytes()


def _unpacked(table: pa.Table) -> pa.Table:
    """The rows of the one portion in ``table``."""
    return pa.ipc.open_stream(table["rows"][0].as_buffer()).read_all()
