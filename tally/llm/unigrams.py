"""Word frequencies of a corpus, and how probable a text is when its words are drawn independently."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.snapshots import shared_folder

END = b""  # the word that ends every text
SMOOTHING = 0.1
# The most frequent words go to every task: at most so many, of at most so many bytes each.
FREQUENT_WORDS = 200_000
FREQUENT_BYTES = 64
# Texts whose words a task holds at once.
TEXTS = 1000


def words_of(text: str | None) -> list[bytes]:
    """What ASCII white space separates, with A to Z in lower case."""
    return (text or "").encode().lower().split()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)`` over all rows of ``docs``, with one end per text; a NULL text is empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch["text"]:
                seen.update(words_of(text.as_py()))
            seen[END] += len(batch)
            yield pa.record_batch({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())})

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def with_unigram_scores(
    docs: DataFrame,
    training: DataFrame,
    text_col: str = "text",
    more: dict[str, Callable[[list[str | None]], np.ndarray]] | None = None,
) -> DataFrame:
    """``docs`` with its text replaced by how it fits the word frequencies of ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those that occur in ``training``),
    ``train_tokens`` and ``base_score``, the sum of log10((c + 0.1) / (N + 0.1 (V + 1))) over the
    tokens.  The other columns must be numbers, dates or booleans, named differently from these.

    Frequent words are scored where the text is read; the rest, few per document, meet their counts in
    a join.  Every word is counted either way.  ``more`` names further numbers to add, as functions of a
    list of texts, which are worked out in the same pass.
    """
    shared_folder(docs.sparkSession)
    counts = word_counts(training, text_col).checkpoint()
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    scale = math.log10(total + SMOOTHING * (different + 1))
    top = (
        counts.where(F.octet_length("word") <= FREQUENT_BYTES)
        .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    )
    frequent = {w: math.log10(n + SMOOTHING) - scale for w, n in zip(top["word"].to_pylist(), top["n"].to_pylist())}
    kept = [field for field in docs.schema.fields if field.name != text_col]
    names = [field.name for field in kept]
    more = more or {}

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, len(b), TEXTS)):
            owner, words, number, tokens, known, score = [], [], [], [], [], []
            own: list[int | None] = []
            rows = batch["_row"].to_pylist()
            texts = batch[text_col].to_pylist()
            for i, text in enumerate(texts):
                seen = Counter(words_of(text))
                seen[END] = 1
                n_known, part = 0, 0.0
                for word, n in seen.items():
                    if (log := frequent.get(word)) is None:
                        owner.append(rows[i]), words.append(word), number.append(n)
                    else:
                        n_known += n
                        part += n * log
                # The text's own row: no word has a line break, so it meets no count.
                owner.append(rows[i]), words.append(b"\n%d" % rows[i]), number.append(0)
                missing = len(owner) - len(own) - 1
                own += [None] * missing + [i]
                tokens += [0] * missing + [seen.total()]
                known += [0] * missing + [n_known]
                score += [0.0] * missing + [part]
            place = pa.array(own, pa.int32())
            yield pa.record_batch({
                **{name: batch[name].take(place) for name in names},
                **{name: pa.array(number_of(texts)).take(place) for name, number_of in more.items()},
                "_row": pa.array(owner, pa.int64()), "word": pa.array(words, pa.binary()),
                "number": pa.array(number, pa.int64()), "n_tokens": pa.array(tokens, pa.int64()),
                "n_known": pa.array(known, pa.int64()), "base_score": pa.array(score, pa.float64()),
            })

    columns = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{name}` double" for name in more)])
    parts = docs.withColumn("_row", F.monotonically_increasing_id()).mapInArrow(
        split,
        f"{columns}, _row long, word binary, number long, n_tokens long, n_known long, base_score double",
    )
    found = F.coalesce("n", F.lit(0))
    return (
        parts.join(counts, "word", "left")
        .groupBy("_row")
        .agg(
            *[F.max(name).alias(name) for name in [*names, *more]],
            F.sum(F.col("n_tokens")).alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(found > 0, F.col("number")).otherwise(0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.sum(F.col("base_score") + F.col("number") * (F.log10(found + SMOOTHING) - scale)).alias("base_score"),
        )
        .drop("_row")
    )
