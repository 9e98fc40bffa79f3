"""Packing token sequences: documents are laid into sequences of a fixed length with little padding."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

# Words whose ids a Python worker remembers; beyond that it starts anew.
REMEMBERED_WORDS = 500_000
# Latin letters with their accented forms lie below; none of them joins a neighbour when text is normalised.
LATIN_END = 0x250
ID_BYTES = 4
GROUP_BITS = 32


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers, looked up in the tokenizer once per word."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.letters: dict[str, bool] = {}
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.is_plain, self.as_seen = self._plain_letters()

    def _pieces(self, word: str) -> list[str]:
        """The parts of a word that the tokenizer's model sees, one by one."""
        if self.tokenizer.normalizer:
            word = self.tokenizer.normalizer.normalize_str(word)
        if self.tokenizer.pre_tokenizer:
            return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        return [word]

    def _plain_letters(self) -> tuple[re.Pattern, dict[int, str]]:
        """Words of Latin letters that the tokenizer keeps together, and how its model sees each letter."""
        seen = {c: pieces[0] for c in map(chr, range(LATIN_END)) if c.isalpha() and len(pieces := self._pieces(c)) == 1}
        together = self._pieces("".join(seen)) == ["".join(seen.values())]
        return re.compile(f"[{''.join(seen)}]+" if together else "(?!)"), str.maketrans(seen)

    def _encoded(self, word: str) -> list[int]:
        """The ids of a word.

        Most words that aren't known yet are plain letters.  They go straight to the tokenizer's model, which
        takes a third of the time of a call for a whole text.
        """
        if self.is_plain.fullmatch(word) and not any(token in word for token in self.added):
            return [token.id for token in self.model.tokenize(word.translate(self.as_seen))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _stands_alone_after(self, letter: str) -> bool:
        """Whether a comma or full stop after ``letter`` is a token of its own.

        It isn't where the tokenizer takes a letter apart and its last mark joins the comma.
        """
        if letter not in self.letters:
            apart = self._encoded(letter) + self._encoded(",")
            self.letters[letter] = letter.isalpha() and self._encoded(f"{letter},") == apart
        return self.letters[letter]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word[-1] in ",." and self._stands_alone_after(word[-2:-1]):
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            ids = np.array(self._encoded(word), "<u4").tobytes()
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _words(tokenizer_json: str) -> WordIds:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordIds(tokenizer)


def token_bytes(text: Column, tokenizer_json: str, end_id: int) -> Column:
    """The ids of each text, then ``end_id``, as binary of little-endian unsigned 32-bit integers.

    ``tokenizer_json`` is the content of a tokenizer file that ignores case and drops white space, so a
    text's ids are those of its words in a row.  A NULL text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        words = _words(tokenizer_json)
        return pd.Series([
            b"".join([words[w] for line in (t or "").split("\n") for w in line.split(" ") if w]) + end for t in texts
        ])

    return ids(text)


def cut(docs: DataFrame, capacity: int, ids_col: str = "ids") -> DataFrame:
    """One row per piece of at most ``capacity`` ids, with ``start``, ``length``, ``doc_tokens`` and its ids."""
    size = F.octet_length(ids_col) / ID_BYTES
    starts = F.when(size > 0, F.sequence(F.lit(0), (size - 1).cast("int"), F.lit(capacity)))
    kept = [c for c in docs.columns if c != ids_col]
    return (
        docs.select(*kept, ids_col, size.cast("long").alias("doc_tokens"), F.explode(starts).alias("start"))
        .withColumn(ids_col, F.substring(ids_col, F.col("start") * ID_BYTES + 1, F.lit(capacity * ID_BYTES)))
        .withColumn("start", F.col("start").cast("long"))
        .withColumn("length", (F.octet_length(ids_col) / ID_BYTES).cast("long"))
    )


def pack(pieces: DataFrame, groups: int, capacity: int, key_col: str, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies, no sequence over ``capacity``.

    Pieces are dealt into ``groups`` at random by a hash of ``key_col`` and ``start``; each group is packed on its
    own by first-fit decreasing.  Groups of a few thousand pieces lose next to nothing against packing
    all at once.  ``length_col`` lies between 1 and ``capacity``.  All columns are kept.
    """
    schema = StructType([
        *pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())
    ])

    columns = pieces.columns

    def lay(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table[length_col].to_numpy(), capacity)
        sequence = (key[0].as_py() << GROUP_BITS) + bins
        return (
            table.select(columns)
            .append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))
        )

    group = F.pmod(F.xxhash64(key_col, "start"), F.lit(groups))
    return pieces.groupBy(group.alias("group")).applyInArrow(lay, schema)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset within it of each length.

    The longest goes first, each into the first bin with room.  The bins' free room forms a tournament
    tree whose nodes hold the larger of their children, so that bin is found on one way down.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def group_count(docs: DataFrame, text_col: str = "text", capacity: int = 4096, pieces_per_group: int = 4096) -> int:
    """How many groups to pack ``docs`` in, so that long documents don't make a group larger.

    A text has about as many ids as bytes at most, which bounds its pieces before it is tokenized.
    """
    pieces = F.floor(F.coalesce(F.octet_length(text_col), F.lit(0)) / capacity) + 1
    return max(1, -(-(docs.agg(F.sum(pieces)).first()[0] or 0) // pieces_per_group))


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize ``docs`` and pack them: one row per piece, with its ids.

    Columns: ``doc_id``, ``ids`` (binary, little-endian 32-bit), ``doc_tokens``, ``start``, ``length``,
    ``sequence_id``, ``offset``.  Each document ends with ``end_id``, so an empty or NULL text is one
    token.  Documents over ``capacity`` are cut.  Repeated rows are packed as often as they occur.
    """
    groups = group_count(docs, text_col, capacity)
    ids = docs.select(
        F.col(id_col).alias("doc_id"), token_bytes(F.col(text_col), tokenizer_json, end_id).alias("ids")
    )
    return pack(cut(ids, capacity), groups, capacity, "doc_id")
