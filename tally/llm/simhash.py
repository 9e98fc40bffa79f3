"""Near-duplicates by SimHash: fingerprints that differ in few bits, found by joining a binary trie with itself."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.row_keys import with_row_keys
from tally.operators.relational import join_group_values
from tally.sources.snapshots import shared_folder

BITS = 64
SEED = 42
# Node pairs that one step of the traversal looks at together; more are taken in turns.
FRONTIER = 1 << 18


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (a long) and ``component_id``.

    Texts are linked when their fingerprints differ in at most ``max_distance`` bits; a component is
    everything reachable over links, named by its smallest id.  A NULL or blank text has fingerprint 0
    and is linked like any other.  Rows without an id belong to the component of their fingerprint but
    don't name one.  Other columns are not read.

    Copies are reduced to one row per fingerprint before any comparison, so a large group of copies
    costs no more than one text.
    """
    shared_folder(docs.sparkSession)
    marked = docs.select(
        F.col(id_col).alias("doc_id"), _fingerprint_udf(shingle_words)(F.col(text_col)).alias("fingerprint")
    ).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(links(distinct.where("node IS NOT NULL"), max_distance))
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return join_group_values(marked, named, ["fingerprint"]).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id, a NULL id last.

    Each row is judged by its own text, also where rows share an id or have none.  ``options`` go to
    :func:`near_duplicate_groups`.
    """
    rows = with_row_keys(docs)
    texts = rows.select("row_key", F.col("row")[text_col].alias("text"))
    groups = near_duplicate_groups(texts, "row_key", "text", **options).withColumnRenamed("doc_id", "row_key")
    doc_id = F.col("row")[id_col]
    rank = F.struct(doc_id.isNull().alias("missing"), doc_id.alias("id"), "row_key")
    members = groups.join(rows.select("row_key", rank.alias("rank")), "row_key")
    first = members.groupBy("component_id").agg(F.min("rank").alias("first"))
    dropped = join_group_values(members, first, ["component_id"]).where("row_key != first.row_key").select("row_key")
    return rows.join(dropped, "row_key", "left_anti").select("row.*")


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A to Z are lower-cased; words are what ASCII white space separates.  A text of fewer words is one
    shingle, a text without words gives 0.  A bit is set if it is set in more than half of the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def _fingerprint_udf(shingle_words: int):
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        marks = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(marks.view(np.int64))

    return fingerprint


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between the nodes of fingerprints at most ``max_distance`` bits apart.

    ``distinct`` has different fingerprints and their ``node``.  Enough links are returned to connect
    what is connected, not every pair.

    The fingerprint is cut into ``max_distance + 1`` bands.  Two near fingerprints agree on at least one
    band, so each band is turned to the front in its own trie, whose first levels then allow no
    difference: the trie splits there into parts that are joined independently.
    """
    edges = np.linspace(0, BITS, max_distance + 2).astype(int)
    bands = list(zip(edges[:-1].tolist(), np.diff(edges).tolist()))
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mark = F.col("fingerprint")
    turned = F.array(*[
        F.struct(
            F.lit(width).alias("width"),
            (F.shiftleft(mark, start).bitwiseOR(F.shiftrightunsigned(mark, BITS - start)) if start else mark).alias("turned"),
        )
        for start, width in bands
    ])
    rows = distinct.select("node", F.posexplode(turned).alias("band", "t")).select("node", "band", "t.*")
    part = F.expr("shiftrightunsigned(turned, 64 - width)")

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        band, width, nodes = (table[c].to_numpy() for c in ("band", "width", "node"))
        marks = table["turned"].to_numpy().view(np.uint64)
        for k in np.unique(band):
            here = np.flatnonzero(band == k)
            here = here[np.argsort(marks[here])]
            label = trie_self_join(marks[here], int(width[here[0]]), max_distance)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.record_batch({"a": nodes[here[linked]], "b": nodes[here[label[linked]]]})

    return rows.repartition(partitions, "band", part).mapInArrow(join_tries, "a long, b long")


def trie_self_join(marks: np.ndarray, same_bits: int, max_distance: int) -> np.ndarray:
    """For each of the sorted, different ``marks`` the index of one member of its component.

    Marks are joined if their first ``same_bits`` bits agree and at most ``max_distance`` others differ.
    A trie node is a range of ``marks`` with a common prefix.  Pairs of nodes of one depth are followed
    down together with their count of differing bits, and given up once it exceeds the limit; a pair of
    single marks is compared at once.
    """
    label = np.arange(len(marks))
    stack = [(0, *(np.array([x]) for x in (0, len(marks), 0, len(marks), 0)))]
    while stack:
        depth, *pairs = stack.pop()
        if len(pairs[0]) > FRONTIER:
            half = len(pairs[0]) // 2
            stack += [(depth, *(p[:half] for p in pairs)), (depth, *(p[half:] for p in pairs))]
            continue
        pairs = _children(marks, depth, *pairs)
        a, a_end, b, b_end, apart = pairs
        allowed = (apart <= (0 if depth < same_bits else max_distance)) & (a < a_end) & (b < b_end)
        single = (a_end - a == 1) & (b_end - b == 1) & (depth + 1 >= same_bits)
        found = allowed & single & (a != b)
        near = np.bitwise_count(marks[a[found]] ^ marks[b[found]]) <= max_distance
        _merge(label, a[found][near], b[found][near])
        onward = allowed & ~single & ~((a == b) & (a_end - a == 1))
        if onward.any():
            stack.append((depth + 1, *(p[onward] for p in pairs)))
    return label


def _children(marks, depth, a, a_end, b, b_end, apart):
    """The pairs of children of each pair of nodes; a node paired with itself gives three, not four."""
    bit = np.uint64(BITS - 1 - depth)

    def middle(start, end):
        """Where the marks with this bit set begin within each range."""
        prefix = marks[start] >> bit >> np.uint64(1) << np.uint64(1)
        return np.clip(np.searchsorted(marks, (prefix | np.uint64(1)) << bit), start, end)

    a_mid, b_mid = middle(a, a_end), middle(b, b_end)
    other = a != b
    return [
        np.concatenate(parts)
        for parts in (
            (a, a_mid, a, a_mid[other]),
            (a_mid, a_end, a_mid, a_end[other]),
            (b, b_mid, b_mid, b[other]),
            (b_mid, b_end, b_end, b_mid[other]),
            (apart, apart, apart + 1, apart[other] + 1),
        )
    ]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of ``a[i]`` and ``b[i]``; every label stays the smallest of its component."""
    while len(a):
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        open_ = high != low
        a, b, high, low = a[open_], b[open_], high[open_], low[open_]
        np.minimum.at(label, high, low)
        while not np.array_equal(label, up := label[label]):
            label[:] = up
