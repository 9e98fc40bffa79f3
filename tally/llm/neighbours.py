"""Approximate nearest neighbours by learned partitions.

The nearest neighbours of a sample of vectors form a graph.  It is cut into parts of equal size that
few neighbours are torn apart by, and a small classifier learns to tell a vector's part.  The
classifier then places every vector, and sends each query to its most probable parts, where it is
compared with every vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.relational import join_group_values
from tally.sources.snapshots import shared_folder

SAMPLE = 8192
PARTS = 32
# Rows of the sample that are compared with all of it at once.
FIT_ROWS = 256
GRAPH_NEIGHBOURS = 10
TARGET_RECALL = 0.97
# A part with more vectors, or more queries, is searched in several tasks.
BLOCK = 8192


@dataclass(frozen=True)
class Router:
    """The classifier, and how many parts a query has to visit."""

    weights: np.ndarray
    visits: int

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's parts, the most probable first."""
        return np.argsort(-(_unit(vectors) @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``is_query`` selects.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double precision; ties go to the
    smaller id, and a row is not its own neighbour.  Unusable vectors take no part, and neither do rows
    without an id or of another length than most.  With fewer than ``k`` others, all found are returned.

    The router is fitted on at most ``SAMPLE`` vectors; every vector is indexed.  Copies of a vector are
    searched for, and searched, only once.
    """
    shared_folder(vectors.sparkSession)
    v = F.col(vector_col)
    rows = vectors.where(usable(v) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), is_query.alias("is_query"), v.cast("array<double>").alias("vector")
    )
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
    lengths = np.array(list(map(len, sample)))
    if not len(lengths):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = int(np.bincount(lengths).argmax())
    router = fit(np.array([x for x in sample if len(x) == size]), k)
    rows = rows.where(F.size("vector") == size).withColumn("hash", F.xxhash64("vector"))

    # Of equal vectors only those with the smallest ids can be among anyone's nearest.
    first = F.row_number().over(Window.partitionBy("hash", "vector").orderBy("id"))
    different = (
        rows.withColumn("place", first).where(F.col("place") <= k + 1)
        .groupBy("hash", "vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .withColumn("key", F.col("ids")[0])
        .withColumn("parts", _parts(router)(F.col("vector")))
        .checkpoint()
    )
    queries = join_group_values(
        rows.where("is_query").select("id", "hash", "vector"), different.select("hash", "vector", "key"), ["hash", "vector"]
    ).select(F.col("id").alias("query_id"), "key").checkpoint()
    asked = different.join(queries.select("key").distinct(), "key", "left_semi")
    found = _search(different, asked, k)
    return (
        join_group_values(queries, found, ["key"])
        .withColumn("found", F.filter("found", lambda x: x["id"] != F.col("query_id")))
        .select("query_id", F.posexplode(F.slice("found", 1, k)).alias("rank", "hit"))
        .select(
            "query_id", (F.col("rank") + 1).cast("int").alias("rank"),
            F.col("hit.id").alias("vec_id"), (-F.col("hit.minus_score")).alias("score"),
        )
    )


def _parts(router: Router):
    @F.pandas_udf("array<int>")
    def parts(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(router.parts(np.stack(vectors))[:, : router.visits].astype(np.int32)))

    return parts


def _search(different: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``(key, found)`` per asked vector: the nearest ``k + 1`` ids, itself included."""
    home = different.withColumn("part", F.col("parts")[0])
    visiting = asked.select("key", "vector", F.explode("parts").alias("part"))
    blocks, query_blocks = (_blocks(t) for t in (home, visiting))

    def spread(table: DataFrame, own: Column, other: Column, names: tuple[str, str]) -> DataFrame:
        """Deal rows among their part's own blocks, and copy them to each block of the other side."""
        return table.withColumn(names[0], F.pmod(F.xxhash64("key"), own).cast("int")).withColumn(
            names[1], F.explode(F.sequence(F.lit(0), other - 1))
        )

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        keys, ids, scores = [], [], []
        if len(queries) and len(others):
            a, b = _matrix(queries["vector"]), _matrix(others["vector"])
            copies = others["ids"].to_pylist()
            for key, vector, row in zip(queries["key"].to_pylist(), a, a @ b.T):
                least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else -np.inf
                near = np.flatnonzero(row >= least - 1e-9 * abs(least) if len(row) > k + 1 else row == row)
                exact = (b[near] * vector).sum(axis=1)
                hits = sorted((-s, i) for n, s in zip(near.tolist(), exact.tolist()) for i in copies[n])[: k + 1]
                keys += [key] * len(hits)
                ids += [i for _, i in hits]
                scores += [s for s, _ in hits]
        return pa.table({
            "key": pa.array(keys, pa.int64()), "id": pa.array(ids, pa.int64()), "minus_score": pa.array(scores, pa.float64())
        })

    by = ["part", "block", "query_block"]
    others = home.select(*[F.col(c).alias(c) for c in ("key", "vector", "ids", "part")])
    hits = (
        spread(visiting, query_blocks, blocks, ("query_block", "block")).groupBy(*by)
        .cogroup(spread(others, blocks, query_blocks, ("block", "query_block")).groupBy(*by))
        .applyInArrow(compare, "key long, id long, minus_score double")
    )
    place = F.row_number().over(Window.partitionBy("key").orderBy("minus_score", "id"))
    return (
        hits.withColumn("place", place).where(F.col("place") <= k + 1)
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("minus_score", "id"))).alias("found"))
    )


def _blocks(table: DataFrame) -> Column:
    """In how many blocks each part of ``table`` is searched."""
    counts = dict(table.groupBy("part").count().collect())
    return F.array(*[F.lit(max(1, -(-counts.get(p, 0) // BLOCK))) for p in range(PARTS)])[F.col("part")]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1 without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit(sample: np.ndarray, k: int) -> Router:
    """The router for vectors like those of ``sample``."""
    order = np.vstack([
        _sample_neighbours(sample, start, max(k, GRAPH_NEIGHBOURS)) for start in range(0, len(sample), FIT_ROWS)
    ])
    part = balanced_parts(order[:, :GRAPH_NEIGHBOURS], PARTS)
    router = Router(_classifier(_unit(sample), part, PARTS), PARTS)
    ranked = router.parts(sample)
    if len(sample) <= k:
        return router
    # On which visit each true neighbour is met, as measured among the sample itself.
    met = (ranked[:, None, :] == ranked[order[:, :k], 0][:, :, None]).argmax(axis=2)
    return Router(router.weights, int(np.quantile(met, TARGET_RECALL, method="higher")) + 1)


def _sample_neighbours(sample: np.ndarray, start: int, k: int) -> np.ndarray:
    """The nearest others of ``FIT_ROWS`` rows of the sample."""
    with np.errstate(over="ignore", invalid="ignore"):
        near = np.nan_to_num(sample[start : start + FIT_ROWS] @ sample.T)
    near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
    # A copy, because a view would keep the whole order in memory.
    return np.argsort(-near, axis=1, kind="stable")[:, :k].copy()


def balanced_parts(neighbours: np.ndarray, parts: int) -> np.ndarray:
    """Cut a graph in halves again and again, always where its slowest vibration changes sides.

    ``neighbours`` lists the neighbours of each node.  Parts differ by few nodes in size.
    """
    part = np.zeros(len(neighbours), np.int64)
    source, target = np.repeat(np.arange(len(neighbours)), neighbours.shape[1]), neighbours.ravel()
    rng = np.random.default_rng(0)
    for _ in range(parts.bit_length() - 1):
        inside = part[source] == part[target]
        a, b = source[inside], target[inside]
        degree = np.bincount(a, minlength=len(part)) + np.bincount(b, minlength=len(part)) + 1.0
        sizes = np.bincount(part, degree)
        x = rng.standard_normal(len(part))
        for _ in range(60):
            x -= (np.bincount(part, x * degree) / np.maximum(sizes, 1))[part]
            spread = np.bincount(a, x[b], len(part)) + np.bincount(b, x[a], len(part)) + x
            x = (x + spread / degree) / 2
            x /= np.abs(x).max() or 1
        order = np.lexsort((x, part))
        start = np.searchsorted(part[order], part[order])
        size = np.bincount(part)[part[order]]
        half = 2 * (np.arange(len(part)) - start) >= size
        part[order] = 2 * part[order] + half
    return part


def _classifier(vectors: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Weights and bias of a softmax regression from vectors to parts."""
    x = np.hstack([vectors, np.ones((len(vectors), 1))])
    wanted = np.eye(parts)[part]
    weights, speed = np.zeros((x.shape[1], parts)), 0.0
    for _ in range(150):
        scores = x @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (wanted - chance) / len(x) * 8
        weights = weights + speed
    return weights
