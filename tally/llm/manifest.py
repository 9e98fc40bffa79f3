"""A manifest of a dataset as a Merkle tree: one digest stands for all rows, and any row can be checked against it.

Rows are the leaves of one tree per group.  Runs of neighbouring nodes are hashed together, level by
level, and the groups' roots in turn form the tree whose root is the manifest's digest.  The levels are
stored as node rows linked to their parents.  Between two stored heights lie several levels, whose other
digests a node row holds, so that a recursive query climbs from every leaf to the root in few joins.

Digests are SHA-256, kept as 32 bytes; what is hashed is their hexadecimal text.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from tally.operators.ordered import running_totals
from tally.operators.relational import join_group_values
from tally.sources.snapshots import fresh_folder, write_snapshot

# The tree that joins the roots of all groups.
TOP = -1
# Nodes that are hashed up to one at once.
SPAN = 256
# What a node row gets: the digests left and right of its way up, level by level, and the one at its end.
RISEN = StructType([
    StructField("path", ArrayType(StructType([StructField("left", BinaryType()), StructField("right", BinaryType())]))),
    StructField("above", BinaryType()),
])
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
    SELECT row, digest AS leaf, CAST(NULL AS BINARY) AS subroot, above AS root, parent,
        {others} AS siblings, {start_fold} AS folded_root
    FROM {leaves}
    UNION ALL
    SELECT c.row, c.leaf, coalesce(c.subroot, CASE WHEN n.node.tree = {top} THEN n.digest END), n.above, n.parent,
        c.siblings || {others}, {onward_fold}
    FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT row, leaf, subroot, root, siblings, folded_root, folded_root = root AS verified FROM climb WHERE parent IS NULL
"""
OTHERS = "aggregate(path, X'', (others, s) -> others || s.left || s.right)"
FOLD = "aggregate(path, {}, (digest, s) -> unhex(sha2(lower(hex(s.left || digest || s.right)), 256)))"


@dataclass(frozen=True)
class Manifest:
    """The stored tree: ``leaves`` with their whole ``row``, and the ``nodes`` above them."""

    leaves: DataFrame
    nodes: DataFrame

    def root(self) -> bytes | None:
        """The digest of the whole dataset; None if it has no rows."""
        last = self.nodes.where("parent IS NULL").select("above").first()
        return last and last[0]


def row_digest(*values: Column) -> Column:
    """A row's digest: each value with its length before it, or ``-`` for NULL."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def build(rows: DataFrame, group_col: str, order_col: str, digest_col: str, run: int = 2, span: int = SPAN) -> Manifest:
    """The manifest of ``rows``, whose digests are in ``digest_col``.

    Within a group rows go by ``order_col``, then by digest, so repeated rows have the same manifest in any
    order; groups go by value, in both cases NULL first.  While a tree has several nodes, every ``run``
    neighbouring ones are hashed into one; the last run may be shorter.  ``span`` is a power of ``run``.

    All columns are kept in ``row``, so none can clash.  Only digests and the columns of ``rows`` travel;
    leave long texts out.  Without rows there are no leaves and no nodes.
    """
    places = rows.select(
        F.col(group_col).alias("group"), F.col(order_col).alias("at"), F.col(digest_col).alias("digest"),
        F.struct(*(rows[c] for c in rows.columns)).alias("row"),
    )
    placed = running_totals(places, ["group"], ["at", "digest"])
    groups = placed.groupBy("group").agg(F.lit(0).alias("one"))
    trees = running_totals(groups, [], ["group"]).select("group", F.col("_before").alias("tree"))
    leaves = join_group_values(placed, trees, ["group"]).select(
        "tree", F.col("_before").alias("position"), F.col("_group_total").alias("size"), "digest", "row"
    )
    folder = fresh_folder(rows.sparkSession, "manifest")
    heights, roots = _heights(leaves, run, span, f"{folder}/groups")
    top = roots.select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("position"), "digest",
        F.lit(roots.count()).cast("long").alias("size"),
    )
    upper, _ = _heights(top, run, span, f"{folder}/top")
    nodes = [h.drop("row") for h in heights[1:]] + upper
    above = nodes[0]
    for height in nodes[1:]:
        above = above.unionByName(height)
    return Manifest(heights[0], above)


def _heights(nodes: DataFrame, run: int, span: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The node rows of each stored height of some trees, lowest first, and each tree's ``digest``.

    A node row has its ``digest``, the ``path`` of the digests left and right of it and of the nodes above
    it, the digest ``above`` that path, and the ``parent`` that has this digest.
    """
    stored = []
    size = F.col("size")
    while True:
        height = len(stored)
        payload = [c for c in nodes.columns if c == "row"]
        schema = StructType([*nodes.schema.fields, *RISEN.fields])

        def hashed(table: pa.Table) -> pa.Table:
            table = table.sort_by("position")
            path, above = _risen(table["digest"].to_pylist(), run, span if table["size"][0].as_py() > span else 0)
            return table.append_column("path", path).append_column("above", pa.repeat(pa.scalar(above, pa.binary()), len(table)))

        risen = nodes.groupBy("tree", F.expr(f"position div {span}").alias("part")).applyInArrow(hashed, schema)
        higher = F.struct(F.col("tree"), F.lit(height + 1).alias("height"), F.expr(f"position div {span}").alias("position"))
        root = F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("height"), F.col("tree").alias("position"))
        row = risen.select(
            F.struct("tree", F.lit(height).alias("height"), "position").alias("node"), "digest", "path", "above", "size",
            F.when(size > span, higher).when(F.col("tree") != TOP, root).alias("parent"), *payload,
        )
        written = write_snapshot(row, f"{folder}/height={height}")
        stored.append(written.drop("size"))
        first = written.where(f"node.position % {span} = 0")
        nodes = first.where(size > span).select(
            "node.tree", F.expr(f"node.position div {span}").alias("position"), F.ceil(size / span).alias("size"), F.col("above").alias("digest")
        )
        done = first.where(size <= span).select("node.tree", F.col("above").alias("digest"))
        roots = done if height == 0 else roots.unionByName(done)
        if nodes.isEmpty():
            return stored, roots


def _risen(digests: list[bytes], run: int, span: int) -> tuple[pa.Array, bytes]:
    """The path of each of some neighbouring nodes to their common ancestor, and its digest.

    They rise until one node remains, or, with a ``span``, as many levels as a full span takes.
    """
    places, lefts, rights = list(range(len(digests))), [], []
    level, width = digests, span
    while width > 1 if span else len(level) > 1:
        runs = [level[i : i + run] for i in range(0, len(level), run)]
        lefts.append([b"".join(runs[p // run][: p % run]) for p in places])
        rights.append([b"".join(runs[p // run][p % run + 1 :]) for p in places])
        places = [p // run for p in places]
        level = [sha256(b"".join(r).hex().encode()).digest() for r in runs]
        width //= run
    left, right = ([d for path in zip(*sides) for d in path] for sides in (lefts, rights))
    steps = pa.StructArray.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["left", "right"])
    offsets = pa.array(range(0, len(digests) * len(lefts) + 1, len(lefts)) if lefts else [0] * (len(digests) + 1), pa.int32())
    return pa.ListArray.from_arrays(offsets, steps), level[0]


def climb(manifest: Manifest, digest: str = "digest") -> DataFrame:
    """Every leaf's way to the root, starting from ``digest``: an SQL expression over the leaf, such as ``row.found``.

    Columns: ``row``, ``leaf`` (the stored digest), ``subroot`` (its group's), ``root``, ``siblings`` (all other
    digests met on the way, joined from left to right), ``folded_root`` (the root as it follows from the
    given digest and the siblings) and ``verified`` (whether it is the stored one).
    """
    spark = manifest.leaves.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        way = spark.sql(
            CLIMB.replace("{others}", OTHERS).replace("{start_fold}", FOLD.format(digest))
            .replace("{onward_fold}", FOLD.format("c.folded_root")).replace("{top}", str(TOP)),
            leaves=manifest.leaves, nodes=manifest.nodes,
        )
        return write_snapshot(way, fresh_folder(spark, "climbed"))
    finally:
        spark.conf.set(ROW_LIMIT, limit)
