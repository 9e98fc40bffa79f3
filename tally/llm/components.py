"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.relational import join_group_values
from tally.sources.snapshots import shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats and self-links don't matter,
    and links with a NULL end are ignored.  Nodes without a link to another node are not returned.

    Large-star and small-star rounds alternate until every edge points from a node straight to the
    smallest node of its component.  A round only shuffles edges: neighbourhoods are reduced to their
    minimum by partial aggregates, never gathered, so a node linked by a third of all rows is no
    special case.  Each round is checkpointed, which also keeps the plan short.
    """
    shared_folder(edges.sparkSession)
    a, b = edges.columns
    links = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low")))
        .distinct()
        .checkpoint()
    )
    while not _is_flat(links):
        links = _small_star(_large_star(links)).checkpoint()
    return links.select("node", F.col("low").alias("component")).union(
        links.select("low", "low").distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.union(links.select("low", "node"))
    lowest = both.groupBy("node").agg(F.min("low").alias("best"))
    larger = both.where(F.col("low") > F.col("node"))
    return join_group_values(larger, lowest, ["node"]).select(
        F.col("low").alias("node"), F.least("node", "best").alias("low")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("low").alias("best"))
    moved = join_group_values(links, lowest, ["node"]).where(F.col("low") != F.col("best"))
    return moved.select(F.col("low").alias("node"), F.col("best").alias("low")).union(lowest).distinct()


def _is_flat(links: DataFrame) -> bool:
    """Whether every node has one lower end and no lower end has a lower one itself."""
    roles = links.select("node", F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        links.select("low", F.lit(0), F.lit(1))
    )
    unfinished = roles.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where(
        (F.col("below") > 1) | ((F.col("below") > 0) & (F.col("above") > 0))
    )
    return unfinished.isEmpty()
