"""The dataset manifest against a tree built in plain Python.  All rows are made up for the tests."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tally.llm import manifest


def digest_of(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return digest_of("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, run):
    """The root, and for each leaf what stands left and right of it on each level."""
    ways = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for way, p in zip(ways, places):
            start = p - p % run
            way.append(("".join(nodes[start:p]), "".join(nodes[p + 1 : start + run])))
        places = [p // run for p in places]
        nodes = [digest_of("".join(nodes[i : i + run])) for i in range(0, len(nodes), run)]
    return nodes[0], ways


def expected(rows, run):
    leaves = sorted(((g is not None, g or ""), k is not None, k or 0, leaf_of(k, g, text), leaf_of(k, g, found)) for k, g, text, found in rows)
    groups = sorted({leaf[0] for leaf in leaves})
    trees = [tree([leaf[3] for leaf in leaves if leaf[0] == g], run) for g in groups]
    root, upper = tree([subroot for subroot, _ in trees], run)
    result = []
    for g, (subroot, ways), top in zip(groups, trees, upper):
        for leaf, way in zip((leaf for leaf in leaves if leaf[0] == g), ways):
            folded = leaf[4]
            for left, right in way + top:
                folded = digest_of(left + folded + right)
            siblings = "".join(left + right for left, right in way + top)
            result.append((leaf[3], subroot, root, siblings, folded, folded == root))
    return sorted(result)


@pytest.mark.parametrize(("sizes", "run", "span"), [([1], 2, 4), ([5, 1, 37, 16], 2, 4), ([30, 9, 1, 2, 3, 4, 5], 3, 9), ([600, 257, 256], 2, 256)])
def test_climb_equals_a_plain_tree(spark, sizes, run, span):
    rows = [(i, "deéfg\U0001F600"[g : g + 1] or None, f"t{i}", f"t{i}" if i % 3 else "other") for g, n in enumerate(sizes) for i in range(n)]
    rows += [rows[0], (None, rows[0][1], None, None), (None, None, "", "")]
    table = spark.createDataFrame(rows, "k long, g string, text string, found string").repartition(5)
    digests = table.select(
        "k", "g", manifest.row_digest(F.col("k"), F.col("g"), F.col("text")).alias("node"),
        manifest.row_digest(F.col("k"), F.col("g"), F.col("found")).alias("tree"),
    )
    tree_rows = manifest.build(digests, "g", "k", "node", run, span)
    found = manifest.climb(tree_rows, "row.tree").collect()
    results = [(*(d.hex() for d in (r.leaf, r.subroot, r.root, r.siblings, r.folded_root)), r.verified) for r in found]
    assert sorted(results) == expected(rows, run)
    assert tree_rows.root() == found[0].root


def test_no_rows(spark):
    rows = spark.createDataFrame([], "k long, g string, digest binary")
    empty = manifest.build(rows, "g", "k", "digest")
    assert manifest.climb(empty).collect() == [] and empty.root() is None
