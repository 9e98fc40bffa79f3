"""Exact and near duplicates against brute force.  All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import exact_dedup, simhash
from tally.llm.components import connected_components

WORDS = "river stone cloud garden window paper silver morning bridge forest letter winter".split()


def long_text(seed, n=300):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n)) + f" end{seed}"


@pytest.fixture(scope="module")
def docs(spark):
    big = long_text(1, 5000)
    texts = [
        "a b", "ab", " a\tb\n", None, "", " \r\n", "é x", "éx", "A b", big, big + " ", big + "x", long_text(2), long_text(2),
        long_text(2).replace("river", "RIVER"), long_text(2) + " tail", long_text(3),
    ]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, "a b", "clash"), (None, "ab", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, name string").repartition(3)


def expected_groups(rows):
    groups = {}
    for doc_id, text, _ in rows:
        text = text or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id is None, doc_id))
    result = []
    for body, members in groups.items():
        digest = hashlib.sha256(body.encode()).hexdigest()
        result += [(m[2], min(members)[2], len(members), digest) for m in members]
    return sorted(result, key=str)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 8, "block_key": lambda b: F.crc32(b) % 5}])
def test_equal_texts_form_groups(docs, options):
    """The second case makes keys clash all the time; the groups must not change."""
    found = exact_dedup.duplicate_groups(docs, **options).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=str) == expected_groups(docs.collect())
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found})


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.duplicate_groups(empty).collect() == []
    assert simhash.near_duplicate_groups(empty).collect() == []


def test_duplicates_are_dropped(docs):
    left = exact_dedup.drop_duplicates(docs.where("doc_id > 0"))
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {2, 5, 6, 8, 10, 11, 12, 14, 15, 16}


def test_each_row_is_dropped_by_its_own_text(spark):
    one, two, three, four = (long_text(seed) for seed in (21, 22, 23, 24))
    rows = [(1, one), (1, one), (None, two), (None, two), (5, three), (7, three), (7, four)]
    repeated = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for drop in (exact_dedup.drop_duplicates, simhash.drop_near_duplicates):
        left = drop(repeated)
        assert left.columns == repeated.columns
        assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, one), (None, two), (5, three), (7, four)], key=str)


def closure(near):
    label = np.arange(len(near))
    while True:
        lower = np.array([label[row].min() for row in near])
        if (lower == label).all():
            return label
        label = lower


@pytest.mark.parametrize("same_bits", [0, 13])
def test_trie_join_finds_all_components(same_bits):
    rng = np.random.default_rng(same_bits)
    centres = rng.integers(0, 2**64, 8, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 6)).astype(np.uint64)) for _ in range(400)]
    marks = np.unique(rng.choice(centres, 400) ^ np.array(flips, np.uint64))
    apart = marks[:, None] ^ marks[None, :]
    near = (np.bitwise_count(apart) <= 4) & (apart < np.uint64(2 ** (64 - same_bits) - 1))
    assert (simhash.trie_self_join(marks, same_bits, 4) == closure(near)).all()


def test_near_duplicates_match_all_pairs(docs):
    found = simhash.near_duplicate_groups(docs.where("doc_id IS NOT NULL")).toPandas()
    marks = found["fingerprint"].to_numpy().view(np.uint64)
    label = closure(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 4)
    smallest = found.groupby(label)["doc_id"].transform("min")
    assert (smallest == found["component_id"]).all()
    assert set(found[found.doc_id.isin([3, 4, 5])].fingerprint) == {0}
    by_id = dict(zip(found.doc_id, found.component_id))
    assert by_id[12] == by_id[14] == by_id[15] != by_id[16]


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 1100)] + [(7, 7), (None, 3), (1005, 5)]
    found = connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 100 for i in range(100, 161)} | {
        i: 5 for i in [5, 7, *range(1000, 1100)]
    }
    assert len(found) == 61 + 102
