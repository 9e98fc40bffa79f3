"""Spelling variants against comparing every pair of words.  All words are made up for the tests."""

import random

import pytest

from tally.llm.spelling import variant_groups, word_counts

LETTERS = "aabeén÷z"


def edits(word):
    """Everything one edit away, over the letters of the tests."""
    for i in range(len(word) + 1):
        for letter in set(LETTERS):
            yield word[:i] + letter + word[i:]
            if i < len(word):
                yield word[:i] + letter + word[i + 1 :]
        if i < len(word):
            yield word[:i] + word[i + 1 :]


def expected(counts, ratio):
    near = {w: (set(edits(w)) - {w}) & counts.keys() for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best is not None and counts[best] >= ratio * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


@pytest.mark.parametrize(("seed", "ratio"), [(1, 5), (2, 2)])
def test_groups_equal_all_pairs(spark, seed, ratio):
    rng = random.Random(seed)
    words = {"".join(rng.choices(LETTERS, k=rng.choice([1, 4, 5, 6, 6, 7, 9]))) for _ in range(1500)} | {"a" * 300, "a" * 299}
    counts = {w: rng.choice([1, 1, 2, 5, 5, 11, 30, 160, 900, 5000]) for w in words}
    rows = [(w, n, "clash") for w, n in counts.items()] + [(None, 3, "clash")]
    table = spark.createDataFrame(rows, "word string, n int, near string").repartition(3)
    assert sorted(map(tuple, variant_groups(table, ratio).collect()), key=str) == sorted(expected(counts, ratio), key=str)


def test_word_counts(spark):
    rows = [(1, "Éclair éclair, ÉCLAIR-eclair"), (1, "eclair's ECLAIR"), (2, None), (None, ""), (3, "x" * 100_000 + " short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.word: r.n for r in word_counts(docs, least_count=1).collect()}
    assert found == {"Éclair": 2, "éclair": 1, "eclair": 3, "x" * 100_000: 1}  # only A to Z are lower-cased
    assert variant_groups(word_counts(docs.limit(0))).collect() == []
