"""Passages of test items against a search that compares every window at every place.  All texts are made up for the tests."""

import random
import re

import pytest

from tally.llm import contamination
from tally.llm.contamination import PassageSearch, contaminated_passages


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window_words):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        length = min(window_words, len(item))
        windows = [item[i : i + length] for i in range(len(item) - length + 1)] if length else []
        for start in range(len(words) - length + 1):
            if words[start : start + length] in windows:
                hit |= set(range(start, start + length))
                found.add(item_id)
    return len(words), sorted(hit), found - {None}


def made_up(n_docs, n_items, seed):
    rng = random.Random(seed)
    items = [(i, " ".join(rng.choices("ab cd éf 7 Gh".split(), k=rng.choice([0, 1, 3, 4, 5, 9])))) for i in range(n_items)]
    items += [(1, items[1][1]), (None, "cd cd cd cd"), (n_items, None)]
    docs = [(None, ""), (0, None), (1, " .,! "), (1, "ab")]
    for i in range(n_docs):
        text = " ".join(rng.choices("ab cd éf 7 GH x".split(), k=rng.randrange(40)))
        docs.append((i, text.replace(" ", rng.choice([" ", ", ", "\n-"]))))
    return docs, items


@pytest.mark.parametrize("window_words", [1, 2, 4, 10])
def test_search_equals_brute_force(window_words, monkeypatch):
    monkeypatch.setattr(contamination, "SLICE_BYTES", 30)  # the texts are read in several slices
    docs, items = made_up(300, 12, window_words)
    search = PassageSearch([[w.encode() for w in words_of(text)] for _, text in items], window_words)
    for _, text in docs:
        n, hit, found = search.search(text)
        assert (n, hit, {items[i][0] for i in found} - {None}) == brute_force(text, items, window_words)


@pytest.mark.parametrize("searched_bytes", [1 << 20, 5000])
def test_tables(spark, searched_bytes):
    """With 5,000 bytes the items are searched for in several passes; the result must not change."""
    docs, items = made_up(60, 12, 3)
    long_item = " ".join(f"w{i}" for i in range(2500))
    items.append((77, long_item))
    docs += [(500, "x " + " ".join(f"w{i}" for i in range(990, 1020))), (501, long_item.replace(" ", "  ")), (501, "x")]
    table = spark.createDataFrame([(*row, "clash", "clash") for row in docs], "doc_id long, text string, items string, row string")
    benchmark = spark.createDataFrame([(*row, "clash") for row in items], "item_id long, text string, words string")
    found = contaminated_passages(table.repartition(3), benchmark, window_words=4, searched_bytes=searched_bytes).collect()
    rows = [(r.doc_id, r.n_words, r.hit_words, sorted(r["items"])) for r in found]
    expected = [(i, n, hit, sorted(ids)) for i, text in docs for n, hit, ids in [brute_force(text, items, 4)]]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ab cd")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "ab cd")], "item_id string, text string")
    assert contaminated_passages(docs.limit(0), items).collect() == []
    assert contaminated_passages(docs, items.limit(0)).first().asDict() == {"doc_id": 1, "n_words": 2, "hit_words": [], "items": []}
