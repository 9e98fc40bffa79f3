"""Models that learn from the corpus: languages, text probability, neighbours.  All rows are made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import language, neighbours, ppm, unigrams

SYLLABLES = {
    "en": "the ing and tion er th ou re on st".split(),
    "de": "der ung sch ein ich keit ß ü ver zu".split(),
    "es": "que ción ado los ñ el ar mente ía do".split(),
}


def made_up_documents(n=120):
    rng = np.random.default_rng(3)
    return [
        (i, " ".join("".join(rng.choice(SYLLABLES[lang], 2)) for _ in range(40)), lang)
        for i in range(n) for lang in [list(SYLLABLES)[i % 3]]
    ]


def test_languages_of_unseen_texts(spark):
    docs = spark.createDataFrame(made_up_documents() + [(900, None, "en"), (901, "12 !?", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 3 != 0 OR doc_id % 2 = 0"))
    found = docs.select("text", "lang", language.language_of(F.col("text"), model).alias("f")).collect()
    assert {(r.f.lang, r.f.score) for r in found if r.text in (None, "12 !?")} == {("und", 0.0)}
    known = [r for r in found if r.text and r.lang]
    assert sum(r.lang == r.f.lang for r in known) >= 0.95 * len(known)
    assert all(0 <= r.f.score <= 1 for r in found)
    assert language.keep_identified(docs).count() == 120
    nothing = language.fit(docs.where("false"))
    assert nothing.predict("any text") == ("und", 0.0)


def test_one_task_and_many_give_the_same_model(spark):
    docs = spark.createDataFrame([(t, lang) for _, t, lang in made_up_documents()], "text string, lang string")
    once, again = language.fit(docs.coalesce(1)), language.fit(docs.repartition(60))
    assert np.array_equal(once.trust, again.trust) and np.allclose(once.weights, again.weights)


def test_codewords_differ():
    for n in (2, 3, 6, 7, 40):
        words = language.codewords_for(n)
        assert len({tuple(w) for w in words}) == n
        assert all(len(set(column)) == 2 for column in words.T)


@pytest.fixture(scope="module")
def scored(spark):
    docs = spark.createDataFrame([*made_up_documents(), (500, None, None), (500, "", None)], "doc_id long, text string, lang string")
    return docs.drop("lang"), docs.where("doc_id < 90").drop("lang")


def test_probabilities_sum_to_one(scored):
    trie = ppm.fit(scored[1], order=3)
    for context in (b"ingth", b"zz", b"", "ß".encode()):
        before = np.concatenate([np.full(3, ppm.END), np.frombuffer(context, np.uint8)])[-3:]
        grams = (ppm.packed(before.astype(np.int64), 2)[0] << ppm.SYMBOL_BITS) + np.arange(ppm.SYMBOLS)
        assert (10 ** trie.log_probabilities(grams)).sum() == pytest.approx(1)


def test_known_language_is_more_probable(scored):
    trie = ppm.fit(scored[1])
    texts = [b"thing andtion ering", b"qxj vwk zzzz xqyy k"]
    likely, unlikely = trie.score(texts, 2)
    assert likely > unlikely
    assert trie.score([b"x" * (ppm.SLICE + 5)], 1)[0] < 0
    assert ppm.fit(scored[1].where("false")).score([b"ab"], 1)[0] == pytest.approx(-3 * math.log10(257))


def test_scores_use_every_gram_of_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(ppm, "SAMPLE", 0.5)
    monkeypatch.setattr(ppm, "PORTION_ROWS", 7)
    monkeypatch.setattr(ppm, "PORTION_BYTES", 1 << 12)
    rows = [(i, text) for i, text, _ in made_up_documents()] + [(500, None), (501, ""), (502, "qxj vwk"), (None, "zz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for order in (2, 6):
        trie = ppm.fit(docs.where("doc_id % 3 != 0"), order=order)
        found = ppm.with_scores(docs, F.col("doc_id") % 3 != 0, order=order).collect()
        assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
        expected = trie.score([ppm.normalized(r.text) for r in found], len(found))
        assert [r.score for r in found] == pytest.approx(list(expected))


def test_a_rare_passage_is_learnt_from_a_large_corpus(spark):
    common = spark.range(45_000).selectExpr("id AS doc_id", "repeat('the same words again ', 5) AS text")
    rare = spark.createDataFrame([(-1, "zebra quux"), (-2, "zebra quux")], "doc_id long, text string")
    found = ppm.with_scores(common.union(rare), F.col("doc_id") != -2).where("doc_id = -2").first()
    assert found.score > -8  # its first letter is rare; what follows has been seen once


def test_texts_are_shuffled_once_to_be_scored(spark):
    docs = spark.createDataFrame([(i, text) for i, text, _ in made_up_documents()], "doc_id long, text string")
    found = ppm.with_scores(docs, F.col("doc_id") % 3 != 0)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "ExistingRDD[portion" not in plan


def test_word_scores_match_a_direct_count(scored, monkeypatch):
    monkeypatch.setattr(unigrams, "FREQUENT_WORDS", 20)  # the other words take the join
    docs, training = scored
    counts = Counter(w for r in training.collect() for w in [*unigrams.words_of(r.text), b""])
    total, scale = counts.total(), math.log10(counts.total() + 0.1 * (len(counts) + 1))
    found = unigrams.with_unigram_scores(docs, training).collect()
    texts = {r.doc_id: [*unigrams.words_of(r.text), b""] for r in docs.collect()}
    assert len(found) == docs.count()
    for r in found:
        words = texts[r.doc_id]
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.1) - scale for w in words))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16)) * 3
    vectors = [(centres[i % 40] + rng.standard_normal(16)).tolist() for i in range(1200)]
    vectors[500:560] = [vectors[0]] * 60
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    found = neighbours.nearest(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 4 == 0, k=10
    ).toPandas().sort_values(["query_id", "rank"])
    table, hits = np.array(vectors), 0
    assert set(found["query_id"]) == set(range(0, 1200, 4))
    for query, near in found.groupby("query_id"):
        scores = table @ table[query]
        scores[query] = -np.inf
        assert near["rank"].tolist() == list(range(1, 11)) and query not in set(near["vec_id"])
        assert near["score"].to_numpy() == pytest.approx(scores[near["vec_id"]])
        order = list(zip(-near["score"], near["vec_id"]))
        assert order == sorted(order)
        hits += (near["score"] >= np.sort(scores)[-10] - 1e-9).sum()
    assert hits >= 0.9 * 10 * 300
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 4.0)]
    assert neighbours.nearest(few.where("false"), F.lit(True)).collect() == []
