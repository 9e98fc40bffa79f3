"""Array, text and number expressions on small hand-made rows, checked against plain Python."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions import (
    capitalized_word_count,
    duplicates_verdict,
    keep_odd,
    last_element,
    range_label,
    sum_negative,
    sum_positive,
)
from tally.functions.arrays import is_empty

LISTS = [[1, 2, 3, 4, 5, 6, 7, 8, 9, 10], [-3, -2], [], None, [1, -1, -3, -4], [1, 3, 5, 7, 9], [1, 1], [0, 0, -7], [5, None, 5]]


@pytest.fixture(scope="module")
def lists(spark):
    return spark.createDataFrame([(i, xs) for i, xs in enumerate(LISTS)], "id int, xs array<bigint>")


def _by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_keep_odd(lists):
    got = _by_id(lists.select("id", keep_odd(F.col("xs")).alias("v")), "v")
    assert got[0] == [1, 3, 5, 7, 9]
    assert got[1] == [-3]
    assert got[2] == []
    assert got[3] is None
    assert got[7] == [-7]


def test_last_element_and_empty_flag(lists):
    df = lists.select("id", last_element(F.col("xs")).alias("last"), is_empty(F.col("xs")).alias("empty"))
    rows = {r["id"]: (r["last"], r["empty"]) for r in df.collect()}
    assert rows[2] == (None, True)
    assert rows[3] == (None, None)
    assert rows[6] == (1, False)
    assert rows[0] == (10, False)


def test_sums(lists):
    neg = _by_id(lists.select("id", sum_negative(F.col("xs")).alias("v")), "v")
    pos = _by_id(lists.select("id", sum_positive(F.col("xs")).alias("v")), "v")
    assert neg[4] == -8 and neg[2] == 0 and neg[3] is None
    assert pos[5] == 25 and pos[1] == 0 and pos[3] is None


def test_duplicates_verdict(lists):
    got = _by_id(lists.select("id", duplicates_verdict(F.col("xs")).alias("v")), "v")
    assert got[0] == "No duplicates"
    assert got[6] == "Contains duplicates"
    assert got[2] == "No duplicates"
    assert got[3] is None
    assert got[8] == "Contains duplicates"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(-50, 50), max_size=8), min_size=1, max_size=12))
def test_array_functions_match_python(spark, data):
    df = spark.createDataFrame([(i, xs) for i, xs in enumerate(data)], "id int, xs array<bigint>")
    xs = F.col("xs")
    rows = df.select(
        "id",
        keep_odd(xs).alias("odd"),
        sum_negative(xs).alias("neg"),
        sum_positive(xs).alias("pos"),
        duplicates_verdict(xs).alias("dup"),
        last_element(xs).alias("last"),
    ).collect()
    for r in rows:
        ref = data[r["id"]]
        assert r["odd"] == [x for x in ref if x % 2 != 0]
        assert r["neg"] == sum(x for x in ref if x < 0)
        assert r["pos"] == sum(x for x in ref if x > 0)
        assert r["dup"] == ("Contains duplicates" if len(ref) != len(set(ref)) else "No duplicates")
        assert r["last"] == (ref[-1] if ref else None)


def test_range_label(spark):
    df = spark.createDataFrame([(9.9,), (10.0,), (50.0,), (50.1,), (None,)], "n double")
    got = [r[0] for r in df.select(range_label(F.col("n"))).collect()]
    assert got == [
        "Number is outside the range",
        "Number is in the range ",
        "Number is in the range ",
        "Number is outside the range",
        None,
    ]


TEXTS = [
    "Testing if It works On this Sentence",
    "Élan (No) 9A",
    "",
    None,
    "Über\tÅngström  double  Spaces 😀 Emoji i",
    "\x1cAfter separator x Nbsp Em",
    "ǅ titlecase Ⅻ roman",
    "  Leading and trailing  ",
]


def test_capitalized_words_match_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, t string")
    got = {r["id"]: r["n"] for r in df.select("id", capitalized_word_count(F.col("t")).alias("n")).collect()}
    for i, text in enumerate(TEXTS):
        expected = None if text is None else len([w for w in text.split() if w[0].isupper()])
        assert got[i] == expected, (text, got[i], expected)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZé É\tÅx1  😀\x1fq")), max_size=30), min_size=1, max_size=10))
def test_capitalized_words_property(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r["id"]: r["n"] for r in df.select("id", capitalized_word_count(F.col("t")).alias("n")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == len([w for w in text.split() if w[0].isupper()])
