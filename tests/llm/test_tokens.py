"""Encoding, counting and packing of tokens against the tokenizer library.  All texts are made up for the tests."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tally.llm import bpe, packing, word_pieces

ODD = [
    "", None, " ", "\n\n  x   ", "<|endoftext|>", "a<|endoftext|> b", "it's we'll DON'T", "naïve Straße 漢字 👍🏽 e\u0301",
    "1234567 ½ ²", "the" * 3000, "tab\tand\u00a0space\u2003end", "\x1c\x85", "Ωmega ΣΑΣ ς", "end. End, (end)",
]


def content(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def made_up_texts(n=3000):
    rng = random.Random(5)
    return ODD + ["".join(rng.choice("aabbcdetnhs  \n\t'é漢ß12.,!👍") for _ in range(rng.randrange(60))) for _ in range(n)]


def test_byte_pairs_equal_the_library():
    library, own = Tokenizer.from_str(content("byte_bpe_50k.json")), bpe.BytePairs(content("byte_bpe_50k.json"))
    for text in made_up_texts():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text or "").tolist() == ids
        assert own.decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_encoding_columns(spark):
    docs = spark.createDataFrame([(t,) for t in ODD], "text string")
    json = content("byte_bpe_50k.json")
    rows = docs.select(
        "text", bpe.round_trip(F.col("text"), json).alias("trip"), bpe.encode(F.col("text"), json).alias("ids")
    ).withColumn("back", bpe.decode(F.col("ids"), json)).collect()
    assert all(r.back == r.trip.text == (r.text or "") and r.ids == r.trip.ids for r in rows)


def test_word_pieces_equal_the_library():
    first, later = bpe.word_pieces(content("byte_bpe_50k.json"))
    first, later = first[:20000], later[5:30000]  # some bytes are missing, so some words can't be put together
    counter = word_pieces.PieceCounter(first, later)
    vocabulary = {p.decode("latin-1"): i for i, p in enumerate(first)}
    vocabulary |= {"##" + p.decode("latin-1"): len(first) + i for i, p in enumerate(later)} | {"[UNK]": 10**6}
    library = models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    words = {w for t in made_up_texts() for w in (t or "").encode().split()}
    unknown = 0
    for word in words:
        pieces = [t.value for t in library.tokenize(word.decode("latin-1"))]
        assert counter.count(word) == (0 if pieces == ["[UNK]"] else len(pieces))
        unknown += pieces == ["[UNK]"]
    assert 0 < unknown < len(words)
    assert counter.lengths(None) == (0, 0, 0)


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 7, 200):
        lengths = rng.integers(1, 101, n)
        bins, offsets = packing.first_fit_decreasing(lengths, 100)
        room = []
        for i in np.argsort(-lengths, kind="stable"):
            place = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
            room += [100] * (place == len(room))
            assert (bins[i], offsets[i]) == (place, 100 - room[place])
            room[place] -= lengths[i]


def test_ids_of_every_letter_before_a_comma_and_a_full_stop():
    library, words = Tokenizer.from_str(content("word_bpe_49k.json")), packing.WordIds(Tokenizer.from_str(content("word_bpe_49k.json")))
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha() and not 0x3400 < c < 0xD7A4 and c < 0x20000]
    asked = [before + letter + mark for letter in letters for before in ("", "a") for mark in ",."]
    for word, expected in zip(asked, library.encode_batch(asked, add_special_tokens=False)):
        assert np.frombuffer(words[word], "<u4").tolist() == expected.ids, word


def test_latin_words_need_no_call_for_a_whole_text():
    library, words = Tokenizer.from_str(content("word_bpe_49k.json")), packing.WordIds(Tokenizer.from_str(content("word_bpe_49k.json")))
    known = ["übermäßig", "ÉTÉ", "wordlike", "Ωmega", "ﬁne", "it's", "a1b", "e\u0301te", "İzmir", "<|endoftext|>x"]
    assert all(words._encoded(w) == library.encode(w, add_special_tokens=False).ids for w in known)
    words.tokenizer = None
    assert all(words._encoded(w) == library.encode(w, add_special_tokens=False).ids for w in known[:3])


def test_packed_documents_hold_every_token_once(spark):
    json = content("word_bpe_49k.json")
    texts = [t for t in made_up_texts(60)] + ["one two three " * 400]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = packing.pack_documents(docs, json, capacity=64).toPandas()
    library = Tokenizer.from_str(json)
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert (pieces["doc_tokens"] == len(ids)).all() and (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
    assert set(rows["doc_id"]) == set(range(len(texts)))
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all() and pieces["length"].sum() <= 64
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, json).collect() == []


def test_long_documents_are_spread_over_more_groups(spark):
    texts = [("ab " * 7000,), (None,), ("",), ("x",)]
    docs = spark.createDataFrame(texts, "text string")
    assert packing.group_count(docs, capacity=1000, pieces_per_group=5) == 5
    assert packing.group_count(docs.where("false")) == 1
