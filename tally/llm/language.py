"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier over byte trigrams says to
which side of the languages a text belongs.  The language whose codeword fits the answers best wins,
so single wrong answers are corrected; if another codeword fits nearly as well, the text is ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15
# Texts are turned into features in slices of so many bytes, whatever their length.
SLICE = 1 << 20
# Overlapping trigrams repeat each other's evidence: beyond about this many it stops adding up.
INDEPENDENT = 32
SMOOTHING = 0.5
EXHAUSTIVE_LANGUAGES = 6
UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # language x bit, 1 or -1
    weights: np.ndarray  # feature x bit, log odds
    trust: np.ndarray  # language x bit, how far a bit's classifier is right about the language

    def bits(self, features: Iterator[np.ndarray]) -> np.ndarray:
        """Each bit's log odds for a text."""
        total, n = np.zeros(self.weights.shape[1]), 0
        for codes in features:
            n += len(codes)
            if len(codes) > FEATURES:
                total += np.bincount(codes, minlength=FEATURES) @ self.weights
            else:
                total += self.weights[codes].sum(axis=0, dtype=np.float64)
        return total * INDEPENDENT / (INDEPENDENT + n)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 without a letter or without a model."""
        letters = letters_of(text)
        if not self.languages or not any(map(str.isalpha, letters)):
            return UNDETERMINED, 0.0
        losses = np.logaddexp(0, -self.codewords * self.bits(trigrams(letters)))
        fit = np.exp(-(loss := (self.trust * losses).sum(axis=1)) + loss.min())
        best = int(np.argmax(fit))
        return self.languages[best], float(fit[best] / fit.sum())


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", trust_rows: int = 20_000) -> LanguageModel:
    """Learn from all rows of ``labelled`` whose text and language aren't NULL.

    Trigram counts per language come from every row.  How far each binary classifier can be trusted on
    each language is measured on about ``trust_rows`` of the rows, picked by a hash of the text.  The
    driver gets at most 32,768 counts per language and no texts.  Without rows the model knows no
    language.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = rows.mapInArrow(_count, "lang string, feature int, n long, texts long")
    table = counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).toPandas()
    languages = sorted(table["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    seen = np.zeros((len(languages), FEATURES))
    seen[np.searchsorted(languages, table["lang"]), table["feature"]] = table["n"]
    shares = (seen + SMOOTHING) / (seen + SMOOTHING).sum(axis=1, keepdims=True)
    codewords = codewords_for(len(languages))
    sides = [(side / np.maximum(side.sum(axis=0), 1)).T @ shares for side in (codewords > 0, codewords < 0)]
    weights = (np.log(sides[0]) - np.log(sides[1])).T.astype(np.float32)
    model = LanguageModel(languages, codewords, weights, np.ones(codewords.shape))
    share = min(1.0, trust_rows / max(1, int(table["texts"].sum())))
    return LanguageModel(languages, codewords, weights, _trust(rows, model, share))


def codewords_for(languages: int) -> np.ndarray:
    """A codeword of 1 and -1 per language.

    Up to six languages get every way to split them in two; more get random splits, ten for each
    doubling of their number, which keeps codewords far apart.
    """
    if languages <= EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(languages)
    halves = np.arange(languages) % 2 * 2 - 1
    return np.stack([rng.permutation(halves) for _ in range(10 * int(np.ceil(np.log2(languages))))], axis=1)


def letters_of(text: str | None) -> str:
    """The lower-cased text with one space for everything between letters, and at both ends."""
    return f" {NOT_LETTERS.sub(' ', (text or '').lower()).strip()} "


def trigrams(letters: str) -> Iterator[np.ndarray]:
    """Hashed byte trigrams, slice by slice."""
    data = np.frombuffer(letters.encode("utf-8", "replace"), np.uint8)
    for start in range(0, max(1, len(data) - 2), SLICE):
        part = data[start : start + SLICE + 2].astype(np.uint32)
        code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        yield code * np.uint32(2654435761) >> 17


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for each text."""

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predicted(text)


def keep_identified(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_score: float = 0.5
) -> DataFrame:
    """``docs`` without texts that have no letter or no language that clearly fits best.

    The model is learnt from the rows of ``docs`` that name a language.  If none does, nothing can be
    judged and all rows with a letter stay.
    """
    model = fit(docs, text_col, lang_col)
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("row"), language_of(F.col(text_col), model).alias("found"))
    return found.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= least_score)).select("row.*")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each feature occurs per language within a task; ``texts`` counts texts, once per language."""
    seen: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            total = seen.setdefault(lang, np.zeros(FEATURES, np.int64))
            texts[lang] = texts.get(lang, 0) + 1
            for codes in trigrams(letters_of(text)):
                total += np.bincount(codes, minlength=FEATURES)
    for lang, total in seen.items():
        used = np.flatnonzero(total | (np.arange(FEATURES) == 0))
        yield pa.record_batch({
            "lang": pa.array([lang] * len(used), pa.string()), "feature": pa.array(used, pa.int32()),
            "n": total[used], "texts": np.where(used == 0, texts[lang], 0),
        })


def _trust(rows: DataFrame, model: LanguageModel, share: float) -> np.ndarray:
    """Share of right answers per language and bit, scaled to a mean of 1 per language."""
    place = {lang: i for i, lang in enumerate(model.languages)}
    width = model.codewords.shape[1]

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = np.zeros((len(place), width))
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                right[place[lang]] += model.bits(trigrams(letters_of(text))) * model.codewords[place[lang]] > 0
        cells = np.arange(right.size)
        yield pa.record_batch({"cell": pa.array(cells, pa.int32()), "right": right.ravel()})

    if not width:
        return np.ones(model.codewords.shape)
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 50)) < int(share * (1 << 50)))
    table = picked.mapInArrow(answers, "cell int, right double").groupBy("cell").agg(F.sum("right")).toPandas()
    right = np.ones(len(place) * width)  # one answer counts as right beforehand, however many tasks there are
    right[table.iloc[:, 0]] += table.iloc[:, 1]
    right = right.reshape(len(place), width)
    return right / right.mean(axis=1, keepdims=True)
