"""Language identification by known words, backing off to character n-grams.

A word seen often enough in training is scored by its log frequency in every
language. An unseen word is scored by its longest known character n-grams: if
it has none of five characters, those of four are tried, and so on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.session import materialized

UNDETERMINED = "und"
ORDERS = (5, 4, 3, 2, 1)
WORD = re.compile(r"[^\W\d_]+")
# Rows of scores that a worker remembers for words outside the model.
REMEMBERED_WORDS = 200_000
# Steps in which the share of sampled texts is set; fine enough for any number of rows.
SHARES = 1 << 52


@dataclass
class LanguageModel:
    """``words`` and ``grams`` map a key to its log frequencies, one per language."""
    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def _log_frequencies(counts: pd.DataFrame, totals: pd.Series, languages: list[str]) -> dict[str, np.ndarray]:
    """Smoothed log frequency of each key in each language."""
    if counts.empty:
        return {}
    table = counts.pivot(index="key", columns="lang", values="n").reindex(columns=languages).fillna(0.0)
    base = totals.reindex(languages).fillna(0.0).to_numpy(dtype=float)
    logs = np.log(table.to_numpy(dtype=float) + 0.5) - np.log(base + 0.5 * len(table))
    return dict(zip(table.index, logs, strict=True))


def _ngrams(words: DataFrame) -> DataFrame:
    """``(lang, key, n)`` for all character n-grams of the words, which count as enclosed by spaces."""
    padded = words.select("lang", "n", F.concat(F.lit(" "), "key", F.lit(" ")).alias("word"))
    starts = padded.select("*", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("i"))
    cuts = F.array(*[F.when(F.col("i") + order - 1 <= F.length("word"), F.substring("word", F.col("i"), F.lit(order)))
                     for order in ORDERS])
    grams = starts.select("lang", "n", F.explode(cuts).alias("key")).where("key <> ' '")
    return grams.groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, group: list[str], most: int) -> pd.DataFrame:
    """All counts of the keys that make up at least 1/``most`` of some group."""
    sizes = counts.groupBy(*group).agg((F.sum("n") / most).alias("least"))
    keys = counts.join(F.broadcast(sizes), group).where("n >= least").select("key").distinct()
    return counts.join(keys, "key", "left_semi").toPandas()


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", max_documents: int = 2_000,
                       max_words: int = 50_000, max_ngrams: int = 5_000) -> LanguageModel:
    """Learn word and n-gram frequencies per language from labelled texts.

    About ``max_documents`` different texts of each language are used, chosen by
    a hash; a language with fewer is used whole. Only words that make up at least
    1/``max_words`` of the training words of a language are kept, and likewise
    n-grams of each order, so no language adds more than that many entries.
    Rows without text or language are left out. No labelled row gives a model
    without languages.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    place = F.pmod(F.xxhash64("text"), F.lit(SHARES))
    shares = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).select(
        "lang", F.when(F.col("texts") > max_documents, F.lit(max_documents) / F.col("texts") * SHARES).alias("share"))
    sample = rows.join(F.broadcast(shares), "lang").where(F.col("share").isNull() | (place < F.col("share"))) \
        .select("lang", "text").distinct()
    words = materialized(spark, sample.select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("key"))
                         .where("key <> ''").groupBy("lang", "key").agg(F.count("*").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n")).toPandas().set_index("lang")["n"]
    languages = sorted(totals.index)
    if not languages:
        return LanguageModel([], {}, {})
    known = _frequent(words, ["lang"], max_words)

    grams = materialized(spark, _ngrams(words).withColumn("order", F.length("key")))
    sizes = grams.groupBy("lang", "order").agg(F.sum("n").alias("n")).toPandas()
    kept = _frequent(grams, ["lang", "order"], max_ngrams)
    tables: dict[str, np.ndarray] = {}
    for size, part in sizes.groupby("order"):
        tables |= _log_frequencies(kept[kept["order"] == size], part.set_index("lang")["n"], languages)
    return LanguageModel(languages, _log_frequencies(known, totals, languages), tables)


class _Scorer:
    """Scores texts with a model; keeps the rows of words already scored."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.grams = {gram: i for i, gram in enumerate(model.grams)}
        self.gram_rows = np.array([*model.grams.values()]).reshape(len(model.grams), len(model.languages))
        self.rows = np.zeros((len(model.words) + REMEMBERED_WORDS, len(model.languages)))
        if model.words:
            self.rows[:len(model.words)] = list(model.words.values())
        self.reset()

    def reset(self) -> None:
        self.index = {word: i for i, word in enumerate(self.model.words)}

    def longest_grams(self, word: str) -> list[int]:
        """Rows of the word's n-grams of the greatest length of which any is known."""
        text, find = f" {word} ", self.grams.get
        for order in ORDERS:
            known = [i for at in range(len(text) - order + 1) if (i := find(text[at:at + order])) is not None]
            if known:
                return known
        return []

    def learn(self, words: list[str]) -> None:
        """Score unseen words by the mean log frequency of their n-grams; 0 without any."""
        grams = [self.longest_grams(w) for w in words]
        first = len(self.index)
        self.index.update(zip(words, range(first, first + len(words)), strict=True))
        self.rows[first:first + len(words)] = 0
        counts = np.array([len(g) for g in grams])
        if counts.any():
            sums = np.add.reduceat(self.gram_rows[[i for g in grams for i in g]], (counts.cumsum() - counts)[counts > 0])
            self.rows[first + np.flatnonzero(counts)] = sums / counts[counts > 0, None]

    def totals(self, words: list[str]) -> np.ndarray:
        """Sum of the scores of all words, repeats included."""
        total, counts = np.zeros(len(self.model.languages)), Counter(words)
        keys = list(counts)
        for at in range(0, len(keys), REMEMBERED_WORDS // 2):  # very long texts in parts
            part = keys[at:at + REMEMBERED_WORDS // 2]
            if len(self.index) + len(part) > len(self.rows):
                self.reset()
            if unseen := [w for w in part if w not in self.index]:
                self.learn(unseen)
            total += np.array([counts[w] for w in part], dtype=float) @ self.rows[[self.index[w] for w in part]]
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        words = WORD.findall(text.lower()) if text else []
        if not self.model.languages or not any(w.isalpha() or any(map(str.isalpha, w)) for w in words):
            return UNDETERMINED, 0.0
        totals = self.totals(words)
        odds = np.exp(totals - totals.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def language_of(model: LanguageModel, df: DataFrame, text: Column | str = "text") -> Column:
    """A struct column ``(lang, score)`` with the language of each whole text.

    ``score`` is the language's posterior probability. NULL texts and texts
    without a letter are ``und`` with score 0, as is everything when the model
    knows no language. Equal texts always get equal results.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame([scorer.predict(t) for t in texts], columns=["lang", "score"])

    # Spark would run a deterministic function once for each use of its result.
    return identify.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
