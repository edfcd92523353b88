"""How likely each text is: by word frequencies, and by a self-attention model over subword ids.

Words are counted over all training texts. Common ones, of which there can't be many,
are sent to every task; the counts of all others are joined to the texts. The
attention model learns from every token of all training texts and scores every token
of every text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm import attention_lm
from forgelens.llm.tokens import packed, shared_encoder, tokenizer_path
from forgelens.session import materialized, output_dir

END = b""             # counted once for each text
COUNTED = 400_000     # different words that a task counts before it passes them on
REMEMBERED = 600_000  # words whose ids a worker keeps
LOTS = 64             # groups in which the tasks' figures are added up first
FIGURES = "n_tokens bigint, log_common double, n_common bigint, score double, rare array<binary>, times array<int>"
ADDED = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def split_words(text: str | None) -> list[bytes]:
    """Words of the text between ASCII white space, with A to Z in lower case."""
    return text.encode().lower().split() if text else []


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over all texts; the empty word counts the texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for body in batch["text"]:
                total.update(split_words(body))
                if len(total) > COUNTED:
                    yield pd.DataFrame({"word": list(total), "n": list(total.values())})
                    total.clear()
            total[END] += len(batch)
        yield pd.DataFrame({"word": list(total), "n": list(total.values())})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "word binary, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class _WordIds(dict):
    """Subword ids of each word behind a space."""

    def __init__(self, path: str):
        self.encoding = shared_encoder(path).encoding

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = packed(self.encoding.encode_ordinary(" " + word.decode()))
        return ids


@lru_cache(maxsize=1)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def subword_ids(words: list[bytes], path: str) -> np.ndarray:
    known = _word_ids(path)
    if len(known) > REMEMBERED:
        known.clear()
    return np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4")


def added_up(vectors: DataFrame) -> np.ndarray | None:
    """Sum of the ``vector`` column, float64 numbers as binary, in two steps; None without rows."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = 0.0
        for vector in rows["vector"]:
            total = total + np.frombuffer(vector)
        return pd.DataFrame({"lot": [0], "vector": [total.tobytes()]})

    schema = "lot int, vector binary"
    row = vectors.groupBy("lot").applyInPandas(add, schema).groupBy("lot").applyInPandas(add, schema).first()
    return row and np.frombuffer(row["vector"])


def count_subwords(counts: DataFrame, path: str) -> np.ndarray:
    """How often each subword id occurs in all texts whose words were counted."""
    size = shared_encoder(path).vocabulary

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            found = [subword_ids([bytes(w)], path) for w in batch["word"]]
            total += np.bincount(np.concatenate(found), np.repeat(batch["n"], [len(f) for f in found]), size)
        yield pd.DataFrame({"lot": [TaskContext.get().partitionId() % LOTS], "vector": [total.tobytes()]})

    total = added_up(counts.where(F.col("word") != F.lit(END)).mapInPandas(count, "lot int, vector binary"))
    return np.zeros(size) if total is None else total


def first_attention(docs: DataFrame, texts: int, counts: np.ndarray, path: str, max_documents: int = 3_000,
                    max_characters: int = 16_000) -> attention_lm.Model:
    """A model from which all tasks start, trained on about ``max_documents`` different texts chosen by a hash.

    ``texts`` is the number of rows. Of a longer text a stretch of
    ``max_characters`` is used, so what reaches the driver is bounded.
    """
    mark = F.xxhash64("text")
    start = F.pmod(mark, F.greatest(F.lit(1), F.length("text") - max_characters + 1)).cast("int") + 1
    share = min(1.0, 1.5 * max_documents / max(1, texts))
    rows = docs.where("text is not null").select(
        mark.alias("mark"), F.substring("text", start, F.lit(max_characters)).alias("part")) \
        .where(F.pmod(F.xxhash64("mark"), F.lit(1 << 40)) < int(share * (1 << 40)))
    sample = rows.groupBy("mark").agg(F.first("part").alias("part")).orderBy("mark").limit(max_documents).collect()
    parts = [subword_ids(split_words(r["part"]), path) for r in sorted(sample, key=lambda r: r["mark"])]
    return attention_lm.train([p for p in parts if len(p)], counts)


def fit_attention(docs: DataFrame, texts: int, counts: DataFrame, path: str, text: str = "text",
                  rate: float = 0.005, max_documents: int = 3_000) -> attention_lm.Model:
    """Train the attention model on every token of all texts.

    Each task goes on from the same first model, made from ``max_documents`` texts at
    most, and learns from all its texts; the model is the mean of theirs, by number of
    tokens. ``texts`` is the number of rows and ``counts`` holds their words.
    """
    docs = docs.select(F.col(text).alias("text"))
    model = first_attention(docs, texts, count_subwords(counts, path), path, max_documents)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, learner, tokens = shared.value.row, attention_lm.Learner(shared.value.tables), 0
        for batch in batches:
            ids = [row[subword_ids(split_words(body), path)] for body in batch["text"]]
            if ids:
                learner.read(ids, rate=rate)
                tokens += sum(map(len, ids)) + len(ids)
        if tokens:
            vector = np.concatenate([[1.0], *(t.ravel() for t in learner.tables.values())]) * tokens
            yield pd.DataFrame({"lot": [TaskContext.get().partitionId() % LOTS], "vector": [vector.tobytes()]})

    total = added_up(docs.mapInPandas(learn, "lot int, vector binary"))
    if total is None:
        return model
    sizes = np.cumsum([t.size for t in model.tables.values()])[:-1]
    means = np.split((total[1:] / total[0]).astype(np.float32), sizes)
    tables = {name: m.reshape(t.shape) for (name, t), m in zip(model.tables.items(), means, strict=True)}
    return attention_lm.Model(model.row, model.other, tables)


def text_likelihoods(docs: DataFrame, training: Column, text: str = "text", tokenizer: str | None = None,
                     common: int = 1_000_000) -> DataFrame:
    """Add the log10 probability of each whole text; the text column is dropped, all other columns stay.

    The texts for which ``training`` holds are learned from. A text's tokens are its
    words, with A to Z in lower case, and one end. ``n_tokens`` counts them,
    ``n_known`` those that occur in training, ``train_tokens`` those of all training
    texts. ``base_score`` adds up log10 of (count + 1/2) / (``train_tokens`` + (known
    words + 1) / 2). ``score`` is the attention model's, for the same words.

    NULL counts as an empty text, which has only its end. Repeated rows are scored
    as often as they occur. Columns named like the added ones are replaced. Without
    training texts every word is unknown. An empty table gives no rows.

    Words that make up at least 1/``common`` of the training tokens are broadcast, so
    at most ``common`` of them.
    """
    spark, path = docs.sparkSession, tokenizer_path(tokenizer)
    learned = docs.where(F.coalesce(training, F.lit(False)))
    counts = materialized(spark, count_words(learned, text))
    total, distinct = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = counts.where((F.col("n") > 0) & (F.col("n") * common >= total))
    known = {bytes(w): math.log10(n + 0.5) for w, n in often.toPandas().itertuples(index=False)}
    texts = counts.where(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0] or 0
    shared = spark.sparkContext.broadcast((known, fit_attention(learned, texts, counts, path, text)))

    @F.pandas_udf(FIGURES)
    def figures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, model = shared.value
        for batch in batches:
            rows, ids = [], []
            for body in batch:
                words = split_words(body)
                ids.append(subword_ids(words, path))
                words.append(END)
                logs = [*map(known.get, words)]
                rare = Counter(w for w, log in zip(words, logs, strict=True) if log is None) if None in logs else {}
                logs = [log for log in logs if log is not None] if rare else logs
                rows.append((len(words), math.fsum(logs), len(logs), list(rare), list(rare.values())))
            found = pd.DataFrame(rows, columns=["n_tokens", "log_common", "n_common", "rare", "times"])
            found.insert(3, "score", attention_lm.score(model, ids) / math.log(10))
            yield found

    kept = [c for c in docs.columns if c != text and c not in ADDED]
    folder = output_dir(spark, "text_likelihoods")
    docs.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("at"),
                figures.asNondeterministic()(text).alias("f")).select("row", "at", "f.*") \
        .write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    rare = stored.select("at", F.explode(F.arrays_zip("rare", "times")).alias("w")).select(
        "at", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    seldom = counts.where((F.col("n") > 0) & (F.col("n") * common < total))
    sums = rare.join(seldom, "word", "left").groupBy("at").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_rare"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"))
    base = F.col("log_common") + F.coalesce("log_rare", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + 0.5 * (distinct + 1))
    return stored.join(sums, "at", "left").select(
        "row.*", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")
