"""Text probabilities against plain counting, plain attention and numeric slopes."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from forgelens.llm import attention_lm as lm
from forgelens.llm import text_likelihood
from forgelens.llm.text_likelihood import text_likelihoods
from forgelens.llm.tokens import tokenizer_path

SCHEMA = "doc_id bigint, text string, score string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) + [""]


def made_up_texts(rng, n):
    """Made-up sentences in which each word mostly follows from the one before."""
    follow = {i: [rng.randrange(40) for _ in range(3)] for i in range(40)}
    for _ in range(n):
        at, out = rng.randrange(40), []
        for _ in range(rng.randrange(5, 60)):
            out.append(f"word{at}")
            at = rng.choice(follow[at])
        yield " ".join(out)


def test_word_probabilities_equal_plain_counts_and_context_helps(spark):
    rng = random.Random(4)
    texts = [*made_up_texts(rng, 500), None, "", "  ", "É é É", "no break", "x\x85y\x1cz", "\ttab\x0bWORD1\r\n", "new " * 9_000, "w" * 20_000]
    rows = [(i, t, "old", "web") for i, t in enumerate(texts)] + [(7, texts[7], "old", "web"), (None, "word1", "old", None)]
    held = F.col("doc_id") % 5 == 1
    found = text_likelihoods(spark.createDataFrame(rows, SCHEMA), ~held, common=50).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"doc_id", "source", "n_tokens", "n_known", "train_tokens", "base_score", "score"}
    counts = Counter(w for i, t, *_ in rows if i is not None and i % 5 != 1 for w in words(t))
    total, scale = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = sorted((-1 if i is None else i, len(words(t)), sum(counts[w] > 0 for w in words(t)), total,
                       sum(math.log10((counts[w] + 0.5) / scale) for w in words(t))) for i, t, *_ in rows)
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in found)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert np.allclose([g[4] for g in got], [e[4] for e in expected], rtol=1e-9)
    apart = [r for r in found if r["doc_id"] is not None and r["doc_id"] % 5 == 1 and r["doc_id"] < 500]
    assert sum(r["score"] for r in apart) > 0.8 * sum(r["base_score"] for r in apart)
    assert all(r["score"] < 0 for r in found) and len({r["score"] for r in found if r["doc_id"] == 7}) == 1


def test_without_training_texts_or_rows(spark):
    frame = spark.createDataFrame([(1, "one two", "", "")], SCHEMA)
    row = text_likelihoods(frame, F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and math.isclose(row["base_score"], 0, abs_tol=1e-9)
    assert text_likelihoods(frame.limit(0), F.lit(True)).count() == 0


def test_attention_learns_from_every_text(spark):
    rng, path = random.Random(6), tokenizer_path()
    texts = list(made_up_texts(rng, 3_300))
    docs = spark.createDataFrame([(t,) for t in [*texts[:3_000], None, ""]], "body string").coalesce(2)
    ids = [text_likelihood.subword_ids(text_likelihood.split_words(t), path) for t in texts]
    counts = text_likelihood.count_words(docs, "body")
    subwords = text_likelihood.count_subwords(counts, path)
    assert (subwords == np.bincount(np.concatenate(ids[:3_000]), minlength=len(subwords))).all()
    few = text_likelihood.first_attention(docs.toDF("text"), 3_002, subwords, path, max_documents=20)
    every = text_likelihood.fit_attention(docs, 3_002, counts, path, "body", max_documents=20)
    assert lm.score(every, ids[3_000:]).sum() > 0.9 * lm.score(few, ids[3_000:]).sum()


def plain_log_probability(tables, tokens):
    """One text's targets one by one, by the model's definition."""
    stream, total = [lm.END, *tokens], 0.0
    for i, target in enumerate([*tokens, lm.END]):
        first = (i // lm.SPAN - 1) * lm.SPAN
        seen = [stream[j] if j >= 0 else lm.NONE for j in range(first, i + 1)]
        scores = np.array([tables["query"][stream[i]] @ tables["key"][t] + tables["distance"][i - j]
                           for j, t in zip(range(first, i + 1), seen, strict=True)])
        share = np.exp(scores) / np.exp(scores).sum()
        state = tables["token"][stream[i]] + share @ tables["value"][seen]
        group = target // lm.MEMBERS if target < lm.FREQUENT else lm.GROUPS + target - lm.OTHER
        outer = np.exp(state @ tables["group"] + tables["group_bias"])
        total += math.log(outer[group] / outer.sum())
        if target < lm.FREQUENT:
            inner = np.exp(state @ tables["member"][group] + tables["member_bias"][group])
            total += math.log(inner[target % lm.MEMBERS] / inner.sum())
    return total


def test_windows_score_each_token_once():
    rng = np.random.default_rng(2)
    tables = lm.new_tables(rng)
    texts = [rng.integers(0, lm.OTHER + 1, n) for n in (0, 1, lm.SPAN - 1, lm.SPAN, 70)]
    inputs, targets, text = lm.windows(texts)
    found = np.bincount(np.repeat(text, lm.SPAN), weights=lm.log_probabilities(tables, inputs, targets, text))
    assert np.allclose(found, [plain_log_probability(tables, t) for t in texts], rtol=1e-4)


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(3)
    tables = {name: t.astype(np.float64) for name, t in lm.new_tables(rng).items()}
    inputs, targets, text = lm.windows([rng.integers(0, lm.OTHER + 1, 60)])
    slopes = lm.gradients(tables, inputs, lm._earlier(inputs, text), targets)
    for name, table in tables.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), table.shape)
        values = []
        for step in (1e-2, -1e-2):
            moved = {**tables, name: table.copy()}
            moved[name][at] += step
            values.append(lm.log_probabilities(moved, inputs, targets, text).sum() / 61)
        assert math.isclose((values[0] - values[1]) / 2e-2, slopes[name][at], rel_tol=0.02), name
