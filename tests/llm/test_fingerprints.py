"""Likeness of edited texts of all lengths, and the order of rows without an id; all texts are made up."""

import random

import pytest

from forgelens.llm import fingerprints

LETTERS = "abcdefghijklmnop"


def word(i):
    return "".join(LETTERS[i >> shift & 15] for shift in (12, 8, 4, 0))


@pytest.mark.parametrize("size", [50, 300, 1000])
def test_edited_texts_stay_alike(spark, size):
    rng, rows = random.Random(size), []
    for i in range(6):
        terms = rng.sample(range(30_000), size)
        edited = terms[:size * 2 // 3] + rng.sample(range(30_000, 60_000), size // 3)
        rows.append((i, " ".join(map(word, terms)), " ".join(map(word, edited)), " ".join(map(word, rng.sample(range(30_000), size)))))
    lexicon = sorted({w for row in rows for text in row[1:] for w in text.split()})
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, edited string, other string")
    signed = docs.select(*[fingerprints.signature(c, lexicon).alias(c) for c in ("text", "edited", "other")])
    found = signed.select(fingerprints.likeness(signed["text"], signed["edited"]).alias("near"),
                          fingerprints.likeness(signed["text"], signed["other"]).alias("far"),
                          fingerprints.likeness(signed["text"], signed["text"]).alias("same")).collect()
    assert all(r["near"] > 0.2 and r["far"] < 0.1 and r["same"] == 1 for r in found), found


@pytest.mark.parametrize("keys", [[3, 1, None], [None], [5, None, 4, 3, 2, 1]])
def test_rows_without_an_id_follow_the_last(spark, keys):
    docs = spark.createDataFrame([(k, str(k)) for k in keys], "doc_id bigint, text string")
    found = {r["text"]: r["next_text"] for r in fingerprints.with_next_document(docs, "doc_id", ["text"], block_rows=1).collect()}
    order = [str(k) for k in sorted((k for k in keys if k is not None), reverse=True)] + ["None"]
    assert found == dict(zip(order, order[1:] + order[:1], strict=True))
