"""The conversation trie against a plain recursive one, on rows made up for these tests."""

import hashlib
import random

import pytest

from forgelens.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(conversations):
    """Rows of the trie for ``{id: tuple of (role, text)}``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    children = {}
    for opening in members:
        if opening:
            children.setdefault(opening[:-1], []).append(opening)
    rows = []

    def visit(opening):
        below = [visit(child) for child in children.get(opening, [])]
        size = len(opening[-1][1].encode()) if opening else 0
        leaves = sum(n for n, _ in below) or 1
        saved = sum(s for _, s in below) + (len(members[opening]) - 1) * size
        ends = ",".join(str(c) for c in sorted(members[opening]) if conversations[c] == opening)
        rows.append((min(members[opening]), len(opening), min(members[opening[:-1]]) if opening else None,
                     len(members[opening]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if conversations:
        visit(())
    return sorted(rows, key=str)


def table(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def found(frame, ids=None):
    return sorted(map(tuple, conversation_trie(frame, ids).collect()), key=str)


@pytest.mark.parametrize("ranges", [1, 13])
def test_trie_equals_a_plain_one(spark, ranges):
    # made-up turns: few different ones, so that conversations share openings, and many equal conversations
    rng, conversations = random.Random(7), {}
    for c in range(400):
        conversations[c] = tuple((rng.choice(["user", "ai"]), rng.choice(["a", "é", "", "bb"])) for _ in range(rng.randrange(1, 5)))
    conversations |= {c: (("user", "same"), ("ai", "long " * 9)) for c in range(1000, 1300)}
    conversations[2000] = tuple(("user", str(i)) for i in range(300))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(table(spark, conversations)) == plain_trie(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_rows(spark):
    rows = [(1, None, None, "late"), (1, 0, "user", None), (2, 5, "", "late"), (2, 6, "user", ""), (2, 6, "user", ""),
            (None, 0, "user", "lost"), (3, 0, "ab", "c"), (4, 0, "a", "bc")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(4,), (9,), (9,), (None,)], "conv_id bigint")
    late, empty = ("", "late"), ("user", "")
    expected = {1: (late, empty), 2: (late, empty, empty), 3: (("ab", "c"),), 4: (("a", "bc"),), 9: ()}
    assert found(frame, ids) == plain_trie(expected)
    assert found(frame.limit(0)) == []
    assert found(frame.limit(0), ids) == plain_trie({4: (), 9: ()})
