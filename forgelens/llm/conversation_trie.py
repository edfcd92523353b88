"""Prefix trie of conversations: who shares which opening turns, and what sharing them saves.

Conversations are sorted by their turns into ranges, one per task. A task can
finish every node whose conversations all lie in its range. Only the prefixes that
two neighbouring ranges share, the skeleton, span several tasks: these are found
from the paths at the ranges' borders and broadcast. Each task adds its part to
them, and the parts are summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.session import materialized

DIGEST = 16           # bytes that stand for one turn in a path
LISTED = 10_000       # conversation ids in one piece of a list
BUFFERED = 20_000     # rows that a task gathers before it passes them on
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, " \
    "saved_tokens bigint, ends_sha256 string"
# ``kind``: "node" is finished, "below" hangs below skeleton node ``at``, "part" adds to that
# node, "ends" lists conversations that end there.
FOUND = f"kind string, at bigint, size bigint, piece bigint, ids string, {NODE}"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, sizes)``: a digest of role and text per turn, in order, and the texts' UTF-8 bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size"))
        .alias("turn"))
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))
    if conversations is None:
        return paths
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct()
    return paths.join(ids, "conv_id", "full").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<bigint>")).alias("sizes"))


def shared_depth(one: bytes, other: bytes) -> int:
    """Number of turns with which both paths begin."""
    depth, most = 0, min(len(one), len(other))
    while depth < most and one[depth:depth + DIGEST] == other[depth:depth + DIGEST]:
        depth += DIGEST
    return depth // DIGEST


def skeleton_of(borders: list[tuple[bytes, bytes]]) -> dict[tuple[int, bytes], int]:
    """Nodes that several ranges share, as ``(parent, digest) -> node``; the root is node 0.

    ``borders`` holds the first and last path of each range, in order. Parents
    have smaller numbers than their children.
    """
    nodes: dict[tuple[int, bytes], int] = {}
    for (_, last), (first, _) in zip(borders, borders[1:], strict=False):
        at = 0
        for i in range(shared_depth(last, first)):
            at = nodes.setdefault((at, last[i * DIGEST:(i + 1) * DIGEST]), len(nodes) + 1)
    return nodes


class _Node:
    """An open node; ``at`` is its number in the skeleton, None for others."""
    __slots__ = ("at", "size", "first", "convs", "children", "leaves", "saved", "ends", "ended", "waiting")

    def __init__(self, at: int | None, size: int):
        self.at, self.size, self.first = at, size, None
        self.convs = self.children = self.leaves = self.saved = self.ended = 0
        self.ends = hashlib.sha256() if at is None else []
        self.waiting: list[tuple] = []  # finished children, which still need this node's ``first``

    def add(self, first: int, convs: int, leaves: int, saved: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs, self.leaves, self.saved = self.convs + convs, self.leaves + leaves, self.saved + saved


class _Walk:
    """Builds the trie of sorted paths; only the nodes of the current path are open."""

    def __init__(self, skeleton: dict[tuple[int, bytes], int]):
        self.skeleton, self.open, self.path, self.out = skeleton, [_Node(0, 0)], b"", []

    def visit(self, conv: int, path: bytes, sizes) -> None:
        depth = shared_depth(path, self.path)
        while len(self.open) > depth + 1:
            self.close()
        for i in range(depth, len(path) // DIGEST):
            above = self.open[-1].at
            at = None if above is None else self.skeleton.get((above, path[i * DIGEST:(i + 1) * DIGEST]))
            self.open.append(_Node(at, int(sizes[i])))
        self.path, node = path, self.open[-1]
        node.add(conv, 1, 0, 0)
        if node.at is None:
            node.ends.update(b",%d" % conv if node.ended else b"%d" % conv)
        else:
            node.ends.append(str(conv))
            if len(node.ends) == LISTED:
                self.list_ends(node)
        node.ended += 1

    def list_ends(self, node: _Node) -> None:
        if node.ends:
            self.out.append(("ends", node.at, None, node.ended, ",".join(node.ends), *[None] * 8))
            node.ends = []

    def close(self) -> None:
        node, depth = self.open.pop(), len(self.open)
        above = self.open[-1] if self.open else None
        if node.at is not None:
            self.list_ends(node)
            self.out.append(("part", node.at, node.size, None, None, node.first, depth, None, node.convs, node.children,
                             node.leaves, node.saved, None))
            if above:
                above.add(node.first, node.convs, node.leaves, node.saved)
            return
        leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.size
        self.out += [("node", None, None, None, None, *row[:2], node.first, *row[3:]) for row in node.waiting]
        row = (node.first, depth, None, node.convs, node.children, leaves, saved, node.ends.hexdigest())
        if above.at is None:
            above.waiting.append(row)
        else:
            self.out.append(("below", above.at, None, None, None, *row))
        above.children += 1
        above.add(node.first, node.convs, leaves, saved)

    def rows(self) -> pd.DataFrame:
        out, self.out = self.out, []
        return pd.DataFrame(out, columns=[c.split()[0] for c in FOUND.split(", ")], dtype=object)


def _hash_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's id list from its pieces, which come in order."""
    at, digest = None, None
    for batch in batches:
        for node, ids in zip(batch["at"], batch["ids"], strict=True):
            if node != at:
                if digest:
                    yield pd.DataFrame({"at": [at], "ends_sha256": [digest.hexdigest()]})
                at, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if digest:
        yield pd.DataFrame({"at": [at], "ends_sha256": [digest.hexdigest()]})


def _skeleton_rows(found: DataFrame, skeleton: dict[tuple[int, bytes], int]) -> list[list]:
    """Rows of the skeleton's nodes, by number, from the sums of all parts."""
    parts = found.where("kind = 'part'").groupBy("at").agg(*[
        how(c).alias(c) for how, c in ((F.max, "size"), (F.max, "depth"), (F.min, "conv_id"), (F.sum, "n_convs"),
                                       (F.sum, "n_children"), (F.sum, "n_leaves"), (F.sum, "saved_tokens"))])
    lists = found.where("kind = 'ends'").withColumn("range", F.spark_partition_id()).select("at", "range", "piece", "ids")
    hashes = {r["at"]: r["ends_sha256"] for r in lists.repartition("at").sortWithinPartitions("at", "range", "piece")
              .select("at", "ids").mapInPandas(_hash_lists, "at bigint, ends_sha256 string").collect()}
    sums = {r["at"]: r.asDict() for r in parts.collect()}
    above = {node: parent for (parent, _), node in skeleton.items()}
    for parent in above.values():
        sums[parent]["n_children"] += 1
    more = dict.fromkeys(sums, (0, 0))  # leaves and savings of skeleton nodes, passed up from the deepest
    for node in sorted(sums, reverse=True):
        s, (leaves, saved) = sums[node], more[node]
        leaves, saved = leaves + (not s["n_children"]), saved + (s["n_convs"] - 1) * s["size"]
        s["n_leaves"], s["saved_tokens"] = s["n_leaves"] + leaves, s["saved_tokens"] + saved
        if node:
            more[above[node]] = more[above[node]][0] + leaves, more[above[node]][1] + saved
    nothing = hashlib.sha256().hexdigest()
    return [[node, s["conv_id"], s["depth"], sums[above[node]]["conv_id"] if node else None, s["n_convs"], s["n_children"],
             s["n_leaves"], s["saved_tokens"], hashes.get(node, nothing)] for node, s in sorted(sums.items())]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node at ``depth`` d stands for a sequence of d turns with equal roles and
    texts; the root stands for none. ``conv_id`` is its smallest member, that is
    conversation that begins with these turns, ``parent_conv_id`` its parent's.
    ``n_convs`` counts members and ``n_children`` children. Over the node and all
    below it, ``n_leaves`` counts childless nodes, and ``saved_tokens`` sums the
    UTF-8 bytes of each node's last text that its members but one could share.
    ``ends_sha256`` is the hash of the comma-joined ids of members without more turns.

    Turns follow ``turn``, NULL first; those with the same number follow their
    content, and repeated rows are turns of their own. A NULL role or text is
    empty. Rows without ``conv_id`` are left out. ``conversations`` may name more
    ids, whose conversations have no turns. An empty table gives no rows.

    Tasks hold 24 bytes per turn of one conversation, and the finished children of
    a node within one range. The driver holds the paths at the ranges' borders.
    """
    spark = turns.sparkSession
    ranges = materialized(spark, conversation_paths(turns, conversations).repartitionByRange("path", "conv_id")
                          .sortWithinPartitions("path", "conv_id").withColumn("range", F.spark_partition_id()))
    borders = ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last")).collect()
    skeleton = skeleton_of([(bytes(r["first"]), bytes(r["last"])) for r in sorted(borders, key=lambda r: r["range"])])
    shared = spark.sparkContext.broadcast(skeleton)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, seen = _Walk(shared.value), False
        for batch in batches:
            for conv, path, sizes in zip(batch["conv_id"], batch["path"], batch["sizes"], strict=True):
                trie.visit(int(conv), bytes(path), sizes)
                seen = True
                if len(trie.out) >= BUFFERED:
                    yield trie.rows()
        while seen and trie.open:
            trie.close()
        yield trie.rows()

    found = materialized(spark, ranges.select("conv_id", "path", "sizes").mapInPandas(walk, FOUND))
    columns = [c.split()[0] for c in NODE.split(", ")]
    tops = spark.createDataFrame(_skeleton_rows(found, skeleton) if borders else [], f"at bigint, {NODE}")
    names = tops.select("at", F.col("conv_id").alias("above"))
    below = found.where("kind = 'below'").join(F.broadcast(names), "at").withColumn("parent_conv_id", F.col("above"))
    return found.where("kind = 'node'").select(columns).unionByName(below.select(columns)).unionByName(tops.select(columns))
