"""Fixed-length training batches as binary id rows, packed by best-fit decreasing.

Each task packs the documents it reads, a bounded buffer at a time, so no ids
are shuffled. A segment tree over the possible amounts of free space finds the
fullest sequence that still has room for a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm.tokens import Encoder, tokenizer_path


class RoomTree:
    """Counts of sequences by free space; finds the least space that suffices."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node //= 2

    def tightest(self, need: int) -> int | None:
        """Smallest room of at least ``need`` that some sequence has."""
        node = need + self.size
        if self.count[node]:
            return need
        while node > 1:
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items of each bin in the order they were placed."""
    tree, bins, open_bins = RoomTree(capacity), [], {}
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.tightest(lengths[item])
        if room is None:
            at, room = len(bins), capacity
            bins.append([])
        else:
            at = open_bins[room].pop()
            tree.add(room, -1)
        bins[at].append(item)
        left = room - lengths[item]
        if left:
            open_bins.setdefault(left, []).append(at)
            tree.add(left, 1)
    return bins


def packed_batches(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                   length: int = 2048, end_id: int = 50256, buffer_ids: int = 2_000_000) -> DataFrame:
    """Pack all documents into rows of ``length`` ids.

    One row per sequence: ``sequence_id``; ``input_ids``, a row of the id
    matrix, padded with ``end_id``; ``position_ids``, which restart at 0 with
    each segment; ``cu_seqlens``, the cumulative segment lengths from 0 (the
    padding isn't a segment); ``keys`` and ``starts``, the document of each
    segment and its ids before it. Ids and positions are little-endian unsigned
    16-bit numbers, or 32-bit where vocabulary or length needs them.

    Documents longer than a sequence are split without loss. NULL and empty
    texts consist of the closing ``end_id``. Strings of special tokens in a text are
    ordinary text, so no text can end a document early. An empty table gives no rows.
    """
    path, kind = tokenizer_path(tokenizer), docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(path)
        width = "<u2" if max(encoder.vocabulary, end_id + 1, length) <= 1 << 16 else "<u4"
        first = TaskContext.get().partitionId() << 40
        made, held, pieces = 0, 0, []

        def rows() -> pd.DataFrame:
            nonlocal made
            out = []
            for items in best_fit_decreasing([len(p[2]) for p in pieces], length):
                parts = [pieces[i] for i in items]
                sizes = [len(p[2]) for p in parts]
                ids = np.full(length, end_id, dtype=width)
                ids[:sum(sizes)] = np.concatenate([p[2] for p in parts])
                places = np.zeros(length, dtype=width)
                places[:sum(sizes)] = np.concatenate([np.arange(n) for n in sizes])
                out.append((first + made, ids.tobytes(), places.tobytes(), [0, *np.cumsum(sizes).tolist()],
                            [p[0] for p in parts], [p[1] for p in parts]))
                made += 1
            return pd.DataFrame(out, columns=["sequence_id", "input_ids", "position_ids", "cu_seqlens", "keys", "starts"])

        for batch in batches:
            for doc, body in zip(batch["key"], batch["text"], strict=True):
                ids = np.append(np.frombuffer(encoder.encode(body), dtype="<u4"), end_id).astype(width)
                pieces += [(doc, s, ids[s:s + length]) for s in range(0, len(ids), length)]
                held += len(ids)
                if held >= buffer_ids:
                    yield rows()
                    held, pieces = 0, []
        if pieces:
            yield rows()

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        pack, f"sequence_id bigint, input_ids binary, position_ids binary, cu_seqlens array<int>, "
              f"keys array<{kind}>, starts array<bigint>")
