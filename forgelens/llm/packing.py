"""Packing tokenised documents into training sequences by first-fit decreasing.

Pieces are dealt into groups of bounded size, at random or by stretches of a given
order. Within a group they
are placed longest first into the first sequence with room, which a tournament
tree over the free space of all sequences finds in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forgelens.llm.tokens import Encoder, tokenizer_path

PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; items of equal length keep their order.

    Leaves of the tree hold the room of the bins, inner nodes the most room
    below them, so descending to the left whenever it fits finds the first bin.
    """
    size = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * size)
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        need, node = int(lengths[item]), 1
        while node < size:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - size, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def with_written_place(docs: DataFrame, name: str) -> DataFrame:
    """Number the rows of a table read from Parquet files from 0, in the order in which they were written."""
    # The files' names follow the order of the partitions that wrote them.
    placed = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_file").agg(F.count("*").alias("n")) \
        .select("_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_file").select(*docs.columns, (F.col("_start") + F.col("_row")).alias(name))


def token_pieces(docs: DataFrame, key: str, text: str, path: str, capacity: int, end_id: int, stretch: Column) -> DataFrame:
    """Documents cut into pieces of at most ``capacity`` ids, each with the checksum of its ids."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = Encoder(path, special=True), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, body, at in zip(batch["key"], batch["text"], batch["stretch"], strict=True):
                ids = encoder.encode(body) + end
                total = len(ids) // 4
                rows += [(doc, s, min(capacity, total - s), zlib.crc32(ids[4 * s:4 * (s + capacity)]), total, at)
                         for s in range(0, total, capacity)]
            yield pd.DataFrame(rows, columns=["key", "start", "length", "ids_crc32", "doc_tokens", "stretch"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text"), stretch.cast("bigint").alias("stretch")) \
        .mapInPandas(cut, f"key {kind}, {PIECE}, stretch bigint")


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                   capacity: int = 1024, end_id: int = 0, group_documents: int = 1_000,
                   position: str | None = None) -> DataFrame:
    """Place every id of every document into sequences of at most ``capacity`` ids.

    Returns one row per piece: the document's key, ``start`` (its ids before
    the piece), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence, which has no gaps. ``end_id`` closes each
    document; a NULL or empty text is that id alone. Strings of special tokens in a
    text become these tokens, as the tokenizers library has it by default. Repeated documents are
    packed as often as they occur; an empty table gives no rows.

    ``position`` names a column that numbers the documents from 0. Each stretch of
    ``group_documents`` of them is then packed by itself, and ``sequence_id``
    follows their order.
    """
    stretch = F.floor(F.col(position) / group_documents) if position else F.lit(0)
    pieces = token_pieces(docs, key, text, tokenizer_path(tokenizer), capacity, end_id, stretch)
    groups = max(1, docs.count() // group_documents)
    kind = docs.schema[key].dataType.simpleString()

    def place(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.drop(columns=["group", "stretch"]).assign(sequence_id=(int(group[0]) << 32) + bins, offset=offsets)

    # Dealt by place in the input, not by content, so that repeated rows spread like all others.
    lot = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    dealt = pieces.withColumn("group", F.col("stretch") if position else lot)
    return dealt.groupBy("group").applyInPandas(
        place, f"key {kind}, {PIECE}, sequence_id bigint, offset bigint").withColumnRenamed("key", key)
