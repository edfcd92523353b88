"""Exact top-k search by inner product, by selection on score histograms.

Every query is scored against every vector, block by block. Each pass counts
the scores of all blocks in equal bins and narrows, for every query, the range
that holds its k-th best score to one bin, until the score itself is known.
A last pass returns what lies above it and fills up with the smallest keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.session import materialized

BLOCK = "block bigint, dim int, keys binary, matrix binary"


def _blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Vectors of equal length packed into matrices of at most ``block_rows`` rows."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, made, waiting = TaskContext.get().partitionId() << 32, 0, {}

        def block(dim: int) -> pd.DataFrame:
            nonlocal made
            keys, parts = waiting.pop(dim)
            made += 1
            return pd.DataFrame([(first + made, dim, np.array(keys, dtype=np.int64).tobytes(),
                                  np.array(parts, dtype=np.int64).tobytes())],
                                columns=["block", "dim", "keys", "matrix"])

        for batch in batches:
            for key, vector in zip(batch["key"], batch["vector"], strict=True):
                keys, parts = waiting.setdefault(len(vector), ([], []))
                keys.append(key)
                parts.append(vector)
                if len(keys) == block_rows:
                    yield block(len(vector))
        for dim in list(waiting):
            yield block(dim)

    return rows.mapInPandas(pack, BLOCK)


def _scores(row, exact_floats: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of both sides and their inner products, the smallest number for a query's own row."""
    kind = np.float64 if exact_floats else np.int64  # floats are exact below 2**53 and much faster
    queries, keys = np.frombuffer(row.keys, dtype=np.int64), np.frombuffer(row.other_keys, dtype=np.int64)
    one = np.frombuffer(row.matrix, dtype=np.int64).reshape(len(queries), row.dim).astype(kind)
    other = np.frombuffer(row.other_matrix, dtype=np.int64).reshape(len(keys), row.dim).astype(kind)
    scores = (one @ other.T).astype(np.int64)
    scores[queries[:, None] == keys[None, :]] = OWN
    return queries, keys, scores


OWN = np.iinfo(np.int64).min


def top_k(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          scale: int = 256, query_rows: int = 1_024, block_rows: int = 4_096, bins: int = 1_024) -> DataFrame:
    """The ``k`` best matches of every row for which ``queries`` holds, among all other rows.

    Components become ``floor(scale * x)``, and the score is their integer inner
    product, which must fit in 64 bits. Returns ``query_id``, ``rank`` from 1,
    the match's key and ``score``; equal scores rank by the smaller key. Queries
    with fewer than ``k`` possible matches get them all. Vectors that are NULL or
    hold NULL or non-finite components take no part; only vectors of the same
    length are compared. Rows that repeat a key are queries and matches of their
    own, but never match each other. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    parts = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    sound = F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(
        F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(sound)
    rows = usable.select(F.col(key).alias("key"), parts.alias("vector"))
    others = materialized(spark, _blocks(rows, block_rows)).select(
        F.col("dim").alias("other_dim"), F.col("keys").alias("other_keys"), F.col("matrix").alias("other_matrix"))
    asked = materialized(spark, _blocks(usable.where(queries).select(F.col(key).alias("key"), parts.alias("vector")),
                                        query_rows))
    norm = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()[0] or 0.0
    reach = int(norm) + 1  # no score lies beyond it
    exact = norm < 2 ** 52

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Counts of the best bins of each query, down to ``k`` scores of this pair of blocks."""
        for batch in batches:
            for row in batch.itertuples():
                _, _, scores = _scores(row, exact)
                low = np.frombuffer(row.low, dtype=np.int64) if row.low is not None else np.full(len(scores), -reach)
                few = min(k, scores.shape[1])
                best = np.partition(scores, scores.shape[1] - few, axis=1)[:, scores.shape[1] - few:]
                place = np.minimum((best - low[:, None]) // row.width, bins)
                place[(best < low[:, None]) | (best == OWN)] = -1
                query = np.repeat(np.arange(len(scores)), few)
                flat, counts = np.unique(query * (bins + 2) + place.ravel() + 1, return_counts=True)
                found = pd.DataFrame({"block": row.block, "query": flat // (bins + 2), "bin": flat % (bins + 2) - 1,
                                      "n": counts})
                yield found[found["bin"] >= 0]

    def narrow(width: int):
        def choose(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            """The lower end of the bin with the k-th best score of each query in a block."""
            start = rows["low"].iloc[0]
            size = int(rows["size"].iloc[0])
            low = np.frombuffer(start, dtype=np.int64).copy() if start is not None else np.full(size, -reach)
            ordered = rows.dropna(subset=["bin"]).sort_values(["query", "bin"], ascending=[True, False])
            first = ordered[ordered.groupby("query")["n"].cumsum() >= k].drop_duplicates("query")
            low[first["query"].astype(int)] += first["bin"].astype(np.int64).to_numpy() * width
            return pd.DataFrame({"block": [group[0]], "low": [low.tobytes()]})
        return choose

    state = asked.select("block", (F.octet_length("keys") / 8).cast("int").alias("size"),
                         F.lit(None).cast("binary").alias("low"))
    pairs = asked.crossJoin(others).where("dim = other_dim")  # blocks against blocks: every query meets every vector
    width = 2 * reach + 1
    while width > 1:
        width = -(-width // bins)
        counted = pairs.join(state, "block").withColumn("width", F.lit(width)).mapInPandas(
            histogram, "block bigint, query bigint, bin bigint, n bigint").groupBy("block", "query", "bin") \
            .agg(F.sum("n").alias("n"))
        state = materialized(spark, state.join(counted, "block", "left").groupBy("block").applyInPandas(
            narrow(width), "block bigint, low binary")).join(state.select("block", "size"), "block") \
            .select("block", "size", "low")

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Scores above the k-th best, and of those equal to it the ``k`` smallest keys."""
        for batch in batches:
            for row in batch.itertuples():
                queries_, keys, scores = _scores(row, exact)
                low = np.frombuffer(row.low, dtype=np.int64)[:, None]
                order = np.argsort(keys, kind="stable")
                scores, keys = scores[:, order], keys[order]
                level = scores == low
                keep = (scores > low) | level & (np.cumsum(level, axis=1) <= k)
                q, c = np.nonzero(keep)
                yield pd.DataFrame({"block": row.block, "query": q, "query_id": queries_[q], key: keys[c], "score": scores[q, c]})

    found = pairs.join(state, "block").mapInPandas(select, f"block bigint, query bigint, query_id bigint, {key} bigint, score bigint")
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col(key).alias("i"))))
    return found.groupBy("block", "query", "query_id").agg(F.slice(best, 1, k).alias("best")) \
        .select("query_id", F.posexplode("best").alias("at", "hit")) \
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.i").alias(key), (-F.col("hit.s")).alias("score"))
