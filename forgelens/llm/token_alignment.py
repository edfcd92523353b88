"""Alignment of two tokenizers' tokens over the same text, by coalescing byte intervals.

All tokens of both sides are sorted by where they start. A group ends where the next
token starts at or beyond the furthest end so far, that is where tokens of both
sides end together. Within the groups, the tokens of either side that overlap are
paired.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm.tokens import shared_encoder, tokenizer_path

IDS = "<u4"
ALIGNED = ("a_ids", "b_ids", "a_sizes", "b_sizes", "links")
EMPTY = dict.fromkeys(ALIGNED, b"")


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of either side in each group, given where the tokens end."""
    ends = np.concatenate([ends_a, ends_b])
    starts = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]])
    second = np.arange(len(ends)) >= len(ends_a)
    order = np.lexsort((second, starts))
    reach = np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate([[True], starts[order][1:] >= reach[:-1]]))
    of_b = np.add.reduceat(second[order].astype(np.int64), first)
    return np.diff(np.append(first, len(ends))) - of_b, of_b


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places ``(i, j)`` whose tokens share a byte, by ``i``, then ``j``."""
    first = np.searchsorted(ends_b, np.concatenate([[0], ends_a[:-1]]), side="right")
    last = np.searchsorted(ends_b, ends_a, side="left")
    counts = last - first + 1
    i = np.repeat(np.arange(len(ends_a)), counts)
    return i, np.arange(len(i)) + np.repeat(first - (np.cumsum(counts) - counts), counts)


@lru_cache(maxsize=4)
def _sizes(path: str) -> np.ndarray:
    """Number of bytes of each token."""
    return np.array([len(t) for t in shared_encoder(path).token_bytes()])


def align(text: str | None, path_a: str, path_b: str) -> dict[str, bytes]:
    """See ``align_tokens``."""
    if not text:
        return EMPTY
    a_raw, b_raw = shared_encoder(path_a).encode_exactly(" " + text), shared_encoder(path_b).encode_exactly(text)
    if a_raw is None or b_raw is None:
        return EMPTY
    a, b = np.frombuffer(a_raw, dtype=IDS), np.frombuffer(b_raw, dtype=IDS)
    ends_a, ends_b = np.cumsum(_sizes(path_a)[a]), np.cumsum(_sizes(path_b)[b])
    sizes_a, sizes_b = coalesce(ends_a, ends_b)
    i, j = overlaps(ends_a, ends_b)
    together = ends_a[i] == ends_b[j]
    links = np.stack([a[i[together]], b[j[together]]], axis=1)
    return dict(zip(ALIGNED, (a_raw, b_raw, sizes_a.astype(IDS).tobytes(), sizes_b.astype(IDS).tobytes(), links.tobytes()),
                    strict=True))


@lru_cache(maxsize=1)
def _names(ids: int) -> np.ndarray:
    """Decimal ids with a comma, a bar and a semicolon behind them."""
    return np.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(ids)])


def listed_groups(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> bytes:
    """Groups as text, such as ``a1,a2|b1;a3|b2,b3``."""
    ids = 1 << 17 if not len(a) or max(a.max(), b.max()) < 1 << 17 else int(max(a.max(), b.max())) + 1
    a_ends, b_ends = np.cumsum(a_sizes, dtype=np.int64), np.cumsum(b_sizes, dtype=np.int64)
    places = np.empty(len(a) + len(b), dtype=np.int64)
    a_marked, b_marked = a.astype(np.int64), b.astype(np.int64)
    a_marked[a_ends - 1] += ids
    b_marked[b_ends - 1] += 2 * ids
    places[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_marked
    places[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b_marked
    return _names(ids)[places].tobytes().replace(b"\0", b"")[:-1]


def summarize(found: dict[str, bytes]) -> dict:
    """Numbers of an aligned text, the hash of its listed groups, and its distinct links with how often each occurs."""
    a, b, a_sizes, b_sizes, links = (np.frombuffer(found[c], dtype=IDS) for c in ALIGNED)
    # Two ids side by side in memory read as one number, with the B id in the upper half.
    pairs, times = np.unique(links.view("<u8"), return_counts=True)
    return {"n_a": len(a), "n_b": len(b), "n_groups": len(a_sizes), "n_links": len(links) // 2,
            "groups_sha256": hashlib.sha256(listed_groups(a, b, a_sizes, b_sizes)).hexdigest() if len(a) else "",
            "pairs": pairs.tobytes(), "times": times.astype(IDS).tobytes()}


SUMMARY = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs binary, times binary"


def align_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", byte_vocabulary: str | None = None,
                 piece_model: str | None = None, tokens: bool = True) -> DataFrame:
    """The tokens of two vocabularies for each document, in groups that cover the same bytes.

    Side A is the byte-level vocabulary applied to the text behind a space, side B the
    piece model, which adds that space itself. Strings of special tokens in a text
    are ordinary text. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens,
    groups and links: two tokens that overlap and end together. ``groups_sha256``
    is the hash of the groups as ``listed_groups`` writes them, empty without tokens.
    ``pairs`` holds the distinct links as 64-bit numbers and ``times`` their counts.

    With ``tokens`` there are also arrays of little-endian unsigned 32-bit numbers:
    ``a_ids`` and ``b_ids``, ``a_sizes`` and ``b_sizes`` (the tokens in each group), and
    ``links`` (the A and B id of each).

    NULL and empty texts have no tokens, nor has a text that one side's tokens
    don't spell byte by byte. Every row gives one row.
    """
    a, b = tokenizer_path(byte_vocabulary), tokenizer_path(piece_model, "piece_bpe_32k.model")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for body in batch["text"]:
                found = align(body, a, b)
                rows.append({**summarize(found), **(found if tokens else {})})
            made = pd.DataFrame(rows)
            made.insert(0, "key", batch["key"].to_numpy())
            yield made

    kind = docs.schema[key].dataType.simpleString()
    arrays = "".join(f", {c} binary" for c in ALIGNED) if tokens else ""
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        run, f"key {kind}, {SUMMARY}{arrays}").withColumnRenamed("key", key)


def count_links(summaries: DataFrame) -> DataFrame:
    """``(pair, n)``: how often each pair of ids is linked in all documents.

    One token of a pair ends with all bytes of the other, so there are no more pairs
    than the tokens of both vocabularies have bytes, whatever the size of the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = pd.Series(dtype="int64")
        for batch in batches:
            found = pd.Series(np.frombuffer(b"".join(batch["times"]), dtype=IDS).astype("int64"),
                              index=np.frombuffer(b"".join(batch["pairs"]), dtype="<i8"))
            total = pd.concat([total, found]).groupby(level=0).sum()
        yield pd.DataFrame({"pair": total.index.astype("int64"), "n": total.to_numpy()})

    return summaries.select("pairs", "times").mapInPandas(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(summaries: DataFrame, counts: pd.DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by sums over a document's links, given ``count_links``.

    ``n_best`` counts the links to the A id that the B id is linked to most often in
    the corpus, ties included; ``count_sum`` adds up how often each link's pair occurs.
    """
    ordered = counts.sort_values("pair")
    best = ordered["n"] == ordered.groupby(ordered["pair"] // (1 << 32))["n"].transform("max")
    shared = summaries.sparkSession.sparkContext.broadcast(
        (ordered["pair"].to_numpy(np.int64), ordered["n"].to_numpy(np.int64), best.to_numpy(np.int64)))

    @F.pandas_udf("n_best bigint, count_sum bigint")
    def score(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, n, is_best = shared.value
        at = np.searchsorted(known, np.frombuffer(b"".join(pairs), dtype="<i8"))
        each = np.frombuffer(b"".join(times), dtype=IDS).astype(np.int64)
        ends = np.cumsum(times.map(len).to_numpy() // 4)
        sums = [np.diff(np.append(0, np.append(0, np.cumsum(values))[ends])) for values in (each * is_best[at], each * n[at])]
        return pd.DataFrame({"n_best": sums[0], "count_sum": sums[1]})

    scored = summaries.withColumn("_scored", score.asNondeterministic()("pairs", "times"))
    return scored.select(*[c for c in summaries.columns if c not in ("pairs", "times")], "_scored.n_best", "_scored.count_sum")
