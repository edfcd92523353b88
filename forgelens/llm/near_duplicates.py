"""Near-duplicate documents by weighted MinHash (improved consistent weighted sampling).

Shingles of five words are weighted by their frequency in the text and, mildly,
by their rarity in the corpus. Consistent samples of the weighted shingles agree
between two texts as often as their weighted Jaccard similarity; bands of
samples propose pairs, and the exact similarity decides. Buckets first link
their members to two of them, which joins large groups of copies at little cost;
then all members that are still apart are compared with each other. These comparisons
stay within tasks, which pass on only the links that join two groups: their number
grows with the number of documents, however many resemble each other. Between tasks,
numbers stand for the documents' keys, which may be long.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forgelens.functions.components import connected_components
from forgelens.session import materialized

WORD = re.compile(r"\w+")
SHINGLE = 5
BANDS, ROWS = 12, 4
CELLS = 1 << 20       # cells in which document frequencies are counted
PART = 1 << 14        # cells per transferred row
BLOCK = 256           # documents of a bucket whose samples are compared in one go
LOT = 1 << 18         # shingles of a bucket's documents that are compared in full with as many others in one go
LEAST = 256           # shingles for which a document counts at least, so that a lot has at most LOT / LEAST documents
COLUMNS = 2048        # shingles that are compared in one step
REMEMBERED = 100_000  # words whose hashes a worker keeps: about 20 MB
# Samples on which two texts must agree to be compared in full; at a similarity
# of 0.8, fewer agree for about one pair in ten thousand.
AGREEING = 27
MARKS = 1 << 27       # bits in which the documents of proposed pairs are marked: 16 MB
DRAWS = 1 << 15       # shingles share this many rows of random draws
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def shingles(text: str | None, hashes: dict) -> np.ndarray:
    """Hashes of all runs of five lower-cased words; shorter texts are one run."""
    words = WORD.findall(text.lower()) if text else []
    if not words:
        return np.empty(0, dtype=np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    count = max(1, len(h) - SHINGLE + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(min(SHINGLE, len(h))):
        total = total * MULTIPLIER + h[i:i + count]
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def document_shares(docs: DataFrame) -> np.ndarray:
    """For each cell, the share of documents with a shingle that falls into it.

    Counts all shingles of all documents in a table of fixed size, added up in
    two steps. A shingle's share is overstated by at most (shingles per
    document) / ``CELLS`` on average, at every corpus size.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, cells, n = _Hashes(), np.zeros(CELLS, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found = np.unique(shingles(text, hashes) % np.uint64(CELLS)).astype(np.int64)
                cells[found] += 1
                n += len(found) > 0
        if n:
            lot = TaskContext.get().partitionId() // 32 % 1024
            yield pd.DataFrame({"part": range(CELLS // PART), "lot": lot, "n": n, "counts": [
                cells[i:i + PART].tobytes() for i in range(0, CELLS, PART)]})

    def add(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PART, dtype=np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, dtype=np.int64)
        return pd.DataFrame({"part": [group[0]], "lot": [0], "n": [rows["n"].sum()], "counts": [total.tobytes()]})

    schema = "part int, lot int, n bigint, counts binary"
    counted = docs.select("text").mapInPandas(count, schema)
    summed = counted.groupBy("part", "lot").applyInPandas(add, schema).groupBy("part").applyInPandas(add, schema)
    cells, n = np.zeros(CELLS), 1
    for row in summed.collect():  # CELLS numbers, whatever the size of the corpus
        cells[row["part"] * PART:(row["part"] + 1) * PART] = np.frombuffer(row["counts"], dtype=np.int64)
        n = row["n"]
    return (cells / n).astype(np.float32)


def weighted(run: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text's ``run`` in order, with their TF-IDF weights.

    Frequency counts logarithmically. Rarity moves a weight between 3/4 and 1
    only: the shingles of a large group of copies are common because of the
    copies, and a steeper weight would hide the very group.
    """
    found, counts = np.unique(run, return_counts=True)
    share = np.clip(shares[(found % np.uint64(CELLS)).astype(np.int64)], 1e-4, 1)
    rarity = -np.log(share) / np.log(1e4)
    return found, ((1 + np.log(counts)) * (0.75 + 0.25 * rarity)).astype(np.float32)


@lru_cache(maxsize=1)
def _draws() -> np.ndarray:
    """Random numbers of the sampling scheme, four for each shingle and sample.

    With r from gamma(2, 1), c from gamma(2, 1) and a uniform b, these are 1/r, b, r and
    log(c) + r*b - r. A weight w has the level floor(log(w)/r + b), and the shingle with
    the smallest log(c) - r*(level - b) - r is drawn.
    """
    rng = np.random.Generator(np.random.PCG64(2011))
    size = (DRAWS, BANDS * ROWS)
    r, log_c, b = rng.gamma(2, 1, size), np.log(rng.gamma(2, 1, size)), rng.random(size, dtype=np.float32)
    return np.stack([1 / r, b, r, log_c + r * b - r], axis=1).astype(np.float32)


def samples(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample per column of draws, as hashes of (shingle, level)."""
    draws, columns = _draws(), np.arange(BANDS * ROWS)
    best = np.full(BANDS * ROWS, np.inf, dtype=np.float32)
    picked = np.zeros(BANDS * ROWS, dtype=np.uint64)
    logs = np.log(weights)
    for at in range(0, len(found), 512):  # slices that stay in the processor's cache
        part = found[at:at + 512]
        drawn = draws[((part >> np.uint64(20)) % np.uint64(DRAWS)).astype(np.int64)]
        level = drawn[:, 0] * logs[at:at + 512, None]
        level += drawn[:, 1]
        np.floor(level, out=level)
        value = drawn[:, 3] - drawn[:, 2] * level
        i = value.argmin(axis=0)
        smaller = value[i, columns] < best
        best = np.where(smaller, value[i, columns], best)
        mark = part[i] * MULTIPLIER + level[i, columns].astype(np.int64).astype(np.uint64)
        picked = np.where(smaller, mark, picked)
    return picked


def band_keys(picked: np.ndarray) -> list[int]:
    """Hashes of each band, and of each band with the next one.

    The double bands hold only close copies, so pairs are found there even if
    boilerplate fills the single ones.
    """
    bands = picked.reshape(BANDS, ROWS)
    single = [xxhash.xxh64_intdigest(b.tobytes(), seed=i) for i, b in enumerate(bands)]
    double = [xxhash.xxh64_intdigest(b"%d %d" % (a, b), seed=BANDS + i)
              for i, (a, b) in enumerate(zip(single, single[1:] + single[:1], strict=True))]
    return [k - (1 << 64) if k >> 63 else k for k in single + double]


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = np.minimum(one[1][i], other[1][j]).sum(dtype=float)
    larger = one[1].sum(dtype=float) + other[1].sum(dtype=float) - shared
    return shared / larger if larger else 0.0


def marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose ``doc`` is among ``keys``, and a few others.

    The keys set bits in a map of fixed size that every task gets, so the texts of
    all other documents stay where they are.
    """
    mark = F.pmod(F.xxhash64("doc"), F.lit(MARKS)) + 1
    place = F.bitmap_bit_position(mark)
    marks = keys.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(mark) == F.col("bucket")) \
        .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)


def agreeing(pairs: DataFrame, sketches: DataFrame, kind: str) -> DataFrame:
    """The pairs whose samples mostly agree, with the keys of both; ``sketches`` has number, key and samples."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c]), dtype=np.uint8).reshape(-1, BANDS * ROWS) for c in ("sketch_a", "sketch_b"))
            yield batch.loc[(x == y).sum(axis=1) >= AGREEING, ["a", "b", "doc_a", "doc_b"]]

    return pairs.join(sketches.toDF("a", "doc_a", "sketch_a"), "a").join(sketches.toDF("b", "doc_b", "sketch_b"), "b") \
        .mapInPandas(compare, f"a bigint, b bigint, doc_a {kind}, doc_b {kind}")


def members_still_apart(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """``(band, first, root, size)`` of a bucket's members whose samples mostly agree with those of another group's member.

    ``members`` has ``band``, ``at``, ``first`` and ``root`` (the group found so far), ``signatures``
    has ``at``, ``size``, ``sketch`` and ``keys``. The members outside a bucket's largest group meet all
    others, block by block, so a large group of copies is never compared with itself.
    Two members that share several buckets count in the first of them only.
    """
    groups = members.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("groups")).where("groups > 1")
    main = F.col("root") == F.col("top.root")
    lots = F.ceil(F.when(main, F.col("top.n")).otherwise(F.col("n") - F.col("top.n")) / BLOCK)
    columns = ["first", "root", "size", "sketch", "keys"]
    blocks = members.join(groups.select("band", "top", "n"), "band").select(
        "band", main.alias("main"), F.pmod(F.xxhash64("first"), lots).alias("lot"), "at", "first", "root").join(signatures, "at") \
        .groupBy("band", "main", "lot").agg(F.collect_list(F.struct(*columns)).alias("docs"))
    one = blocks.where("not main").select("band", F.col("lot").alias("lot_x"), *[F.col(f"docs.{c}").alias(f"{c}_x") for c in columns])
    other = blocks.select("band", "main", F.col("lot").alias("lot_y"), *[F.col(f"docs.{c}").alias(f"{c}_y") for c in columns])
    met = one.join(other, "band").where("main or lot_x <= lot_y").repartition("band", "main", "lot_x", "lot_y")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                x, y = (np.frombuffer(b"".join(s), dtype=np.uint8).reshape(-1, BANDS * ROWS) for s in (row.sketch_x, row.sketch_y))
                agree = np.zeros((len(x), len(y)), dtype=np.uint8)
                for i in range(BANDS * ROWS):
                    agree += x[:, i, None] == y[None, :, i]
                apart = (agree >= AGREEING) & (np.asarray(row.root_x)[:, None] != np.asarray(row.root_y)[None, :])
                if not apart.any():
                    continue
                x, y = (np.concatenate(k).reshape(-1, BANDS) for k in (row.keys_x, row.keys_y))
                for i in range(int(np.flatnonzero(x[0] == row.band)[0])):
                    apart &= x[:, i, None] != y[None, :, i]
                for found, first, root, size in ((apart.any(axis=1), row.first_x, row.root_x, row.size_x),
                                                 (apart.any(axis=0), row.first_y, row.root_y, row.size_y)):
                    if found.any():
                        yield pd.DataFrame({"band": row.band, "first": np.asarray(first)[found],
                                            "root": np.asarray(root)[found], "size": np.asarray(size)[found]})

    return met.mapInPandas(compare, "band bigint, first bigint, root bigint, size int").distinct()


def meetings(members: DataFrame) -> DataFrame:
    """The members of each bucket with every ``meeting`` they take part in; any two of different groups share one.

    Buckets are cut into lots of limited size. Two lots meet at a time, but never two
    of a bucket's largest group.
    """
    groups = members.groupBy("band", "root").agg(F.sum(F.col("size") + LEAST).alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("n"))
    placed = members.join(groups, "band").withColumns({
        "main": F.col("root") == F.col("top.root"), "mains": F.ceil(F.col("top.n") / LOT),
        "others": F.greatest(F.lit(1), F.ceil((F.col("n") - F.col("top.n")) / LOT))}) \
        .withColumn("lot", F.pmod(F.xxhash64("first"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("others"))))
    # Meetings are numbered by the smaller lot outside the largest group, then by the lot it meets.
    found = F.expr("""if(main, transform(sequence(0, others - 1), x -> x * (mains + others) + lot), concat(
        transform(sequence(0, mains - 1), x -> lot * (mains + others) + x),
        transform(filter(sequence(0, others - 1), x -> x <> lot), x -> least(x, lot) * (mains + others) + mains + greatest(x, lot))))""")
    return placed.select("band", F.explode(found).alias("meeting"), "first", "root")


def most_similar(docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """What the similarity of each two texts is at most; exact if they repeat their shingles equally often.

    Of a shingle, two texts share the smaller weight, which is no more than the root of both weights' product.
    """
    places = np.repeat(np.arange(len(docs)), [len(found) for found, _ in docs])
    _, columns, times = np.unique(np.concatenate([found for found, _ in docs]), return_inverse=True, return_counts=True)
    several = np.flatnonzero(times[columns] > 1)
    several = several[np.argsort(columns[several], kind="stable")]
    places, columns = places[several], (np.cumsum(times > 1) - 1)[columns[several]]
    roots = np.sqrt(np.concatenate([weights for _, weights in docs])[several])
    shared = np.zeros((len(docs), len(docs)), dtype=np.float32)
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        part = slice(*np.searchsorted(columns, (at, at + COLUMNS)))
        table = np.zeros((len(docs), COLUMNS), dtype=np.float32)
        table[places[part], columns[part] - at] = roots[part]
        shared += table @ table.T
    whole = np.array([weights.sum(dtype=float) for _, weights in docs], dtype=np.float32)
    return shared / np.maximum(whole[:, None] + whole[None, :] - shared, np.float32(1e-9))


def joining_links(roots: list, docs: list[tuple[np.ndarray, np.ndarray]], threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that join the groups ``roots`` as far as any pairs do; fewer than there are groups."""
    group, links = np.unique(np.asarray(roots), return_inverse=True)[1], []
    close = most_similar(docs) >= threshold - 1e-3 if len(docs) > 2 else np.ones((len(docs), len(docs)), dtype=bool)
    for i in range(len(docs)):
        left = np.flatnonzero(close[i, :i] & (group[:i] != group[i]))
        while len(left):
            j, left = left[0], left[1:]
            if similarity(docs[i], docs[j]) >= threshold:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
                left = left[group[left] != group[i]]
    return links


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``(key, class_id)`` of every document; near copies share a class, named by its smallest key.

    Two documents belong together if their weighted Jaccard similarity reaches
    ``threshold``, or by way of others that do. Texts with the same words in the
    same order are exact copies, and only one of them is compared with others.
    Documents without any word, NULL texts included, and those with a NULL key
    stay on their own. Rows with the same key get one row each. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    shares = spark.sparkContext.broadcast(document_shares(rows))
    kind = rows.schema["doc"].dataType.simpleString()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for batch in batches:
            made = []
            for doc, body in zip(batch["doc"], batch["text"], strict=True):
                run = shingles(body, hashes)
                if len(run):
                    picked = samples(*weighted(run, shares.value))
                    made.append((doc, xxhash.xxh3_128_digest(run.tobytes()), len(run), band_keys(picked),
                                 (picked >> np.uint64(56)).astype(np.uint8).tobytes()))
                else:
                    made.append((doc, None, 0, None, None))
            yield pd.DataFrame(made, columns=["doc", "copy", "size", "bands", "sketch"])

    signed = materialized(spark, rows.mapInPandas(sign, f"doc {kind}, copy binary, size int, bands array<bigint>, sketch binary")
                          .withColumn("at", F.monotonically_increasing_id()))
    # Each text has a number, ``at``, and so has its smallest key: ``first``, which texts with the same key share.
    firsts = materialized(spark, signed.where("copy is not null and doc is not null").groupBy("copy").agg(
        F.min(F.struct("doc", "at")).alias("least"), *[F.first(c).alias(c) for c in ("size", "bands", "sketch")])
        .select("copy", "least.*", "size", "bands", "sketch").withColumn("first", F.min("at").over(Window.partitionBy("doc"))))
    buckets = firsts.select("first", F.explode("bands").alias("band"))
    ends = materialized(spark, buckets.groupBy("band").agg(F.min("first").alias("low"), F.max("first").alias("high"))
                        .where("low <> high"))
    near_ends = materialized(spark, buckets.join(ends, "band").select(
        F.col("first").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a <> b")
        .select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).distinct())
    pairs = materialized(spark, agreeing(near_ends, firsts.select("first", "doc", "sketch"), kind))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        known = lru_cache(maxsize=64)(lambda body: weighted(shingles(body, hashes), shares.value))
        for batch in batches:
            close = [similarity(known(x), known(y)) >= threshold
                     for x, y in zip(batch["text_a"], batch["text_b"], strict=True)]
            yield batch.loc[close, ["a", "b"]]

    def join_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, links = _Hashes(), []
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for _, met in groupby(rows, key=lambda row: row[:2]):
            firsts, roots, docs = [], [], []
            for _, _, first, root, body in met:
                firsts.append(first)
                roots.append(root)
                docs.append(weighted(shingles(body, hashes), shares.value))
            links += [(firsts[i], firsts[j]) for i, j in joining_links(roots, docs, threshold)]
            if len(links) > 1000:
                yield pd.DataFrame(links, columns=["a", "b"])
                links = []
        yield pd.DataFrame(links, columns=["a", "b"])

    texts = marked(rows, pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc")))
    links = materialized(spark, pairs.join(texts.toDF("doc_a", "text_a"), "doc_a").join(texts.toDF("doc_b", "text_b"), "doc_b")
                         .mapInPandas(verify, "a bigint, b bigint"))
    roots = connected_components(links)
    # Equal double bands imply equal single ones, so these hold all pairs.
    members = firsts.join(roots, F.col("first") == F.col("node"), "left").select(
        "at", "first", F.coalesce("root", "first").alias("root"), F.explode(F.slice("bands", 1, BANDS)).alias("band"))
    signatures = firsts.select("at", "size", "sketch", F.slice("bands", 1, BANDS).alias("keys"))
    apart = materialized(spark, members_still_apart(members, signatures))
    if not apart.isEmpty():
        named = materialized(spark, apart.select("first").distinct().join(firsts.select("first", "doc").distinct(), "first"))
        texts = marked(rows, named.select("doc")).join(named, "doc").select("first", "text")
        met = meetings(apart).join(texts, "first").select("band", "meeting", "first", "root", "text")
        joined = met.repartition("band", "meeting").sortWithinPartitions("band", "meeting").mapInPandas(join_groups, "a bigint, b bigint")
        roots = connected_components(links.unionByName(materialized(spark, joined)))
    smallest = roots.join(firsts, F.col("first") == F.col("node")).groupBy("root").agg(F.min("doc").alias("class_id"))
    classes = materialized(spark, firsts.select("copy", "first", "doc").join(
        roots.join(smallest, "root").select("node", "class_id"), F.col("first") == F.col("node"), "left")
        .select("copy", F.coalesce("class_id", "doc").alias("class_id")))
    return signed.select("doc", "copy").join(classes, "copy", "left").select(
        F.col("doc").alias(key), F.coalesce("class_id", "doc").alias("class_id"))
