"""Interleaving sources at target weights by proportionate-fair (Pfair) scheduling.

Each source is cut into blocks of documents, and its weight becomes a number of slots
in a period. Its n-th block there is released when the source has earned n blocks and is
due when it has earned n + 1. Always taking the released block that is due first meets
all deadlines, so a source is never a whole block away from its share. The period
is scheduled once and repeated.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Slots in which a schedule repeats; weights are rounded to whole numbers of them.
PERIOD = 1 << 17


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Weights that grow more slowly than the sources' ``rows``, so small ones are heard."""
    return sizes.select("source", F.pow("rows", F.lit(exponent)).alias("weight"))


def whole_shares(weights: list[float], period: int = PERIOD) -> list[int]:
    """Slots of each weight in a period, by largest remainders; 0 for weights below one slot."""
    total = sum(weights)
    exact = [w / total * period if total else period / len(weights) for w in weights]
    shares = [math.floor(x) for x in exact]
    large = sorted((i for i, n in enumerate(shares) if n), key=lambda i: (shares[i] - exact[i], i))
    for i in range(period - sum(shares)):
        shares[large[i % len(large)]] += 1
    return shares


def earliest_deadlines(shares: list[int]) -> list[list[int]]:
    """Slots of each source in a period of ``sum(shares)`` slots, all of which are used."""
    period = sum(shares)
    released: list[list[int]] = [[] for _ in range(period + 1)]
    released[0] = [i for i, n in enumerate(shares) if n]
    slots: list[list[int]] = [[] for _ in shares]
    waiting: list[tuple[int, int]] = []
    for slot in range(period):
        for i in released[slot]:
            heapq.heappush(waiting, (-(-(len(slots[i]) + 1) * period // shares[i]), i))
        _, i = heapq.heappop(waiting)
        slots[i].append(slot)
        released[min(period, max(slot + 1, len(slots[i]) * period // shares[i]))].append(i)
    return slots


def schedules(weights: list[float]) -> tuple[list[tuple[int, list[int]]], list[list[int]]]:
    """``(level, slots)`` of each weight, and the slots that each level leaves to the next.

    Weights too small for a slot of their own share an entry, whose slots the next
    level divides among them in the same way.
    """
    found: list = [None] * len(weights)
    below, members = [], list(range(len(weights)))
    while members:
        own = [weights[i] for i in members]
        total = sum(own)
        small = [i for i in members if total and weights[i] / total * PERIOD < 1]
        kept = [i for i in members if i not in set(small)] if small else members
        common = [max(sum(weights[i] for i in small), total / PERIOD * 1.001)] if small else []
        slots = earliest_deadlines(whole_shares([*(weights[i] for i in kept), *common]))
        for i, place in zip(kept, slots, strict=False):
            found[i] = len(below), place
        if small:
            below.append(slots[-1])
        members = small
    return found, below


def with_slots(blocks: DataFrame, source: str, block: str, weights: DataFrame, name: str = "mix_slot") -> DataFrame:
    """Add the slot of each source's ``block``, both counted from 0; no two blocks share a slot.

    Sources without a weight drop out.
    """
    rows = sorted(weights.select("source", "weight").collect(), key=lambda r: (-r["weight"], str(r["source"])))
    found, below = schedules([r["weight"] for r in rows])
    kind, spark = weights.schema["source"].dataType.simpleString(), weights.sparkSession
    above = [{"entry": len(rows) + n, "share": len(slots)} for n, slots in enumerate(below)]
    plans = [{"source": r["source"], "path": [{"entry": i, "share": len(slots)}, *above[:level][::-1]]}
             for i, (r, (level, slots)) in enumerate(zip(rows, found, strict=True))]
    entries = [{"entry": i, "slots": slots} for i, slots in enumerate([*(slots for _, slots in found), *below])]

    def table(listed: list[dict], schema: str) -> DataFrame:
        return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(listed)), f"array<struct<{schema}>>")))

    paths = table(plans, f"source: {kind}, path: array<struct<entry: int, share: int>>").toDF("_mix_source", "_mix_path")
    slots = table(entries, "entry: int, slots: array<int>").select(
        F.col("entry").alias("_mix_entry"), F.posexplode("slots").alias("_mix_place", "_mix_at"))
    placed = blocks.join(F.broadcast(paths), F.col(source).eqNullSafe(F.col("_mix_source"))).withColumn(name, F.col(block).cast("bigint"))
    for step in range(len(below) + 1):  # from a source's own schedule up to the one that all share
        own = F.get("_mix_path", F.lit(step))
        at = (F.col("_mix_entry") == own["entry"]) & (F.col("_mix_place") == F.col(name) % own["share"])
        slot = F.call_function("div", F.col(name), own["share"]) * PERIOD + F.col("_mix_at")
        placed = placed.join(F.broadcast(slots), at, "left").withColumn(name, F.coalesce(slot, name)) \
            .drop("_mix_entry", "_mix_place", "_mix_at")
    return placed.drop("_mix_source", "_mix_path")


def mix_sources(docs: DataFrame, source: str = "source", key: str = "doc_id", weights: dict[str, float] | None = None,
                block_rows: int = 16, chunk_rows: int = 500) -> DataFrame:
    """Add ``mix_slot`` and ``mix_row``; sorted by them, the sources interleave at their weights.

    ``weights`` maps sources to relative weights; sources it doesn't name, and
    all by default, get tempered ones. Every row is kept once. When a source
    runs out its slots stay empty and the others go on at their own weights.
    Within a source the order is random but the same on every run. NULL is a
    source of its own. Other columns stay; an empty table stays empty.

    The schedule holds ``PERIOD`` numbers, or a few times as many for sources of very
    different weights. It is made on the driver and broadcast.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("rows"))
    scales = tempered_weights(sizes)
    if weights:
        given = F.coalesce(*[F.when(F.col("source") == s, F.lit(float(w))) for s, w in weights.items()])
        scales = scales.withColumn("weight", F.coalesce(given, "weight"))

    # Rows are numbered within random chunks of a source, so a large source has many tasks.
    # A struct is never NULL: the join can use the window's partitions, and texts move only once.
    chunks = max(1, docs.count() // chunk_rows)
    order = F.xxhash64(F.lit("order within the source"), F.col(key))
    part = [F.struct(F.col(source).alias("name")).alias("_mix_from"), F.pmod(order, F.lit(chunks)).alias("_mix_chunk")]
    counts = docs.select(*part).groupBy("_mix_from", "_mix_chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("_mix_from").orderBy("_mix_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_mix_from", "_mix_chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_mix_start"))
    number = F.row_number().over(Window.partitionBy("_mix_from", "_mix_chunk").orderBy("_mix_order", key))
    numbered = docs.select("*", *part, order.alias("_mix_order")).withColumn("_mix_number", number - 1) \
        .join(starts, ["_mix_from", "_mix_chunk"])
    at = F.col("_mix_start") + F.col("_mix_number")
    kept = [c for c in docs.columns if c not in ("mix_slot", "mix_row")]
    blocks = numbered.select(*kept, F.col(source).alias("_mix_name"), F.floor(at / block_rows).alias("_mix_block"),
                             (at % block_rows).cast("int").alias("mix_row"))
    return with_slots(blocks, "_mix_name", "_mix_block", scales).select(*kept, "mix_slot", "mix_row")
