"""Document fingerprints from mid-frequency terms (I-Match).

Terms that are neither common nor rare in the corpus form the lexicon, which is
dealt into random subsets. A text's fingerprint has one hash per subset: that of
its sorted distinct terms there. Small edits leave most subsets untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SUBSETS = 64
# Shares of the lexicon that are dealt into subsets of their own. The first covers all of
# it; the thinner ones compare longer texts, whose edits touch every full subset.
THIN = (1, 4, 16, 64)
CROWDED = 56  # with more subsets in use, most hold two terms or more


def _terms(text: Column) -> Column:
    """Lower-case words of a text, repeats included."""
    return F.split(F.lower(text), r"\P{L}+")


def _subset(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(SUBSETS))


def _lot(term: Column) -> Column:
    return F.pmod(F.xxhash64(term, F.lit("lot")), F.lit(max(THIN)))


def fit_lexicon(docs: DataFrame, text: str = "text", common: float = 0.1, rare: float = 0.005) -> list[str]:
    """Terms that occur in a share of documents between ``rare`` and ``common``.

    Counted over all documents. As each document adds to few terms, at most
    (mean terms per document) / ``rare`` of them can pass, however large the
    corpus is. That bounds what reaches the driver.
    """
    words = docs.select(F.explode(F.array_distinct(_terms(F.col(text)))).alias("term"))
    counts = words.where(F.col("term") != "").groupBy("term").count()
    n = docs.count()
    kept = counts.where((F.col("count") >= max(2.0, rare * n)) & (F.col("count") <= max(2.0, common * n)))
    return sorted(r["term"] for r in kept.select("term").collect())


def signature(text: str, lexicon: list[str]) -> Column:
    """One hash per lexicon subset for the named column; NULL where the text has none of its terms.

    Subsets of the whole lexicon come first, then those of its thinner shares.

    A text without any lexicon term gets hashes of the whole text instead, so
    that equal texts always agree and different ones don't. NULL is an empty text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Written as SQL, a long list of terms is parsed once instead of built one by one.
    listed = ", ".join(f"'{term}'" for term in lexicon) or "NULL"
    known = F.array_sort(F.array_distinct(F.expr(
        f"filter(split(lower(coalesce(`{text}`, '')), '\\\\P{{L}}+'), t -> t in ({listed}))")))
    slots = F.sequence(F.lit(0), F.lit(SUBSETS - 1))

    def hashes(terms: Column) -> Column:
        def share(thin: int) -> Column:
            # The one-element array lets all subsets of a share filter its terms once.
            own = F.array(F.filter(terms, lambda t: t["lot"] % thin == 0) if thin > 1 else terms)
            return F.transform(own, lambda part: F.transform(slots, lambda r: F.nullif(
                F.xxhash64(F.array_join(F.filter(part, lambda t: t["subset"] == r)["term"], " ")), F.xxhash64(F.lit("")))))[0]

        whole = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS * len(THIN) - 1)), lambda r: F.xxhash64(body, r))
        return F.when(F.size(terms) == 0, whole).otherwise(F.concat(*[share(thin) for thin in THIN]))

    # Likewise for the terms, which are costly to find.
    dealt = F.transform(known, lambda t: F.struct(_subset(t).alias("subset"), _lot(t).alias("lot"), t.alias("term")))
    return F.transform(F.array(dealt), hashes)[0]


def fingerprint(signed: Column) -> Column:
    """The signature of the whole lexicon as text: hexadecimal hashes, a dot for subsets without terms."""
    return F.array_join(F.transform(F.slice(signed, 1, SUBSETS), lambda h: F.coalesce(F.lower(F.hex(h)), F.lit("."))), "-")


def likeness(one: Column, other: Column) -> Column:
    """Share of subsets on which two signatures agree, among those that either has terms of.

    Counts the subsets of the largest share of the lexicon that neither text crowds.
    """
    found = None
    for n in range(len(THIN)):
        a, b = (F.slice(s, n * SUBSETS + 1, SUBSETS) for s in (one, other))
        used = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: p["a"].isNotNull() | p["b"].isNotNull())
        share = F.coalesce(F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.nullif(F.size(used), F.lit(0)), F.lit(0.0))
        roomy = (F.size(F.array_compact(a)) <= CROWDED) & (F.size(F.array_compact(b)) <= CROWDED)
        if n == len(THIN) - 1:
            return found.otherwise(share)
        found = (F if found is None else found).when(roomy, share)


def with_next_document(docs: DataFrame, key: str, columns: list[str], block_rows: int = 512,
                       max_blocks: int = 100_000) -> DataFrame:
    """Add ``next_<column>`` from the document that follows in descending order of ``key``.

    The first document follows the last. Rows are dealt into blocks by key range,
    estimated from quantiles, and each block gets a copy of the document that
    follows its last row; so the texts move once and no task sees the whole
    order. There are at most ``max_blocks`` such copies, which bounds the table
    that is broadcast. Rows with a NULL key come last; repeated keys follow each
    other. Columns that already have such a name are replaced. An empty table
    stays empty.
    """
    place = F.col(key).cast("double")
    knots = sorted(set(docs.approxQuantile(key, [i / 64 for i in range(65)], 0.002)))
    steps = max(1, min(max_blocks, docs.count() // block_rows) // 64)
    bounds = F.array(*[F.lit(float(k)) for k in knots]) if knots else F.array(F.lit(0.0))
    at = F.greatest(F.lit(1), F.size(F.filter(bounds, lambda k: k <= place)))
    low, high = F.get(bounds, at - 1), F.get(bounds, at)
    inner = F.least(F.lit(steps - 1), F.floor(F.coalesce((place - low) / (high - low), F.lit(0.0)) * steps))
    block = F.when(place.isNull(), F.lit(-1)).otherwise(at * steps + F.greatest(F.lit(0), inner)).cast("long")

    heads = docs.select(F.col(key).alias("id"), block.alias("block")).groupBy("block").agg(F.max("id").alias("head"))
    order = Window.orderBy("block")
    top = F.last("head").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # The first block is followed by the last one's head. A head may be NULL, so its absence doesn't tell.
    above = F.when(F.row_number().over(order) == 1, top).otherwise(F.lag("head").over(order))
    guests = heads.select(above.alias("_next_head"), F.col("block").alias("_next_of"))
    copies = F.array_compact(F.array(
        F.struct(block.alias("block"), F.lit(False).alias("guest")),
        F.when(F.col("_next_of").isNotNull(), F.struct(F.col("_next_of").alias("block"), F.lit(True).alias("guest")))))
    added = [f"next_{c}" for c in columns]
    kept = [c for c in docs.columns if c not in added]
    placed = docs.join(F.broadcast(guests), F.col(key).eqNullSafe(F.col("_next_head")), "left") \
        .select(*kept, F.explode(copies).alias("_next_at"))
    within = Window.partitionBy("_next_at.block").orderBy("_next_at.guest", F.desc_nulls_last(key))
    following = [F.lead(c).over(within).alias(name) for c, name in zip(columns, added, strict=True)]
    return placed.select("*", *following).where("not _next_at.guest").drop("_next_at")


def edited_text(text: str, following: str) -> Column:
    """The text with its last third replaced by the start of another, up to the same length."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(following, F.lit(1), third))
