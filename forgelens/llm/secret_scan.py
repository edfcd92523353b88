"""Secret scanning over every version of every file, each content scanned once.

Contents are addressed by their SHA-256. A ledger remembers which contents were
scanned with which version of the rules, so a run scans only unseen pairs and
then joins the findings back to every path that holds the content.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class Rule:
    """A pattern whose ``group`` must be at least ``least`` characters long."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", r"\bgh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def content_id(text: Column | str = "text") -> Column:
    """Address of a content; NULL and empty texts share one."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


MATCHES = "array<struct<rule:int,i:int,gap:int,size:int,valid:boolean>>"


def _matches(rule: Rule, number: int) -> Column:
    """Each left-most, non-overlapping match: its place in line, the text before it, its length."""
    text = F.col("text")
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.least else whole
    found = F.transform(F.arrays_zip(whole.alias("m"), checked.alias("c"), F.slice(gaps, 1, F.size(whole)).alias("g")),
                        lambda x, i: F.struct(F.lit(number).alias("rule"), i.alias("i"), F.length(x["g"]).alias("gap"),
                                              F.length(x["m"]).alias("size"),
                                              (F.length(x["c"]) >= rule.least).alias("valid")))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.expr(f"cast(array() as {MATCHES})"))


def scan(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(content_id, spans)`` of each content; spans by start, then rule order.

    Takes one row per ``content_id`` with its ``text``. Offsets count code
    points, ends are exclusive; a clean content has no spans.
    """
    matches = F.concat(*[_matches(r, n) for n, r in enumerate(rules)])
    hits = contents.select("content_id", F.explode_outer(matches).alias("hit"))
    before = Window.partitionBy("content_id", "hit.rule").orderBy("hit.i")
    placed = hits.withColumn("end", F.sum(F.col("hit.gap") + F.col("hit.size")).over(before))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    span = F.when(F.col("hit.valid"), F.struct(
        (F.col("end") - F.col("hit.size")).alias("start"), F.col("hit.rule").alias("rule"),
        F.get(kinds, F.col("hit.rule")).alias("kind"), F.col("end")))
    return placed.groupBy("content_id").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def unseen_contents(versions: DataFrame, ledger: DataFrame | None, version: str) -> DataFrame:
    """One row per distinct content that the ledger doesn't list under these rules."""
    contents = versions.select(content_id().alias("content_id"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        seen = ledger.where(F.col("rules_version") == version).select("content_id")
        contents = contents.join(seen, "content_id", "left_anti")
    return contents.groupBy("content_id").agg(F.first("text").alias("text"))


def extend_ledger(versions: DataFrame, folder: str, ledger: DataFrame | None = None,
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what ``ledger`` hasn't seen, write it to the new ``folder``, and return old and new rows.

    Rows: ``content_id``, ``rules_version`` and ``spans``, which is empty for
    clean contents. An empty table of versions adds no rows.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    scanned = scan(unseen_contents(versions, ledger, version), rules)
    scanned.withColumn("rules_version", F.lit(version)).write.mode("errorifexists").parquet(folder)
    added = spark.read.parquet(folder)
    return added if ledger is None else ledger.select(added.columns).unionByName(added)


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every version with ``content_id`` and the ``spans`` of its content (empty if clean).

    The text column is dropped, columns named like the added ones are replaced,
    and all others stay.
    """
    paths = versions.drop("spans").withColumn("content_id", content_id()).drop("text")
    dirty = ledger.where((F.col("rules_version") == rules_version(rules)) & (F.size("spans") > 0)) \
        .select("content_id", "spans")
    return paths.join(dirty, "content_id", "left").withColumn("spans", F.coalesce("spans", F.expr(
        "cast(array() as array<struct<start:bigint,rule:int,kind:string,end:bigint>>)")))
