"""Landed API response pages: latest copies, record scan, shape checks, filters.

A page is identified by ``(repo_owner, repo_name, entity, parent_number,
page)``; when it landed more than once only the copy with the latest
``fetched_at`` counts. Bodies are parsed once into Spark's VARIANT type;
records keep their page coordinates so "API order" (page, then position)
survives every later step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ["repo_owner", "repo_name", "entity", "parent_number", "page"]
PATH = ["repo_owner", "repo_name"]
ENTITIES = ("meta", "commits", "pulls", "reviews", "issues", "comments", "contributors")


def latest_pages(api_pages: DataFrame) -> DataFrame:
    """Only the latest copy of each page; NULL parent numbers group together.

    Ties in ``fetched_at`` are broken by the body text, so the choice does
    not depend on arrival order.
    """
    latest = api_pages.groupBy(*PAGE_KEY).agg(F.max(F.struct("fetched_at", "body")).alias("_l"))
    return latest.select(*PAGE_KEY, F.col("_l.fetched_at").alias("fetched_at"), F.col("_l.body").alias("body"))


def _starts_with(body: Column, char: str) -> Column:
    return body.rlike("^[ \\t\\n\\r]*\\" + char)


def classified_pages(api_pages: DataFrame) -> DataFrame:
    """Latest pages with the parsed body and a ``reason`` when its shape is wrong."""
    # The parser stops behind the first value. In an array with the body's hash at its end, only a
    # body that is exactly one value leaves two elements with the hash as the second.
    mark = F.md5("body")
    framed = F.concat(F.lit("["), "body", F.lit(',"'), mark, F.lit('"]'))
    parsed = F.try_variant_get(F.try_parse_json(framed), "$", "array<variant>")
    whole = (F.size(parsed) == 2) & (F.try_variant_get(F.get(parsed, F.lit(1)), "$", "string") == mark)
    pages = latest_pages(api_pages).withColumn("v", F.when(whole, F.get(parsed, F.lit(0))))
    is_meta = F.col("entity") == "meta"
    reason = (F.when(F.col("v").isNull(), "unparseable")
              .when(is_meta & ~_starts_with(F.col("body"), "{"), "not_object")
              .when(~is_meta & ~_starts_with(F.col("body"), "["), "not_array"))
    return pages.withColumn("reason", reason)


def invalid_page_report(api_pages: DataFrame) -> DataFrame:
    """Latest page copies whose body is not the expected JSON shape, to refetch."""
    bad = classified_pages(api_pages).where(F.col("reason").isNotNull())
    return bad.select(*PAGE_KEY, "fetched_at", "reason")


def page_records(api_pages: DataFrame) -> DataFrame:
    """One row per record of every well-shaped latest page.

    ``elem`` is the record as a VARIANT (NULL for a JSON null element) and
    ``is_object`` tells whether it is a JSON object. A meta body is one
    record at position 0.
    """
    good = classified_pages(api_pages).where(F.col("reason").isNull())
    meta = good.where(F.col("entity") == "meta").select(
        *PAGE_KEY, "fetched_at", F.lit(0).alias("position"), F.col("v").alias("elem"))
    arrays = good.where(F.col("entity") != "meta").select(
        *PAGE_KEY, "fetched_at", F.posexplode(F.variant_get("v", "$", "array<variant>")).alias("position", "elem"))
    recs = meta.unionByName(arrays)
    is_null = F.is_variant_null("elem")
    return recs.select(
        *PAGE_KEY, "fetched_at", F.col("position").cast("int"),
        F.when(is_null, F.lit(None).cast("variant")).otherwise(F.col("elem")).alias("elem"),
        F.when(is_null, F.lit(None).cast("string")).otherwise(F.to_json("elem")).alias("record"),
        F.coalesce(_starts_with(F.to_json("elem"), "{") & ~is_null, F.lit(False)).alias("is_object"))


def as_records(pages_or_records: DataFrame) -> DataFrame:
    """Accept either raw landed pages or the output of ``page_records``.

    A job that runs several record-level operators parses the pages once,
    checkpoints the records and passes them to each operator.
    """
    if "elem" in pages_or_records.columns:
        return pages_or_records
    return page_records(pages_or_records)


def scan_api_pages(api_pages: DataFrame) -> DataFrame:
    """Records of the latest pages with their coordinates, as JSON text."""
    return as_records(api_pages).select(*PAGE_KEY, "position", "record")


def entity_records(api_pages: DataFrame, entity: str, objects_only: bool = True) -> DataFrame:
    recs = as_records(api_pages).where(F.col("entity") == entity)
    if objects_only:
        recs = recs.where(F.col("is_object"))
    return recs


# ---------------------------------------------------------------- field access

def vtext(path: str, elem: str = "elem") -> Column:
    """Text at ``path``: strings as they are, other scalars as their JSON text, absent or null as NULL."""
    return F.try_variant_get(F.col(elem), path, "string")


def vstring_only(path: str, elem: str = "elem") -> Column:
    """Text at ``path`` only when it is a JSON string."""
    v = F.try_variant_get(F.col(elem), path, "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def vlong(path: str, elem: str = "elem") -> Column:
    return F.try_variant_get(F.col(elem), path, "bigint")


def vinteger_only(path: str, elem: Column | str = "elem") -> Column:
    """Integer at ``path`` only when it is a JSON integer."""
    v = F.try_variant_get(elem, path, "variant")
    return F.when(F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.variant_get(v, "$", "bigint"))


def vtime(path: str, elem: str = "elem") -> Column:
    """ISO 8601 time at ``path`` as a UTC timestamp; NULL when absent or unparseable."""
    return parsed_time(vstring_only(path, elem))


def parsed_time(text: Column) -> Column:
    """ISO 8601 text as a UTC timestamp; NULL unless it starts with a full date."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(text))


def vhas_key(key: str, elem: Column | str = "elem") -> Column:
    """The object has a top-level key ``key``, whatever its value (JSON null included)."""
    return F.try_variant_get(elem, f"$.{key}", "variant").isNotNull()


def vpresent(path: str, elem: str = "elem") -> Column:
    """A value other than JSON null is at ``path``."""
    v = F.try_variant_get(F.col(elem), path, "variant")
    return v.isNotNull() & ~F.is_variant_null(v)


def vlabel_names(path: str = "$.labels", elem: str = "elem") -> Column:
    labels = F.coalesce(F.try_variant_get(F.col(elem), path, "array<variant>"),
                        F.array().cast("array<variant>"))
    names = F.transform(labels, lambda lab: F.try_variant_get(lab, "$.name", "string"))
    return F.filter(names, lambda n: n.isNotNull())


# ---------------------------------------------------------------- record-level operators

def scan_filtered(api_pages: DataFrame, since=None, state: str = "all") -> DataFrame:
    """Commit records authored at or after ``since`` and PR or issue records in ``state``.

    Null and non-object elements of those three entities are dropped; other
    entities pass through unchanged.
    """
    recs = as_records(api_pages)
    filtered_entity = F.col("entity").isin("commits", "pulls", "issues")
    keep = ~filtered_entity | F.col("is_object")
    if since is not None:
        from datetime import datetime, timezone
        ts = since if isinstance(since, datetime) else datetime.fromisoformat(str(since))
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=timezone.utc)
        authored = vtime("$.commit.author.date")
        keep = keep & ((F.col("entity") != "commits") | F.coalesce(authored >= F.lit(ts), F.lit(False)))
    if state != "all":
        st = vtext("$.state")
        keep = keep & (~F.col("entity").isin("pulls", "issues") | F.coalesce(st == F.lit(state), F.lit(False)))
    return recs.where(keep).select(*PAGE_KEY, "position", "record")


def true_issue_records(api_pages: DataFrame) -> DataFrame:
    """Issue objects without a top-level ``pull_request`` key."""
    return entity_records(api_pages, "issues").where(~vhas_key("pull_request"))


def exclude_prs_from_issues(api_pages: DataFrame) -> DataFrame:
    return true_issue_records(api_pages).select(*PATH, "page", "position",
                                                vinteger_only("$.number").alias("number"))


def attach_reviews(api_pages: DataFrame) -> DataFrame:
    """Landed review elements per landed pull request, counted raw; 0 when none."""
    pulls = (entity_records(api_pages, "pulls").select(*PATH, vinteger_only("$.number").alias("pr_number"))
             .where(F.col("pr_number").isNotNull()).distinct())
    elements = entity_records(api_pages, "reviews", objects_only=False)
    counts = elements.groupBy(*PATH, F.col("parent_number").alias("pr_number")).agg(
        F.count(F.lit(1)).alias("review_count"))
    return pulls.join(counts, PATH + ["pr_number"], "left").select(
        *PATH, "pr_number", F.coalesce(F.col("review_count"), F.lit(0)).cast("long").alias("review_count"))


def first_issue_response(api_pages: DataFrame) -> DataFrame:
    """Creation time of the first landed comment object of each true issue, in API order."""
    issues = (true_issue_records(api_pages).select(*PATH, vinteger_only("$.number").alias("issue_number"))
              .where(F.col("issue_number").isNotNull()).distinct())
    comments = entity_records(api_pages, "comments").groupBy(
        *PATH, F.col("parent_number").alias("issue_number")).agg(
        F.min_by(vstring_only("$.created_at"), F.struct("page", "position")).alias("_first"))
    return issues.join(comments, PATH + ["issue_number"], "left").select(
        *PATH, "issue_number", parsed_time(F.col("_first")).alias("response_at"))
