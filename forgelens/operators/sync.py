"""Sync requests: classify typed ``owner/name`` requests and serve them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.operators import load as L
from forgelens.operators import normalize as N
from forgelens.sources.api_pages import PATH

_TRIM = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def repos_to_sync(requests: DataFrame, repositories: DataFrame) -> DataFrame:
    """Each request as invalid, cached (stored, exact case) or new.

    The text is split at the first '/' only; owner and name are trimmed of
    white space. Repeated texts get the same answer.
    """
    text = F.col("request_text")
    valid = text.isNotNull() & text.contains("/")
    slash = F.instr(text, "/")
    owner = F.regexp_replace(F.substring(text, F.lit(1), slash - 1), _TRIM, "")
    name = F.regexp_replace(F.expr("substring(request_text, instr(request_text, '/') + 1)"), _TRIM, "")
    parsed = requests.select("request_id", valid.alias("_valid"),
                             F.when(valid, owner).alias("owner"), F.when(valid, name).alias("name"))
    stored = repositories.select("full_name", "repo_id").groupBy("full_name").agg(F.min("repo_id").alias("_rid"))
    joined = parsed.withColumn("_fn", F.when(F.col("_valid"), F.concat_ws("/", "owner", "name"))) \
        .join(stored, F.col("_fn") == stored["full_name"], "left")
    status = (F.when(~F.col("_valid"), "invalid").when(F.col("_rid").isNotNull(), "cached")
              .otherwise("new"))
    return joined.select("request_id", "owner", "name", status.alias("status"),
                         F.when(status == "cached", F.col("_rid")).alias("repo_id"))


def fetch_work_list(classified: DataFrame) -> DataFrame:
    """Distinct (owner, name) pairs of new requests: what still has to be fetched."""
    return classified.where(F.col("status") == "new").select("owner", "name").distinct()


def requested_pages(requests: DataFrame, repositories: DataFrame, api_pages: DataFrame, synced_at=None,
                    prepare=None) -> tuple[DataFrame, DataFrame]:
    """The answer to each request, and the landed pages of the new repositories that were asked for.

    ``prepare`` may turn the selected pages into parsed records once (for
    example a checkpoint) before the loaders read them.
    """
    classified = repos_to_sync(requests, repositories)
    wanted = fetch_work_list(classified).select(F.col("owner").alias("repo_owner"),
                                                F.col("name").alias("repo_name"))
    pages = api_pages.join(wanted, ["repo_owner", "repo_name"], "left_semi")
    if prepare is not None:
        pages = prepare(pages)
    landed = N.normalize_repositories(pages, synced_at).select("repo_owner", "repo_name", "full_name")
    keys = L.resolve_keys(repositories, landed)
    landed_ids = landed.join(keys, "full_name").select(
        F.col("repo_owner").alias("owner"), F.col("repo_name").alias("name"), F.col("repo_id").alias("_lid"))
    out = classified.join(landed_ids, ["owner", "name"], "left")
    status = (F.when(F.col("status") != "new", F.col("status"))
              .when(F.col("_lid").isNotNull(), "loaded").otherwise("missing"))
    result = out.select(
        "request_id",
        F.when(F.col("status") != "invalid", F.concat_ws("/", "owner", "name")).alias("full_name"),
        status.alias("status"),
        F.when(F.col("status") == "cached", F.col("repo_id"))
        .when(status == "loaded", F.col("_lid")).alias("repo_id"))
    # A repository renamed since may be stored under its new name: it is answered, not reloaded.
    known = landed.join(repositories, "full_name", "left_semi").select(*PATH)
    return result, pages.join(known, PATH, "left_anti")


def sync_requested(requests: DataFrame, stored: dict[str, DataFrame], api_pages: DataFrame, synced_at=None):
    """Serve requests: the per-request result, the new table contents and the load report."""
    result, pages = requested_pages(requests, stored["repositories"], api_pages, synced_at)
    return result, *L.ingest(stored, pages, synced_at)
