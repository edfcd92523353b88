"""Loading: stable repository ids, keyed upserts, idempotent appends, and the
full ingest that publishes all six tables as one new snapshot.

Parquet has no MERGE, so an upsert is "stored rows whose key is not in the
batch" (a left anti join) plus the batch, written to a new folder. Nothing is
overwritten in place: a snapshot becomes visible only through the pointer
file written after all six tables succeeded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.operators import normalize as N
from forgelens.sources.api_pages import PATH
from forgelens.sources.tables import SCHEMAS

REVIEW_KEY = ["pr_number", "reviewer_username", "state", "submitted_at"]


def _mint(full_name: Column, salt: str) -> Column:
    return F.xxhash64(F.lit(salt), full_name)


def resolve_keys(repositories: DataFrame, normalized_repositories: DataFrame) -> DataFrame:
    """One stable 64-bit id per distinct full_name, stored ids kept.

    New ids are a 64-bit hash of the full_name, so reruns give the same id.
    A hash that meets a stored id or another new name's hash is replaced by a
    second, differently seeded hash of the same name.
    """
    stored = repositories.select("full_name", "repo_id").where(F.col("full_name").isNotNull()) \
        .groupBy("full_name").agg(F.min("repo_id").alias("repo_id"))
    landed = normalized_repositories.select("full_name").distinct()
    new = landed.join(stored, "full_name", "left_anti").withColumn("_id", _mint(F.col("full_name"), "repo"))
    taken = stored.select(F.col("repo_id").alias("_id")).distinct().withColumn("_taken", F.lit(True))
    new = new.join(taken, "_id", "left").withColumn(
        "_dup", F.count(F.lit(1)).over(Window.partitionBy("_id")) > 1)
    new_ids = new.select("full_name", F.when(F.col("_taken").isNotNull() | F.col("_dup"),
                                             _mint(F.col("full_name"), "repo-alternate"))
                         .otherwise(F.col("_id")).alias("repo_id"))
    return (stored.select("full_name", "repo_id", F.lit(False).alias("is_new"))
            .unionByName(new_ids.select("full_name", "repo_id", F.lit(True).alias("is_new"))))


def upsert(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is absent from the batch, plus every batch row.

    The batch must already hold one row per key; it replaces stored rows in
    every column, NULLs included. An empty batch returns the stored rows.
    """
    cols = stored.columns
    kept = stored.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.select(*cols).unionByName(batch.select(*cols))


def last_per_key(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one that is last by ``order``."""
    values = [c for c in batch.columns if c not in keys]
    picked = batch.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def append_distinct(stored: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Add each distinct batch row unless an equal row (NULL equal to NULL) is stored.

    Stored rows are reduced to distinct values (combined map-side) before the
    anti join, so a row repeated by many earlier reloads is shuffled once per
    task, not once per copy. Every stored row, repeats included, is kept.
    """
    fresh = batch.select(*columns).distinct()
    seen = stored.select(*columns).distinct()
    cond = reduce(lambda a, b: a & b, [fresh[c].eqNullSafe(seen[c]) for c in columns])
    new_rows = fresh.join(seen, cond, "left_anti")
    return stored.select(*columns).unionByName(new_rows)


def contributor_commit_span(contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """First and last commit time of each contributor, always recomputed from commits."""
    spans = (commits.where(F.col("committed_at").isNotNull())
             .groupBy("repo_id", F.col("author_username").alias("username"))
             .agg(F.min("committed_at").alias("first_commit_at"), F.max("committed_at").alias("last_commit_at")))
    return contributors.drop("first_commit_at", "last_commit_at").join(spans, ["repo_id", "username"], "left") \
        .select("repo_id", "username", "avatar_url", "total_commits", "first_commit_at", "last_commit_at")


def with_full_name(df: DataFrame, repositories: DataFrame) -> DataFrame:
    return df.join(repositories.select("repo_id", "full_name"), "repo_id", "left")


def batch_with_full_name(batch: DataFrame, normalized_repositories: DataFrame) -> DataFrame:
    """Attach the full_name of each batch row's path; paths without metadata drop out."""
    return batch.join(normalized_repositories.select(*PATH, "full_name"), PATH)


def upsert_pull_requests(stored_prs: DataFrame, repositories: DataFrame, api_pages: DataFrame,
                         keep_ids: bool = False) -> DataFrame:
    """The pull-request table keyed by (full_name, pr_number) after merging the landed batch.

    With ``keep_ids`` stored rows keep their ``repo_id``, which is NULL in landed ones.
    """
    repos = N.normalize_repositories(api_pages)
    batch = batch_with_full_name(N.normalize_pull_requests(api_pages, keep_order=True), repos)
    batch = last_per_key(batch.drop(*PATH), ["full_name", "pr_number"], ["page", "position"]) \
        .drop("page", "position")
    stored = with_full_name(stored_prs, repositories)
    if keep_ids:
        batch = batch.withColumn("repo_id", F.lit(None).cast("bigint"))
    else:
        stored = stored.drop("repo_id")
    cols = ["full_name"] + [c for c in stored.columns if c != "full_name"]
    return upsert(stored.select(*cols), batch, ["full_name", "pr_number"])


def append_reviews(stored_reviews: DataFrame, repositories: DataFrame, api_pages: DataFrame) -> DataFrame:
    repos = N.normalize_repositories(api_pages)
    batch = batch_with_full_name(N.normalize_reviews(api_pages), repos)
    stored = with_full_name(stored_reviews, repositories)
    return append_distinct(stored, batch, ["full_name"] + REVIEW_KEY)


# ---------------------------------------------------------------- full ingest

TABLE_KEYS = {
    "commits": ["repo_id", "sha"],
    "contributors": ["repo_id", "username"],
    "pull_requests": ["repo_id", "pr_number"],
    "issues": ["repo_id", "issue_number"],
}
REPORTED = ("commits", "contributors", "pull_requests", "reviews", "issues")


def ingest(stored: dict[str, DataFrame], api_pages: DataFrame, synced_at=None,
           materialize=None) -> tuple[dict, DataFrame]:
    """New contents of the six tables and the load report.

    ``stored`` maps table names to the current tables. Every path with a
    metadata object is loaded; its children take the repository id resolved
    by full_name. Rows of other repositories are left as they are.
    ``materialize`` (for example a checkpoint) is applied once to each
    normalised batch, which several tables and the report reuse.
    """
    keep = materialize or (lambda df: df)
    repos_batch = keep(N.normalize_repositories(api_pages, synced_at))
    keys = resolve_keys(stored["repositories"], repos_batch)
    path_ids = repos_batch.select(*PATH, "full_name").join(keys.select("full_name", "repo_id"), "full_name")

    def attach(batch: DataFrame) -> DataFrame:
        return batch.join(path_ids.select(*PATH, "full_name", "repo_id"), PATH)

    # repositories: upsert by full_name; several paths naming one full_name keep the last path
    repo_rows = last_per_key(repos_batch.join(keys.select("full_name", "repo_id"), "full_name"),
                             ["full_name"], ["repo_owner", "repo_name"])
    repo_cols = SCHEMAS["repositories"].fieldNames()
    new_tables = {"repositories": upsert(stored["repositories"].select(*repo_cols),
                                         repo_rows.select(*repo_cols), ["full_name"])}

    landed_prs = keep(N.normalize_pull_requests(api_pages, keep_order=True))
    batches = {
        "commits": keep(attach(N.normalize_commits(api_pages, keep_order=True))),
        "contributors": keep(attach(N.normalize_contributors(api_pages, keep_order=True))),
        "pull_requests": attach(landed_prs),
        "issues": keep(attach(N.normalize_issues(api_pages, keep_order=True))),
    }
    order = ["repo_owner", "repo_name", "page", "position"]
    for name, key in TABLE_KEYS.items():
        cols = SCHEMAS[name].fieldNames()
        batch = batches[name]
        if name == "contributors":
            batch = batch.withColumn("first_commit_at", F.lit(None).cast("timestamp")) \
                .withColumn("last_commit_at", F.lit(None).cast("timestamp"))
        reduced = last_per_key(batch.select(*cols, *order), key, order).select(*cols)
        new_tables[name] = upsert(stored[name].select(*cols), reduced, key)

    review_batch = keep(attach(N.normalize_reviews(api_pages, landed_prs)))
    review_cols = SCHEMAS["reviews"].fieldNames()
    new_tables["reviews"] = append_distinct(stored["reviews"].select(*review_cols), review_batch, review_cols)

    # first and last commit times of every contributor of a loaded repository
    loaded_ids = path_ids.select("repo_id").distinct()
    contributors = new_tables["contributors"]
    loaded = contributors.join(loaded_ids, "repo_id", "left_semi")
    others = contributors.join(loaded_ids, "repo_id", "left_anti")
    recomputed = contributor_commit_span(loaded, new_tables["commits"].join(loaded_ids, "repo_id", "left_semi"))
    new_tables["contributors"] = others.unionByName(recomputed.select(*SCHEMAS["contributors"].fieldNames()))

    counts = []
    for name, batch in (("commits", batches["commits"]), ("contributors", batches["contributors"]),
                        ("pull_requests", batches["pull_requests"]), ("reviews", review_batch),
                        ("issues", batches["issues"])):
        counts.append(batch.groupBy("full_name").agg(F.count(F.lit(1)).alias("rows_loaded"))
                      .select("full_name", F.lit(name).alias("table_name"), "rows_loaded"))
    report = reduce(DataFrame.unionByName, counts)
    return new_tables, report
