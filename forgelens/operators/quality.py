"""Store hygiene: collapse reloaded review copies and report orphaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEW_COLUMNS = ["repo_id", "pr_number", "reviewer_username", "state", "submitted_at"]


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct review event with the number of stored copies.

    Grouping treats NULL as equal to NULL, and the count combines map-side,
    so a review repeated on many reloads costs one row per task.
    """
    return reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def orphan_rows_report(repositories: DataFrame, commits: DataFrame, contributors: DataFrame,
                       prs: DataFrame, issues: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows whose parent row is missing, counted per table and repository.

    Every row counts, repeats included. Rows are first counted per parent key
    (combined map-side), and only those counts are anti-joined to the parent
    keys, so a repository holding a third of a table adds one row to the
    join, not a third of the table. Reviews need a pull request with the
    same number.
    """
    repo_ids = repositories.select("repo_id").distinct()
    parts = []
    for name, df in (("commits", commits), ("contributors", contributors), ("pull_requests", prs),
                     ("issues", issues)):
        counts = df.groupBy("repo_id").agg(F.count(F.lit(1)).alias("orphan_rows"))
        parts.append(counts.join(repo_ids, "repo_id", "left_anti")
                     .select(F.lit(name).alias("table_name"), "repo_id", "orphan_rows"))
    pr_keys = prs.select("repo_id", "pr_number").distinct()
    review_counts = reviews.groupBy("repo_id", "pr_number").agg(F.count(F.lit(1)).alias("n"))
    missing = review_counts.join(pr_keys, ["repo_id", "pr_number"], "left_anti")
    parts.append(missing.groupBy("repo_id").agg(F.sum("n").alias("orphan_rows"))
                 .select(F.lit("reviews").alias("table_name"), "repo_id", "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "repo_id", F.col("orphan_rows").cast("long"))
