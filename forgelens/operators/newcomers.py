"""How far newcomers get: a first pull request, a review of it, a second one, reviews of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newcomer_journey(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Newcomers per repository, year and outcome of their first pull request, and the steps they took since.

    A newcomer is an author in a repository; the lowest-numbered pull request
    is the first. ``reviewed`` needs a review of it by somebody else,
    ``returned`` a further pull request, and ``became_reviewers`` a later review
    of a stored pull request that isn't the newcomer's own.

    Repeated reviews are merged before they meet the pull requests, and all that
    follows is spread by repository and person, so one busy repository doesn't
    fill a task.
    """
    newcomers = prs.where(F.col("author_username").isNotNull()).groupBy(
        "repo_id", F.col("author_username").alias("person")).agg(
        F.min(F.struct("pr_number", "created_at", "is_merged", "state")).alias("first"),
        F.max("pr_number").alias("last_number"))

    given = reviews.where(F.col("reviewer_username").isNotNull()).groupBy(
        "repo_id", "pr_number", "reviewer_username").agg(F.max("submitted_at").alias("at"))
    author, reviewer = F.col("author_username"), F.col("reviewer_username")
    between = given.join(prs.select("repo_id", "pr_number", "author_username"), ["repo_id", "pr_number"]) \
        .where(author.isNull() | (author != reviewer))
    received = between.where(author.isNotNull()).select(
        "repo_id", author.alias("person"), "pr_number", F.lit(None).cast("timestamp").alias("at"))
    made = between.select("repo_id", reviewer.alias("person"), F.lit(None).cast("long").alias("pr_number"), "at")
    # The first pull request has the lowest number, so it was reviewed if the lowest reviewed one is it.
    steps = received.unionByName(made).groupBy("repo_id", "person").agg(
        F.min("pr_number").alias("reviewed_number"), F.max("at").alias("last_review"))

    outcome = (F.when(F.col("first.is_merged"), "merged").when(F.col("first.state") == "closed", "rejected")
               .otherwise("open"))
    return newcomers.join(steps, ["repo_id", "person"], "left").groupBy(
        "repo_id", F.year("first.created_at").alias("year"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("newcomers"),
        F.count_if(F.col("reviewed_number") == F.col("first.pr_number")).alias("reviewed"),
        F.count_if(F.col("last_number") > F.col("first.pr_number")).alias("returned"),
        F.count_if(F.col("last_review") > F.col("first.created_at")).alias("became_reviewers"))
