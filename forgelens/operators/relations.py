"""Groups found by following links: names of one person, repositories of one origin."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.components import connected_components
from forgelens.session import materialized


def _groups(links: DataFrame) -> DataFrame:
    """``(node, root, size)`` of every linked node; the root is its group's smallest."""
    roots = connected_components(links)
    return roots.join(roots.groupBy("root").agg(F.count("*").alias("size")), "root").select("node", "root", "size")


def contributor_identities(commits: DataFrame, max_names: int = 5) -> DataFrame:
    """The person behind every author name: names that share an e-mail address belong together.

    An address under more than ``max_names`` names is a placeholder and links
    nobody. Addresses are compared without outer white space and ASCII case.
    A person is called by the smallest of their names; ``commits`` counts those
    under each single name.
    """
    address = F.translate(F.regexp_replace("author_email", r"(?U)^\s+|\s+$", ""), ascii_uppercase, ascii_lowercase)
    named = commits.where(F.col("author_username") != "")
    used = materialized(commits.sparkSession, named.select("author_username", address.alias("address"))
                        .where("address <> ''").distinct())
    shared = used.groupBy("address").agg(F.min("author_username").alias("b"), F.count("*").alias("names")) \
        .where(F.col("names").between(2, max_names))
    people = _groups(used.join(shared, "address").select(F.col("author_username").alias("a"), "b"))
    counts = named.select("author_username", "repo_id", "sha").distinct() \
        .groupBy("author_username").agg(F.count("*").alias("commits"))
    return counts.join(people, F.col("author_username") == F.col("node"), "left").select(
        "author_username", F.coalesce("root", "author_username").alias("person"),
        F.coalesce("size", F.lit(1)).cast("long").alias("name_count"), "commits")


def fork_families(repositories: DataFrame, commits: DataFrame) -> DataFrame:
    """Repositories that share commits, directly or through others, and how much each one shares.

    Each shared commit links its holders to the smallest of them, so a commit
    that thousands of forks hold gives one link per fork, not one per pair.
    """
    known = repositories.select("repo_id").distinct()
    held = materialized(commits.sparkSession, commits.where("sha <> ''").select("repo_id", "sha").distinct()
                        .join(known, "repo_id", "left_semi"))
    shared = held.groupBy("sha").agg(F.min("repo_id").alias("b"), F.count("*").alias("holders")).where("holders > 1")
    overlaps = materialized(commits.sparkSession, held.join(shared, "sha").groupBy(F.col("repo_id").alias("a"), "b")
                            .agg(F.count("*").alias("n")))
    totals = held.groupBy("repo_id").agg(F.count("*").alias("commits"))
    parts = overlaps.groupBy(F.col("a").alias("repo_id")).agg(F.sum("n").alias("shared_commits"))
    families = _groups(overlaps).withColumnRenamed("node", "repo_id")
    return known.join(totals, "repo_id", "left").join(parts, "repo_id", "left").join(families, "repo_id", "left").select(
        "repo_id", F.coalesce("root", "repo_id").alias("family_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("family_size"),
        F.coalesce("commits", F.lit(0)).cast("long").alias("commits"),
        F.coalesce("shared_commits", F.lit(0)).cast("long").alias("shared_commits"))
