"""Which repositories contributors are likely to join next, learned from who works where.

Two repositories are near each other if people join one soon before or after the other.
A repository's score for a person adds up its nearness to all those they know; the
number of people who know it ranks what is near to none of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.functions.ranking import global_row_number
from forgelens.session import materialized

UNIT = 1_000_000_000  # scores are added up as whole billionths, so their sums don't depend on the order
HEAD = 1_000          # ranks of popular repositories that are sent to every task


def known_repositories(repositories: DataFrame, commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """``(person, repo_id, joined_at)``: the time of their first dated commit or pull request there, if any.

    Names are compared exactly; NULL, empty ones and those ending in ``[bot]`` are left out.
    """
    rows = commits.select(F.col("author_username").alias("person"), "repo_id", F.col("committed_at").alias("at")).unionByName(
        pull_requests.select(F.col("author_username").alias("person"), "repo_id", F.col("created_at").alias("at")))
    people = rows.where((F.col("person") != "") & ~F.col("person").endswith("[bot]"))
    return people.groupBy("person", "repo_id").agg(F.min("at").alias("joined_at")) \
        .join(repositories.select("repo_id").distinct(), "repo_id", "left_semi")


def popularity(known: DataFrame, repositories: DataFrame) -> DataFrame:
    """``(repo_id, people, place)`` of every repository; place 1 is known by most people, ties by the smaller id."""
    counts = known.groupBy("repo_id").agg(F.count("*").alias("people"))
    every = repositories.select("repo_id").distinct().join(counts, "repo_id", "left").select(
        "repo_id", F.coalesce("people", F.lit(0)).alias("people"))
    return materialized(known.sparkSession, global_row_number(every, [F.desc("people"), F.col("repo_id")], "place"))


def near_repositories(known: DataFrame, popular: DataFrame, reach: int = 30, neighbours: int = 200) -> DataFrame:
    """``(repo_id, other_id, nearness)``: the share of a repository's people who joined the other close to it.

    Close means at most ``reach`` repositories earlier or later, so somebody who knows
    thousands adds ``reach`` pairs for each, not all pairs. Each repository keeps its
    ``neighbours`` nearest ones.
    """
    later = Window.partitionBy("person").orderBy(F.asc_nulls_first("joined_at"), "repo_id").rowsBetween(1, reach)
    joined = known.select(F.col("repo_id").alias("a"), F.collect_list("repo_id").over(later).alias("next"))
    pairs = joined.select("a", F.explode("next").alias("b"))
    counted = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).groupBy("a", "b").agg(F.count("*").alias("n"))
    both = counted.select(F.col("a").alias("repo_id"), F.col("b").alias("other_id"), "n").unionByName(
        counted.select(F.col("b").alias("repo_id"), F.col("a").alias("other_id"), "n"))
    order = Window.partitionBy("repo_id").orderBy(F.desc("n"), "other_id")
    nearest = both.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= neighbours)
    return nearest.join(popular.select("repo_id", "people"), "repo_id").select(
        "repo_id", "other_id", F.floor(F.col("n") * UNIT / F.col("people")).alias("nearness"))


def most_popular_unknown(known: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """``(person, repo_id)``: at least the ``k`` most popular repositories that each person doesn't know, if there are as many."""
    wanted = known.groupBy("person").agg(F.count("*").alias("n")).select(
        "person", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place"))
    places = popular.select("place", "repo_id")
    head = wanted.where(F.col("place") <= HEAD).join(F.broadcast(places.where(F.col("place") <= HEAD)), "place")
    rest = wanted.where(F.col("place") > HEAD).join(places.where(F.col("place") > HEAD), "place")
    return head.unionByName(rest).select("person", "repo_id").join(known, ["person", "repo_id"], "left_anti")


def _ranked(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("person").orderBy(F.desc("score"), "repo_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def recommend(known: DataFrame, repositories: DataFrame, k: int = 10) -> DataFrame:
    """``(person, rank, repo_id, score)``: the ``k`` best repositories that each person doesn't know yet.

    All repositories take part: one that is near to none that the person knows scores by
    its number of people alone, which counts for less than any nearness.
    """
    popular = popularity(known, repositories)
    near = near_repositories(known, popular)
    steps = known.select("person", "repo_id").join(near, "repo_id").groupBy("person", F.col("other_id").alias("repo_id")) \
        .agg(F.sum("nearness").alias("nearness")).join(known, ["person", "repo_id"], "left_anti")
    others = most_popular_unknown(known, popular, k).withColumn("nearness", F.lit(0).cast("long"))
    scores = steps.unionByName(others).groupBy("person", "repo_id").agg(F.max("nearness").alias("nearness"))
    # Nearness counts in billionths; the share of people below that orders what is equally near.
    most = popular.agg(F.max("people")).first()[0] or 0
    scored = scores.join(popular, "repo_id").withColumn("score", F.col("nearness") + F.col("people") / (most + 1))
    return _ranked(scored, k).select("person", "rank", "repo_id", (F.col("score") / UNIT).alias("score"))


def held_out_shares(known: DataFrame, repositories: DataFrame, k: int = 10) -> DataFrame:
    """How often the last repository that somebody joined is among the first ``k``, if learned without it.

    One row per ranking, ``learned`` and ``popularity``: ``pairs`` held out, ``hits`` and their ``share``.
    Everyone who knows two repositories or more is asked about.
    """
    spark = known.sparkSession
    last = known.groupBy("person").agg(F.count("*").alias("n"), F.max(F.struct("joined_at", "repo_id")).alias("last")) \
        .where("n > 1").select("person", F.col("last.repo_id").alias("repo_id"))
    last = materialized(spark, last)
    rest = materialized(spark, known.join(last, ["person", "repo_id"], "left_anti"))
    by_people = most_popular_unknown(rest, (popular := popularity(rest, repositories)), k).join(popular, "repo_id") \
        .withColumn("score", F.col("people"))
    pairs, shares = last.count(), []
    for name, ranking in (("learned", recommend(rest, repositories, k)), ("popularity", _ranked(by_people, k))):
        hits = ranking.select("person", "repo_id").join(last, ["person", "repo_id"], "left_semi")
        shares.append(hits.agg(F.lit(name).alias("ranking"), F.lit(pairs).cast("long").alias("pairs"), F.count("*").alias("hits")))
    return reduce(DataFrame.unionByName, shares).withColumn("share", F.col("hits") / F.nullif(F.col("pairs"), F.lit(0)))
