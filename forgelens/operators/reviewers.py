"""Standing of reviewers: PageRank over the graph of who reviews whose pull requests."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.session import output_dir

DAMPING = 0.85
STEPS = 5  # steps between two mixes


def reviewed_pairs(pull_requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(author, reviewer, prs)``: distinct pull requests by the author that the reviewer reviewed."""
    known = pull_requests.where("author_username <> ''").select("repo_id", "pr_number", F.col("author_username").alias("author"))
    seen = reviews.where("reviewer_username <> ''").select("repo_id", "pr_number", F.col("reviewer_username").alias("reviewer")).distinct()
    return seen.join(known, ["repo_id", "pr_number"]).where("author <> reviewer").groupBy("author", "reviewer").agg(F.count("*").alias("prs"))


def best_mix(products: np.ndarray) -> np.ndarray:
    """Factors with a sum of 1 that make the mix of some vectors shortest, from the vectors' inner products."""
    size = np.sqrt(np.maximum(np.diag(products), 1e-300))
    # The small addition keeps the equations solvable if the vectors depend on each other.
    factors = np.linalg.solve(products / np.outer(size, size) + 1e-14 * np.eye(len(size)), 1 / size) / size
    return factors / factors.sum()


def reviewer_rank(pull_requests: DataFrame, reviews: DataFrame, precision: float = 5e-7) -> DataFrame:
    """``score``, ``reviewed_prs`` and ``authors`` of everyone who reviewed somebody else's pull request.

    An author passes their standing to their reviewers in proportion to the pull requests
    reviewed; those whom nobody reviewed pass it to everybody. Passing to everybody only
    scales all scores alike, so it is left out and the scores are scaled to a sum of 1
    at the end. After every ``STEPS`` steps the scores are mixed so that the next step
    changes them least (reduced rank extrapolation), which saves most of the steps.
    Each score is within a relative ``precision`` or so of the exact one.
    """
    spark, names = reviews.sparkSession, count()
    folder = output_dir(spark, "reviewer_rank")

    def stored(df: DataFrame) -> DataFrame:
        """The rows from files, of which small tables get few; a cached table keeps all shuffle partitions."""
        path = f"{folder}/{next(names)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    pairs = stored(reviewed_pairs(pull_requests, reviews))
    people = stored(pairs.select(F.explode(F.array("author", "reviewer")).alias("person")).distinct()
                          .withColumn("id", F.monotonically_increasing_id()))
    totals = pairs.groupBy("author").agg(F.sum("prs").alias("total"))
    shares = stored(pairs.join(totals, "author").join(people.toDF("author", "giver"), "author")
                          .join(people.toDF("reviewer", "id"), "reviewer")
                          .select("giver", "id", (DAMPING * F.col("prs") / F.col("total")).alias("share")))
    # The latest scores come first, those of earlier steps behind them. Merge joins keep
    # the many steps from sending the scores through the driver each time.
    scores, left = people.select("id", F.array(F.lit(1.0)).alias("s")), float("inf")
    while left > precision:
        for _ in range(STEPS):
            passed = shares.join(scores.select(F.col("id").alias("giver"), F.col("s")[0].alias("score")).hint("merge"), "giver") \
                .groupBy("id").agg(F.sum(F.col("share") * F.col("score")).alias("got"))
            scores = stored(scores.join(passed.hint("merge"), "id", "left").select(
                "id", F.concat(F.array(1 + F.coalesce("got", F.lit(0.0))), "s").alias("s")))
        moved = [F.col("s")[i] - F.col("s")[i + 1] for i in range(STEPS)]
        # Every exact score is at least 1, so what later steps add to one is at most this share of it.
        found = scores.agg(F.max(F.abs(moved[0])), *[F.sum(x * y / F.greatest(F.col("s")[0], F.lit(1.0))) for x in moved for y in moved]).first()
        left = found[0] or 0.0
        if left > precision:
            mix = best_mix(np.array(found[1:]).reshape(STEPS, STEPS))
            scores = scores.select("id", F.array(sum(float(m) * F.col("s")[i] for i, m in enumerate(mix))).alias("s"))
    scores = people.join(scores, "id").select("person", F.col("s")[0].alias("score"))
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    work = pairs.groupBy(F.col("reviewer").alias("person")).agg(F.sum("prs").alias("reviewed_prs"), F.count("*").alias("authors"))
    return work.join(scores, "person").select(F.col("person").alias("reviewer_username"), (F.col("score") / total).alias("score"),
                                              "reviewed_prs", "authors")
