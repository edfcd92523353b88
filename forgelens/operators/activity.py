"""Activity over time: spells of work, shifts of the weekly level, and stored daily figures."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens import DEFAULT_AS_OF
from forgelens.functions.exprs import cutoff_ts
from forgelens.operators.contributors import distinct_commits

PERIODS = (7, 30, 90, 365)
SKETCH = 14  # log2 of the buckets of a distinct-count sketch: a standard error below 1 %


def contributor_spells(commits: DataFrame, days: int = 90) -> DataFrame:
    """Stretches of each author's work in a repository without a break of more than ``days`` (1 or more).

    Commits are summed up per day first. As a longer break always lies between two
    days, a window holds one row per active day of an author, not one per commit.
    """
    dated = commits.select("repo_id", "sha", "author_username", "committed_at").where(
        "author_username is not null and committed_at is not null")
    author = ["repo_id", "author_username"]
    active = distinct_commits(dated).groupBy(*author, F.to_date("committed_at").alias("day")).agg(
        F.min("committed_at").alias("first"), F.max("committed_at").alias("last"), F.count("*").alias("n"))
    order = Window.partitionBy(*author).orderBy("day")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begins = F.coalesce(gap > days * 86_400_000_000, F.lit(True)).cast("int")
    numbered = active.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(order).cast("int"))
    return numbered.groupBy(*author, "spell").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("commits"),
        F.count("*").alias("active_days"))


def best_cuts(counts: np.ndarray, least: int) -> list[int]:
    """Where to cut a series into runs of at least ``least`` values with steady levels.

    Minimises the squared deviations from the runs' means plus 2 ln(n) variances per
    run; of equally good ways the one with fewest runs, then with the earliest cut.
    """
    n, counts = len(counts), counts.astype(np.int64)
    sums, squares = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * counts))
    price = 2 * np.log(n) * (n * squares[n] - sums[n] ** 2) / n ** 2
    cost, runs, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[n] = 0.0
    for i in range(n - least, -1, -1):  # best way to cut what starts at i
        ends = np.arange(i + least, n + 1)
        size, total = ends - i, sums[ends] - sums[i]
        found = (size * (squares[ends] - squares[i]) - total * total) / size + price + cost[ends]
        good = np.flatnonzero(found <= found.min() * (1 + 1e-9))
        best = good[np.lexsort((good, runs[ends[good]]))[0]]
        cost[i], runs[i], cut[i] = found[best], runs[ends[best]] + 1, ends[best]
    cuts, at = [], cut[0]
    while 0 < at < n:
        cuts.append(int(at))
        at = cut[at]
    return cuts


def activity_shifts(repositories: DataFrame, commits: DataFrame, as_of=DEFAULT_AS_OF, min_weeks: int = 12) -> DataFrame:
    """Weeks in which a repository's weekly commits settled at a new level, with the level before and after.

    Weeks start on Monday and run from the first commit since the repository's
    creation to the last full week before ``as_of``. Only weekly counts, not commits,
    are brought together per repository.
    """
    end = F.date_trunc("week", cutoff_ts(as_of, 0))
    dated = distinct_commits(commits.select("repo_id", "sha", "committed_at").where(F.col("committed_at") < end))
    since = repositories.select("repo_id", "created_at")
    weekly = dated.join(since, "repo_id").where("committed_at >= created_at").groupBy(
        "repo_id", F.to_date(F.date_trunc("week", "committed_at")).alias("week")).agg(F.count("*").alias("n")) \
        .withColumn("after", F.datediff(F.to_date(end), "week") / 7)

    def find(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["after"].max())
        counts = np.zeros(size, dtype=np.int64)
        counts[size - rows["after"].astype(int)] = rows["n"]
        edges = [0, *best_cuts(counts, min_weeks), size] if size >= 2 * min_weeks else [0, size]
        levels = [counts[a:b].mean() for a, b in zip(edges, edges[1:], strict=False)]
        start = pd.Timestamp(rows["week"].min())
        weeks = pd.Series([(start + pd.Timedelta(weeks=e)).date() for e in edges[1:-1]], dtype=object)
        return pd.DataFrame({"repo_id": group[0], "week_start": weeks, "level_before": levels[:-1], "level_after": levels[1:]})

    return weekly.groupBy("repo_id").applyInPandas(
        find, "repo_id bigint, week_start date, level_before double, level_after double")


def daily_activity(commits: DataFrame, pull_requests: DataFrame, issues: DataFrame) -> DataFrame:
    """Figures per repository and UTC day; ``authors`` is a sketch that can be merged over days."""
    rows = distinct_commits(commits.select("repo_id", "sha", "committed_at", "author_username", "additions", "deletions"))
    of_commits = rows.where("committed_at is not null").groupBy("repo_id", F.to_date("committed_at").alias("day")).agg(
        F.count("*").alias("commits"), F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions"),
        F.hll_sketch_agg("author_username", F.lit(SKETCH)).alias("authors"))
    others = [t.groupBy("repo_id", F.to_date("created_at").alias("day")).agg(F.count("*").alias(name))
              for name, t in (("pull_requests", pull_requests), ("issues", issues))]
    return reduce(lambda a, b: a.join(b, ["repo_id", "day"], "full"), [of_commits, *others])


def period_activity(daily: DataFrame, repositories: DataFrame, as_of=DEFAULT_AS_OF, periods=PERIODS) -> DataFrame:
    """Activity per repository over the last ``periods`` days before ``as_of``, from the daily figures alone."""
    end = F.to_date(cutoff_ts(as_of, 0))
    age = F.datediff(end, "day")
    recent = daily.where((age > 0) & (age <= max(periods))).withColumn("age", age)
    spread = recent.withColumn("days", F.explode(F.filter(F.array(*[F.lit(int(p)) for p in periods]), lambda p: p >= F.col("age"))))
    sums = ("commits", "additions", "deletions", "pull_requests", "issues")
    found = spread.groupBy("repo_id", "days").agg(*[F.sum(c).alias(c) for c in sums],
                                                  F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"))
    every = repositories.select("repo_id", F.explode(F.array(*[F.lit(int(p)) for p in periods])).alias("days"))
    return every.join(found, ["repo_id", "days"], "left").select(
        "repo_id", "days", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*sums, "authors")])
