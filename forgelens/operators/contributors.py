"""Contributor analytics: rankings, weekly activity, cohort retention, bus factor.

A commit is one distinct ``(repo_id, sha)``; exact repeated rows count once.
Deduplication shuffles on ``(repo_id, sha)``, which spreads even a repository
holding a third of all commits evenly over tasks; later aggregations are
partial (map-side) before they shuffle on their keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens import DEFAULT_AS_OF, DEFAULT_DAYS
from forgelens.functions.exprs import cutoff_ts, month_label, ratio_round, spine, week_label


def distinct_commits(commits: DataFrame) -> DataFrame:
    """Collapse repeated rows: rows equal in (repo_id, sha) are copies.

    Callers project the columns they need first; because copies are equal in
    every column, a distinct over that projection is the same as keeping one
    row per (repo_id, sha), and it plans as a hash aggregate keyed on all
    projected columns (no sort, filters on them push below it).
    """
    return commits.distinct()


def window_commits(commits: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Distinct commits authored at or after the window start (no upper bound)."""
    return distinct_commits(commits.where(F.col("committed_at") >= cutoff_ts(as_of, days)))


def top_contributors(commits: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                     n: int = 10) -> DataFrame:
    """Top ``n`` authors per repository by commits in the recent window.

    Ties break by author name in binary order. Commits are first reduced to
    (repository, author, day), so active days need no distinct aggregate.
    """
    recent = window_commits(
        commits.select("repo_id", "sha", "author_username", "committed_at", "additions", "deletions"),
        as_of, days).where(F.col("author_username").isNotNull())
    daily = recent.groupBy("repo_id", "author_username", F.to_date("committed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("additions").alias("a"), F.sum("deletions").alias("d"),
        F.max("committed_at").alias("m"))
    per_author = daily.groupBy("repo_id", "author_username").agg(
        F.sum("c").alias("commit_count"), F.sum("a").alias("additions"),
        F.sum("d").alias("deletions"), F.count(F.lit(1)).alias("active_days"),
        F.max("m").alias("last_active"))
    w = Window.partitionBy("repo_id").orderBy(F.desc("commit_count"), F.asc("author_username"))
    return (per_author.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("repo_id", F.col("rank").cast("int"), "author_username",
                    F.col("commit_count").cast("long"), F.col("additions").cast("long"),
                    F.col("deletions").cast("long"), F.col("active_days").cast("long"),
                    "last_active"))


def contributor_weekly_activity(commits: DataFrame, as_of=DEFAULT_AS_OF,
                                days: int = DEFAULT_DAYS) -> DataFrame:
    """Window commits per repository, Monday-based week and author."""
    recent = window_commits(commits.select("repo_id", "sha", "author_username", "committed_at"),
                            as_of, days).where(F.col("author_username").isNotNull())
    return (recent.groupBy("repo_id", week_label(F.col("committed_at")).alias("week"),
                           "author_username")
            .agg(F.count(F.lit(1)).alias("commit_count")))


def contributor_retention(commits: DataFrame, denominator: str = "cohort") -> DataFrame:
    """Monthly cohort retention of commit authors over all history.

    An author's cohort is the month of their first commit. ``retention_pct``
    divides the cohort members active in a month by the whole cohort.
    ``denominator='active'`` divides by the active members themselves, which
    is always 100.
    """
    months = (commits.where(F.col("committed_at").isNotNull() & F.col("author_username").isNotNull())
              .select("repo_id", "author_username", month_label(F.col("committed_at")).alias("active_month"))
              .distinct())
    with_cohort = months.withColumn(
        "cohort_month", F.min("active_month").over(Window.partitionBy("repo_id", "author_username")))
    cells = with_cohort.groupBy("repo_id", "cohort_month", "active_month").agg(
        F.count(F.lit(1)).alias("active_count"))
    cohort_size = F.max(F.when(F.col("active_month") == F.col("cohort_month"), F.col("active_count"))) \
        .over(Window.partitionBy("repo_id", "cohort_month"))
    out = cells.withColumn("cohort_size", cohort_size)
    den = F.col("cohort_size") if denominator == "cohort" else F.col("active_count")
    return out.select(
        "repo_id", "cohort_month", "active_month", F.col("cohort_size").cast("long"),
        F.col("active_count").cast("long"),
        ratio_round(F.col("active_count") * 100, den, 1).alias("retention_pct"))


def retention_matrix(retention: DataFrame, min_rows: int = 5) -> DataFrame:
    """Long-form cohort-by-month grid with gaps as 0.0.

    Only repositories with more than ``min_rows`` retention rows appear. The
    grid's months are the repository's distinct active months, so every
    cohort gets a row for each of them, months before the cohort included.
    """
    counted = retention.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("repo_id")))
    kept = counted.where(F.col("_rows") > min_rows).select(
        "repo_id", "cohort_month", "active_month", "retention_pct")
    cohorts = kept.select("repo_id", "cohort_month").distinct()
    grid_months = kept.select("repo_id", "active_month").distinct()
    grid = cohorts.join(grid_months, "repo_id")
    return (grid.join(kept, ["repo_id", "cohort_month", "active_month"], "left")
            .select("repo_id", "cohort_month", "active_month",
                    F.coalesce(F.col("retention_pct"), F.lit(0.0)).alias("retention_pct")))


def author_window_counts(commits: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Distinct window commits per repository and author, NULL author kept as a group."""
    recent = window_commits(commits.select("repo_id", "sha", "author_username", "committed_at"),
                            as_of, days)
    return recent.groupBy("repo_id", "author_username").agg(F.count(F.lit(1)).alias("commits"))


def bus_factor_stats(author_counts: DataFrame) -> DataFrame:
    """Bus factor per repository with activity, from per-author window counts.

    ``author_counts`` may hold a NULL-author group: it is left out of the
    shares but counted in ``window_commits``, so one aggregate feeds both.
    Shares are rounded to hundredths of a percent (basis points, as integers)
    before the running sum, so 50.00 is compared exactly. The window over a
    repository holds one row per author, never one per commit.
    """
    named = F.col("author_username").isNotNull()
    w_repo = Window.partitionBy("repo_id")
    w_run = w_repo.orderBy(F.desc("commits"), F.asc("author_username")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    shares = author_counts.withColumn("_total", F.sum(F.when(named, F.col("commits"))).over(w_repo)).withColumn(
        "_bp", F.when(named, F.floor((F.col("commits") * 20000 + F.col("_total")) / (F.col("_total") * 2)))
        .cast("long"))
    running = shares.withColumn("_run", F.sum(F.coalesce(F.col("_bp"), F.lit(0))).over(w_run))
    return running.groupBy("repo_id").agg(
        F.least(F.count_if(named & (F.col("_run") <= 5000)) + 1, F.count("author_username"))
        .cast("long").alias("bus_factor"),
        (F.max("_bp") / F.lit(100.0)).alias("top_contributor_share"),
        F.sum("commits").alias("window_commits"))


def risk_band(bus: F.Column) -> F.Column:
    return F.when(bus <= 2, "high risk").when(bus <= 5, "moderate").otherwise("healthy")


def bus_factor(repositories: DataFrame, commits: DataFrame, as_of=DEFAULT_AS_OF,
               days: int = DEFAULT_DAYS) -> DataFrame:
    """Authors needed to cover half of the recent commits, with top share and risk band."""
    stats = bus_factor_stats(author_window_counts(commits, as_of, days)).drop("window_commits")
    out = spine(repositories, stats, {"bus_factor": 0, "top_contributor_share": 0.0})
    return out.select("repo_id", F.col("bus_factor").cast("long"),
                      F.col("top_contributor_share").cast("double"),
                      risk_band(F.col("bus_factor")).alias("risk"))


def contributor_churn(commits: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quarterly author churn per repository over all history.

    Per repository and UTC quarter with at least one commit by a non-NULL
    author: active authors, authors new in that quarter (first commit ever in
    the repository), authors who return in the following quarter, and the
    churned rest with their share (1 decimal). The quarter holding ``as_of``
    and any later one have no complete following quarter yet, so their
    returning and churned counts are NULL. Authors are reduced to one row per
    (repository, author, quarter) first.
    """
    active = (commits.where(F.col("committed_at").isNotNull() & F.col("author_username").isNotNull())
              .select("repo_id", "author_username",
                      (F.year("committed_at") * 4 + F.quarter("committed_at") - 1).alias("q"))
              .distinct())
    w_author = Window.partitionBy("repo_id", "author_username").orderBy("q")
    flagged = (active.withColumn("_next", F.lead("q").over(w_author))
               .withColumn("_first", F.min("q").over(Window.partitionBy("repo_id", "author_username"))))
    day = date.fromisoformat(str(as_of)[:10])
    current_q = day.year * 4 + (day.month - 1) // 3
    out = flagged.groupBy("repo_id", "q").agg(
        F.count(F.lit(1)).alias("active_authors"),
        F.count_if(F.col("q") == F.col("_first")).alias("new_authors"),
        F.count_if(F.col("_next") == F.col("q") + 1).alias("_returning"))
    open_quarter = F.col("q") >= F.lit(current_q)
    returning = F.when(~open_quarter, F.col("_returning"))
    churned = F.when(~open_quarter, F.col("active_authors") - F.col("_returning"))
    return out.select(
        "repo_id", F.format_string("%04d-Q%d", F.floor(F.col("q") / 4).cast("int"),
                                   (F.pmod(F.col("q"), F.lit(4)) + 1).cast("int")).alias("quarter"),
        F.col("active_authors").cast("long"), F.col("new_authors").cast("long"),
        returning.cast("long").alias("returning_authors"), churned.cast("long").alias("churned_authors"),
        ratio_round(churned * 100, F.col("active_authors"), 1).alias("churn_pct"))
