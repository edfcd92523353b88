"""Community health: the eight summary signals, beginner issues, weekly trend,
radar axes and the overall verdict.

The summary aggregates each fact table once (one conditional aggregate per
table) and joins the per-repository results on the repositories spine, so a
report over every repository is one plan with one scan per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens import DEFAULT_AS_OF, DEFAULT_DAYS
from forgelens.functions.exprs import ascii_lower, cutoff_ts, ratio_round, week_label
from forgelens.operators.contributors import author_window_counts, bus_factor_stats, distinct_commits
from forgelens.operators.maintainers import coverage_tenths, issue_window_stats, responsiveness_columns
from forgelens.operators.pulls import pr_window_stats

# Label fragments that mark a beginner issue in the health summary's count.
SUMMARY_BEGINNER_PATTERNS = ("good first issue", "beginner", "easy", "help wanted")
# Label fragments for the beginner-issue listing: the same plus the hyphenated spelling.
LISTING_BEGINNER_PATTERNS = ("good first issue", "good-first-issue", "beginner", "easy", "help wanted")


def has_label_like(labels: Column, patterns) -> Column:
    """Some label contains one of ``patterns``, ignoring ASCII letter case."""
    def test(label):
        low = ascii_lower(label)
        cond = None
        for p in patterns:
            c = low.contains(p)
            cond = c if cond is None else cond | c
        return cond
    return F.coalesce(F.exists(labels, test), F.lit(False))


def community_health_summary(repositories: DataFrame, commits: DataFrame, prs: DataFrame,
                             issues: DataFrame, reviews: DataFrame, as_of=DEFAULT_AS_OF,
                             days: int = DEFAULT_DAYS, with_parts: bool = False,
                             extra_issue_counts: dict | None = None) -> DataFrame:
    """Eight health signals per repository for the recent window.

    ``with_parts`` also returns the unrounded parts other reports reuse
    (closed totals, bus-factor share, close rate inputs).
    ``extra_issue_counts`` maps output names to conditions over all issues;
    they are counted in the same pass over the issues table.
    """
    pr_stats = pr_window_stats(prs, as_of, days, reviews=reviews)
    is_open = F.col("state") == "open"
    extra = [F.count_if(cond).alias(name) for name, cond in (extra_issue_counts or {}).items()]
    iss_stats = issue_window_stats(issues, as_of, days, history=[
        F.count_if(is_open).alias("open_issue_count"),
        F.count_if(is_open & has_label_like(F.col("labels"), SUMMARY_BEGINNER_PATTERNS))
        .alias("good_first_issues_count"), *extra])
    bus = bus_factor_stats(author_window_counts(commits, as_of, days))

    base = (repositories.select("repo_id")
            .join(pr_stats, "repo_id", "left").join(iss_stats, "repo_id", "left")
            .join(bus, "repo_id", "left"))

    def z(name):
        return F.coalesce(F.col(name), F.lit(0))

    resp = responsiveness_columns(
        F.col("response_secs"), F.col("answered"),
        coverage_tenths(z("prs"), z("reviewed_flag_prs")),
        F.col("first_review_secs"), F.col("reviewed_prs"))[-1]
    summary = [
        F.coalesce(ratio_round(z("closed_merged") * 100, z("closed_total"), 1), F.lit(0.0)).alias("merge_rate"),
        F.coalesce(ratio_round(z("merge_day_hundredths"), z("merged_timed") * 100, 1), F.lit(0.0))
        .alias("avg_merge_time_days"),
        resp.alias("maintainer_responsiveness"),
        F.coalesce(F.col("bus_factor"), F.lit(0)).cast("long").alias("bus_factor"),
        ratio_round(z("window_commits") * 7, F.lit(int(days)), 1).alias("commit_frequency_per_week"),
        z("good_first_issues_count").cast("long").alias("good_first_issues_count"),
        z("open_issue_count").cast("long").alias("open_issue_count"),
        F.coalesce(ratio_round(z("comment_sum"), z("comment_n"), 1), F.lit(0.0)).alias("pr_comment_avg"),
    ]
    parts = []
    if with_parts:
        parts = [
            F.coalesce(F.col("top_contributor_share"), F.lit(0.0)).cast("double").alias("top_contributor_share"),
            z("closed_total").cast("long").alias("closed_prs"),
            F.coalesce(F.try_divide(z("closed_merged") * F.lit(100.0), z("closed_total")), F.lit(0.0))
            .cast("double").alias("unrounded_merge_rate"),
            F.coalesce(F.try_divide(z("closed") * F.lit(100.0), z("issues")), F.lit(0.0))
            .cast("double").alias("close_rate"),
        ]
    extra_cols = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in (extra_issue_counts or {})]
    return base.select("repo_id", *summary, *parts, *extra_cols)


def good_first_issues(issues: DataFrame, limit: int = 20) -> DataFrame:
    """Newest open beginner-labelled issues per repository, up to ``limit``."""
    cand = issues.where((F.col("state") == "open")
                        & has_label_like(F.col("labels"), LISTING_BEGINNER_PATTERNS))
    w = Window.partitionBy("repo_id").orderBy(F.col("created_at").desc_nulls_last(),
                                              F.col("issue_number").desc())
    return (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
            .select("repo_id", F.col("rank").cast("int"), "issue_number", "title", "created_at",
                    "comment_count", "labels"))


def weekly_activity(commits: DataFrame, prs: DataFrame, issues: DataFrame, as_of=DEFAULT_AS_OF,
                    weeks: int = 12, all_weeks: bool = False) -> DataFrame:
    """Commits, pull requests and issues per Monday-based week since the cutoff.

    The three sources are tagged, unioned and counted in one aggregation. By
    default only weeks with a commit are kept; ``all_weeks`` keeps every week
    with any activity.
    """
    cut = cutoff_ts(as_of, 7 * int(weeks))
    c = distinct_commits(commits.select("repo_id", "sha", "committed_at")
                         .where(F.col("committed_at") >= cut)).select(
        "repo_id", week_label(F.col("committed_at")).alias("week"), F.lit(1).alias("c"),
        F.lit(0).alias("p"), F.lit(0).alias("i"))
    p = prs.where(F.col("created_at") >= cut).select(
        "repo_id", week_label(F.col("created_at")).alias("week"), F.lit(0).alias("c"),
        F.lit(1).alias("p"), F.lit(0).alias("i"))
    i = issues.where(F.col("created_at") >= cut).select(
        "repo_id", week_label(F.col("created_at")).alias("week"), F.lit(0).alias("c"),
        F.lit(0).alias("p"), F.lit(1).alias("i"))
    out = c.unionByName(p).unionByName(i).groupBy("repo_id", "week").agg(
        F.sum("c").cast("long").alias("commit_count"), F.sum("p").cast("long").alias("pr_count"),
        F.sum("i").cast("long").alias("issue_count"))
    if not all_weeks:
        out = out.where(F.col("commit_count") > 0)
    return out


def weekly_activity_trend(commits, prs, issues, as_of=DEFAULT_AS_OF, weeks: int = 12) -> DataFrame:
    return weekly_activity(commits, prs, issues, as_of, weeks, all_weeks=False)


def weekly_activity_all_weeks(commits, prs, issues, as_of=DEFAULT_AS_OF, weeks: int = 12) -> DataFrame:
    return weekly_activity(commits, prs, issues, as_of, weeks, all_weeks=True)


def radar_columns() -> list[Column]:
    """The five radar axes from the rounded summary columns, unclamped where stated."""
    days = F.col("avg_merge_time_days")
    return [
        F.least(F.col("commit_frequency_per_week") / 50 * 100, F.lit(100.0)).cast("double").alias("activity"),
        ((F.col("merge_rate") + F.col("pr_comment_avg") * 10) / 2).cast("double").alias("community"),
        F.col("maintainer_responsiveness").cast("double").alias("maintainers"),
        F.least(F.col("good_first_issues_count") / 10 * 100, F.lit(100.0)).cast("double")
        .alias("beginner_friendly"),
        F.when(days > 0, F.least(F.lit(100.0) - days * 2, F.lit(100.0))).otherwise(F.lit(50.0))
        .cast("double").alias("momentum"),
    ]


AXES = ("activity", "community", "maintainers", "beginner_friendly", "momentum")


def verdict_columns() -> list[Column]:
    overall = sum((F.col(a) for a in AXES[1:]), F.col(AXES[0])) / 5
    return [overall.cast("double").alias("overall"),
            F.when(overall >= 70, "Excellent").when(overall >= 50, "Good").otherwise("Challenging")
            .alias("verdict")]


def health_radar(summary: DataFrame) -> DataFrame:
    return summary.select("repo_id", *radar_columns())


def health_verdict(radar: DataFrame) -> DataFrame:
    return radar.select("repo_id", *verdict_columns())
