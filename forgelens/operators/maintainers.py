"""Maintainer and issue analytics: review activity, response and close times,
review coverage, time to first review, and the responsiveness score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens import DEFAULT_AS_OF, DEFAULT_DAYS
from forgelens.functions.exprs import (cutoff_ts, exact_quantiles, histogram, ratio_round,
                                       secs_between, spine)
from forgelens.operators.pulls import first_review_times, pr_window_stats, window_prs


def maintainer_activity(reviews: DataFrame, prs: DataFrame, as_of=DEFAULT_AS_OF,
                        days: int = DEFAULT_DAYS) -> DataFrame:
    """Per reviewer: window reviews, verdicts, last review and mean days from PR opening."""
    recent = (reviews.where(F.col("reviewer_username").isNotNull()
                            & (F.col("submitted_at") >= cutoff_ts(as_of, days)))
              .dropDuplicates())
    joined = recent.join(prs.select("repo_id", "pr_number", F.col("created_at").alias("_opened")),
                         ["repo_id", "pr_number"])
    agg = joined.groupBy("repo_id", "reviewer_username").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("state") == "APPROVED").alias("approvals"),
        F.count_if(F.col("state") == "CHANGES_REQUESTED").alias("changes_requested"),
        F.max("submitted_at").alias("last_review_at"),
        F.sum(secs_between(F.col("_opened"), F.col("submitted_at"))).alias("_secs"))
    return agg.select(
        "repo_id", "reviewer_username", F.col("review_count").cast("long"),
        F.col("approvals").cast("long"), F.col("changes_requested").cast("long"), "last_review_at",
        ratio_round(F.col("_secs"), F.col("review_count") * 86400, 1).alias("avg_days_to_review"))


def window_issues(issues: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return issues.where(F.col("created_at") >= cutoff_ts(as_of, days))


def issue_response_times(issues: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Hours to first response of each answered window issue, 2 decimals."""
    answered = window_issues(issues, as_of, days).where(F.col("response_at").isNotNull())
    s = secs_between(F.col("created_at"), F.col("response_at"))
    return answered.select("repo_id", "issue_number", "title", "created_at",
                           ratio_round(s, F.lit(3600), 2).alias("response_time_hours"))


def issue_response_median(issues: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Exact median of rounded response hours; the mean of the middle two when even."""
    times = issue_response_times(issues, as_of, days).select("repo_id", "response_time_hours")
    q = exact_quantiles(times, ["repo_id"], "response_time_hours",
                        {"median_response_hours": 0.5}, count_name="answered_issues",
                        midpoint_for_half=True)
    return q.select("repo_id", F.col("answered_issues").cast("long"), "median_response_hours")


def approx_issue_response_median(issues: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                                 accuracy: int = 10000) -> DataFrame:
    """Median from a mergeable quantile sketch, within ``n / accuracy`` ranks."""
    times = issue_response_times(issues, as_of, days)
    return times.groupBy("repo_id").agg(
        F.count(F.lit(1)).cast("long").alias("answered_issues"),
        F.percentile_approx("response_time_hours", 0.5, accuracy).cast("double")
        .alias("median_response_hours"))


def issue_response_histogram(issues: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                             bins: int = 25) -> DataFrame:
    times = issue_response_times(issues, as_of, days).select("repo_id", "response_time_hours")
    return histogram(times, "repo_id", "response_time_hours", bins, "issue_count")


def issue_window_stats(issues: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                       history: list | None = None) -> DataFrame:
    """Per-repository counts over window issues, in one pass.

    ``history`` adds aggregates over all issues (not only the window); the
    scan then reads every issue once instead of twice.
    """
    in_window = F.col("created_at") >= cutoff_ts(as_of, days)
    closed = F.col("state") == "closed"
    closed_timed = in_window & closed & F.col("closed_at").isNotNull()
    answered = in_window & F.col("response_at").isNotNull()
    source = issues if history else window_issues(issues, as_of, days)
    return source.groupBy("repo_id").agg(
        F.count_if(in_window).alias("issues"),
        F.count_if(in_window & closed).alias("closed"),
        F.count_if(in_window & (F.col("state") == "open")).alias("open"),
        F.sum(F.when(closed_timed, secs_between(F.col("created_at"), F.col("closed_at")))).alias("close_secs"),
        F.count_if(closed_timed).alias("closed_timed"),
        F.sum(F.when(answered, secs_between(F.col("created_at"), F.col("response_at")))).alias("response_secs"),
        F.count_if(answered).alias("answered"),
        *(history or []))


def issue_close_rate(repositories: DataFrame, issues: DataFrame, as_of=DEFAULT_AS_OF,
                     days: int = DEFAULT_DAYS) -> DataFrame:
    stats = issue_window_stats(issues, as_of, days)
    out = spine(repositories, stats, {"issues": 0, "closed": 0, "open": 0, "closed_timed": 0})
    return out.select(
        "repo_id", F.col("issues").cast("long").alias("total"), F.col("closed").cast("long"),
        F.col("open").cast("long"),
        F.coalesce(F.try_divide(F.col("closed") * F.lit(100.0), F.col("issues")), F.lit(0.0))
        .cast("double").alias("close_rate"),
        F.coalesce(ratio_round(F.col("close_secs"), F.col("closed_timed") * 86400, 1), F.lit(0.0))
        .alias("avg_close_time_days"))


def coverage_tenths(prs_col: F.Column, reviewed_col: F.Column) -> F.Column:
    """Review coverage in tenths of a percent, rounded half away from zero; 0 when no PRs."""
    return F.when(prs_col > 0, F.floor((reviewed_col * 2000 + prs_col) / (prs_col * 2))).otherwise(0).cast("long")


def pr_review_coverage(repositories: DataFrame, prs: DataFrame, as_of=DEFAULT_AS_OF,
                       days: int = DEFAULT_DAYS) -> DataFrame:
    """Percent of window pull requests whose stored review_count is above zero."""
    stats = pr_window_stats(prs, as_of, days).select("repo_id", "prs", "reviewed_flag_prs")
    out = spine(repositories, stats, {"prs": 0, "reviewed_flag_prs": 0})
    return out.select("repo_id", F.col("prs").cast("long"),
                      (coverage_tenths(F.col("prs"), F.col("reviewed_flag_prs")) / F.lit(10.0))
                      .alias("coverage_pct"))


def first_review_stats(prs: DataFrame, reviews: DataFrame, as_of=DEFAULT_AS_OF,
                       days: int = DEFAULT_DAYS) -> DataFrame:
    """Per repository: reviewed window PRs and summed seconds to their first review.

    Reviews are reduced to one earliest time per pull request before the join,
    and the join is on both ``repo_id`` and ``pr_number``.
    """
    first = first_review_times(reviews)
    opened = window_prs(prs, as_of, days).select("repo_id", "pr_number", "created_at")
    joined = opened.join(first, ["repo_id", "pr_number"])
    return joined.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("reviewed_prs"),
        F.sum(secs_between(F.col("created_at"), F.col("_first"))).alias("first_review_secs"))


def time_to_first_review(repositories: DataFrame, prs: DataFrame, reviews: DataFrame,
                         as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    stats = first_review_stats(prs, reviews, as_of, days)
    out = spine(repositories, stats, {"reviewed_prs": 0})
    return out.select("repo_id", F.col("reviewed_prs").cast("long"),
                      F.try_divide(F.col("first_review_secs").cast("double"),
                                   F.col("reviewed_prs") * F.lit(3600.0)).alias("avg_hours_to_first_review"))


def _latency_points(total_secs: F.Column, n: F.Column, tiers, fallback: int) -> F.Column:
    """Points for a mean latency, compared exactly as integers of seconds.

    A missing mean, or one of exactly 0, takes the fallback; a negative mean
    passes the first tier.
    """
    expr = F.when(n.isNull() | (n == 0) | total_secs.isNull() | (total_secs == 0), F.lit(fallback))
    for hours, points in tiers:
        expr = expr.when(total_secs < n * F.lit(hours * 3600), F.lit(points))
    return expr.otherwise(F.lit(fallback))


def responsiveness_columns(issue_secs: F.Column, issue_n: F.Column, cov_tenths: F.Column,
                           review_secs: F.Column, review_n: F.Column) -> list[F.Column]:
    issue_points = _latency_points(issue_secs, issue_n, [(24, 40), (72, 30), (168, 20)], 10)
    review_points = _latency_points(review_secs, review_n, [(24, 30), (72, 20), (168, 10)], 5)
    hundredths = (issue_points + review_points) * 100 + cov_tenths * 3
    return [issue_points.cast("long").alias("issue_points"),
            (cov_tenths * 3 / F.lit(100.0)).alias("coverage_points"),
            review_points.cast("long").alias("review_points"),
            ratio_round(hundredths, F.lit(100), 1).alias("responsiveness")]


def maintainer_responsiveness(repositories: DataFrame, issues: DataFrame, prs: DataFrame,
                              reviews: DataFrame, as_of=DEFAULT_AS_OF,
                              days: int = DEFAULT_DAYS) -> DataFrame:
    """15-100 score from mean issue response, review coverage and time to first review."""
    iss = issue_window_stats(issues, as_of, days).select("repo_id", "response_secs", "answered")
    cov = pr_window_stats(prs, as_of, days, reviews=reviews).select(
        "repo_id", "prs", "reviewed_flag_prs", "reviewed_prs", "first_review_secs")
    base = repositories.select("repo_id").join(iss, "repo_id", "left").join(cov, "repo_id", "left")
    cols = responsiveness_columns(
        F.col("response_secs"), F.col("answered"),
        coverage_tenths(F.coalesce(F.col("prs"), F.lit(0)), F.coalesce(F.col("reviewed_flag_prs"), F.lit(0))),
        F.col("first_review_secs"), F.col("reviewed_prs"))
    return base.select("repo_id", *cols)


def stale_pull_requests(prs: DataFrame, reviews: DataFrame, as_of=DEFAULT_AS_OF,
                        min_age_days: int = 30) -> DataFrame:
    """Maintainer backlog: open pull requests opened before ``as_of - min_age_days``.

    Per repository with at least one such pull request: how many there are,
    how many never received a review with a submission time, and when the
    oldest was opened. Reviews are reduced to one row per pull request before
    the join.
    """
    reviewed = (reviews.where(F.col("submitted_at").isNotNull())
                .select("repo_id", "pr_number").distinct().withColumn("_reviewed", F.lit(True)))
    old = prs.where((F.col("state") == "open") & (F.col("created_at") < cutoff_ts(as_of, min_age_days)))
    joined = old.select("repo_id", "pr_number", "created_at").join(reviewed, ["repo_id", "pr_number"], "left")
    return joined.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("stale_prs"),
        F.count_if(F.col("_reviewed").isNull()).alias("unreviewed_stale_prs"),
        F.min("created_at").alias("oldest_created_at"))
