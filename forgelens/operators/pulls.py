"""Pull-request analytics: merge rate, merge times, weekly flow, sizes, newcomers.

Per-repository aggregates are computed once per fact table with conditional
counts, and ``spine`` gives every stored repository a row with the documented
empty-case values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens import DEFAULT_AS_OF, DEFAULT_DAYS
from forgelens.functions.exprs import (cutoff_ts, exact_quantiles, histogram, ratio_round,
                                       secs_between, spine, week_label)

SIZE_XS = "XS (< 50 lines)"
SIZE_S = "S (50-200)"
SIZE_M = "M (200-500)"
SIZE_L = "L (500-1000)"
SIZE_XL = "XL (1000+)"


def window_prs(prs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return prs.where(F.col("created_at") >= cutoff_ts(as_of, days))


def first_review_times(reviews: DataFrame) -> DataFrame:
    """Earliest non-NULL review time per pull request (map-side combined)."""
    return (reviews.where(F.col("submitted_at").isNotNull())
            .groupBy("repo_id", "pr_number").agg(F.min("submitted_at").alias("_first")))


def pr_window_stats(prs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                    reviews: DataFrame | None = None) -> DataFrame:
    """Every per-repository count over the window's pull requests, in one pass.

    With ``reviews``, each window pull request is first given its earliest
    review time, and the reviewed count and summed seconds to first review
    come out of the same aggregate.
    """
    window = window_prs(prs, as_of, days)
    extra = []
    if reviews is not None:
        window = window.join(first_review_times(reviews), ["repo_id", "pr_number"], "left")
        reviewed = F.col("_first").isNotNull()
        extra = [F.count_if(reviewed).alias("reviewed_prs"),
                 F.sum(F.when(reviewed, secs_between(F.col("created_at"), F.col("_first"))))
                 .alias("first_review_secs")]
    closed = F.col("state") == "closed"
    merged_timed = F.col("is_merged") & F.col("merged_at").isNotNull()
    secs = secs_between(F.col("created_at"), F.col("merged_at"))
    # merge_time_days rounded to 2 decimals, kept as integer hundredths
    day_hundredths = F.signum(secs) * F.floor((F.abs(secs) * 200 + 86400) / 172800)
    return window.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if(closed).alias("closed_total"),
        F.count_if(closed & F.col("is_merged")).alias("closed_merged"),
        F.count_if(merged_timed).alias("merged_timed"),
        F.sum(F.when(merged_timed, day_hundredths)).cast("long").alias("merge_day_hundredths"),
        F.sum("comment_count").alias("comment_sum"),
        F.count("comment_count").alias("comment_n"),
        F.count_if(F.col("review_count") > 0).alias("reviewed_flag_prs"),
        *extra,
    )


def pr_merge_rate(repositories: DataFrame, prs: DataFrame, as_of=DEFAULT_AS_OF,
                  days: int = DEFAULT_DAYS) -> DataFrame:
    """Closed window pull requests: total, merged, rejected, unrounded merge rate."""
    stats = pr_window_stats(prs, as_of, days).select(
        "repo_id", F.col("closed_total").alias("total"), F.col("closed_merged").alias("merged"))
    out = spine(repositories, stats, {"total": 0, "merged": 0})
    return out.select(
        "repo_id", F.col("total").cast("long"), F.col("merged").cast("long"),
        (F.col("total") - F.col("merged")).cast("long").alias("rejected"),
        F.coalesce(F.try_divide(F.col("merged") * F.lit(100.0), F.col("total")), F.lit(0.0))
        .cast("double").alias("merge_rate"))


def pr_merge_times(prs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Hours and days to merge of each merged window pull request, 2 decimals."""
    merged = window_prs(prs, as_of, days).where(F.col("is_merged") & F.col("merged_at").isNotNull())
    s = secs_between(F.col("created_at"), F.col("merged_at"))
    return merged.select(
        "repo_id", "pr_number", "title", "author_username",
        ratio_round(s, F.lit(3600), 2).alias("merge_time_hours"),
        ratio_round(s, F.lit(86400), 2).alias("merge_time_days"))


def pr_merge_time_percentiles(prs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Exact interpolated median and 90th percentile of rounded merge hours."""
    times = pr_merge_times(prs, as_of, days).select("repo_id", "merge_time_hours")
    q = exact_quantiles(times, ["repo_id"], "merge_time_hours",
                        {"median_merge_hours": 0.5, "p90_merge_hours": 0.9}, count_name="merge_count")
    return q.select("repo_id", F.col("merge_count").cast("long"), "median_merge_hours", "p90_merge_hours")


def approx_pr_merge_time_percentiles(prs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                                     accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile from a mergeable quantile sketch.

    Each returned value is an input value whose rank is within ``n / accuracy``
    of the target rank; the sketch aggregates partially on every task, so a
    very large repository never gathers its values in one place.
    """
    times = pr_merge_times(prs, as_of, days)
    q = times.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("merge_count"),
        F.percentile_approx("merge_time_hours", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("repo_id", F.col("merge_count").cast("long"),
                    F.col("_q")[0].cast("double").alias("median_merge_hours"),
                    F.col("_q")[1].cast("double").alias("p90_merge_hours"))


def pr_merge_time_histogram(prs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                            bins: int = 30) -> DataFrame:
    """Rounded merge hours in ``bins`` equal-width bins per repository."""
    times = pr_merge_times(prs, as_of, days).select("repo_id", "merge_time_hours")
    return histogram(times, "repo_id", "merge_time_hours", bins, "pr_count")


def pr_weekly_activity(prs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Window pull requests per creation week with how they ended."""
    return window_prs(prs, as_of, days).groupBy(
        "repo_id", week_label(F.col("created_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("prs_opened"),
        F.count_if(F.col("is_merged")).alias("prs_merged"),
        F.count_if((F.col("state") == "closed") & ~F.col("is_merged")).alias("prs_rejected"))


def size_bucket(additions: F.Column, deletions: F.Column) -> F.Column:
    size = additions + deletions
    return (F.when(size < 50, SIZE_XS).when(size < 200, SIZE_S).when(size < 500, SIZE_M)
            .when(size < 1000, SIZE_L).otherwise(SIZE_XL))


def pr_size_analysis(prs: DataFrame) -> DataFrame:
    """Closed pull requests of all history by size bucket: merge rate and hours."""
    closed = prs.where(F.col("state") == "closed")
    timed = F.col("is_merged") & F.col("merged_at").isNotNull()
    secs = secs_between(F.col("created_at"), F.col("merged_at"))
    agg = closed.groupBy("repo_id", size_bucket(F.col("additions"), F.col("deletions")).alias("size_bucket")).agg(
        F.count(F.lit(1)).alias("total_prs"),
        F.count_if(F.col("is_merged")).alias("merged_prs"),
        F.sum(F.when(timed, secs)).alias("_secs"),
        F.count_if(timed).alias("_timed"))
    return agg.select(
        "repo_id", "size_bucket", F.col("total_prs").cast("long"), F.col("merged_prs").cast("long"),
        ratio_round(F.col("merged_prs") * 100, F.col("total_prs"), 1).alias("merge_rate_pct"),
        ratio_round(F.col("_secs"), F.col("_timed") * 3600, 1).alias("avg_merge_hours"))


def first_pr_stats(prs: DataFrame) -> DataFrame:
    """Per repository: authors and how many of their first pull requests merged."""
    firsts = prs.where(F.col("author_username").isNotNull()).groupBy("repo_id", "author_username").agg(
        F.min_by(F.col("is_merged"), F.col("pr_number")).alias("first_merged"))
    return firsts.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("first_time_pr_count"),
        F.count_if(F.col("first_merged")).alias("_first_merged"))


def welcome_band(rate: F.Column) -> F.Column:
    return (F.when(rate >= 70, "very welcoming").when(rate >= 50, "moderately welcoming")
            .otherwise("challenging"))


def first_time_contributor_prs(repositories: DataFrame, prs: DataFrame) -> DataFrame:
    """Share of authors whose lowest-numbered pull request was merged."""
    stats = first_pr_stats(prs)
    out = spine(repositories, stats, {"first_time_pr_count": 0, "_first_merged": 0})
    rate = F.coalesce(ratio_round(F.col("_first_merged") * 100, F.col("first_time_pr_count"), 1),
                      F.lit(0.0))
    return out.select("repo_id", F.col("first_time_pr_count").cast("long"),
                      rate.alias("first_time_merge_rate"), welcome_band(rate).alias("welcome"))
