"""The repository report for every repository, comparisons, exports and history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens import DEFAULT_AS_OF, DEFAULT_DAYS
from forgelens.functions.ranking import global_row_number
from forgelens.operators.contributors import risk_band
from forgelens.operators.health import community_health_summary, radar_columns, verdict_columns
from forgelens.operators.pulls import first_pr_stats, welcome_band

REPORT_COLUMNS = [
    "repo_id", "full_name", "primary_language", "merge_rate", "avg_merge_time_days",
    "maintainer_responsiveness", "bus_factor", "commit_frequency_per_week", "good_first_issues_count",
    "open_issue_count", "pr_comment_avg", "top_contributor_share", "risk", "first_time_pr_count",
    "first_time_merge_rate", "welcome", "closed_prs", "unrounded_merge_rate", "close_rate",
    "activity", "community", "maintainers", "beginner_friendly", "momentum", "overall", "verdict"]


def repository_health_report(repositories: DataFrame, commits: DataFrame, prs: DataFrame,
                             issues: DataFrame, reviews: DataFrame, as_of=DEFAULT_AS_OF,
                             days: int = DEFAULT_DAYS) -> DataFrame:
    """Summary signals, bands, radar axes and verdict of every repository in one plan."""
    summary = community_health_summary(repositories, commits, prs, issues, reviews, as_of, days,
                                       with_parts=True)
    firsts = first_pr_stats(prs)
    base = (repositories.select("repo_id", "full_name", "primary_language")
            .join(summary, "repo_id", "left").join(firsts, "repo_id", "left"))
    n_first = F.coalesce(F.col("first_time_pr_count"), F.lit(0))
    rate = F.when(n_first > 0, F.floor((F.col("_first_merged") * 2000 + n_first) / (n_first * 2))
                  / F.lit(10.0)).otherwise(F.lit(0.0))
    staged = base.select(
        "*", risk_band(F.col("bus_factor")).alias("risk"),
        rate.cast("double").alias("first_time_merge_rate"), welcome_band(rate).alias("welcome"))
    staged = staged.withColumn("first_time_pr_count", n_first.cast("long"))
    with_radar = staged.select("*", *radar_columns())
    return with_radar.select("*", *verdict_columns()).select(*REPORT_COLUMNS)


def verdict_changes(names: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Overall score and verdict of each ``full_name`` in two reports; one missing from ``before`` is new.

    Of several stored rows with one name, the one with the smallest id counts.
    """
    def verdicts(report: DataFrame, when: str) -> DataFrame:
        return report.groupBy("full_name").agg(F.min_by(F.struct("overall", "verdict"), "repo_id").alias(when))
    both = names.join(verdicts(before, "b"), "full_name", "left").join(verdicts(after, "a"), "full_name", "left")
    return both.select("full_name", F.col("b").isNull().alias("is_new"),
                       F.col("b.overall").alias("overall_before"), F.col("b.verdict").alias("verdict_before"),
                       F.col("a.overall").alias("overall_after"), F.col("a.verdict").alias("verdict_after"))


def compare_repositories(names: DataFrame, report: DataFrame) -> DataFrame:
    """Side-by-side radar and verdict of the listed repositories, ranked by overall score.

    ``names`` has a ``name`` column; each distinct name gets one row, and it
    matches a repository when equal to its full_name after trimming white space.
    """
    listed = names.select("name").where(F.col("name").isNotNull()).distinct()
    listed = listed.withColumn("_key", F.regexp_replace("name", r"^\s+|\s+$", ""))
    cols = ["repo_id", "full_name", "activity", "community", "maintainers", "beginner_friendly",
            "momentum", "overall", "verdict"]
    joined = listed.join(report.select(*cols).withColumnRenamed("full_name", "_key"), "_key", "left")
    found = joined.where(F.col("repo_id").isNotNull())
    missing = joined.where(F.col("repo_id").isNull())
    ranked = global_row_number(found, [F.desc("overall"), F.asc("_key"), F.asc("name")], "place")
    out_cols = ["name", "found", "repo_id", "activity", "community", "maintainers", "beginner_friendly",
                "momentum", "overall", "verdict", "place"]
    a = ranked.withColumn("found", F.lit(True))
    b = missing.withColumn("found", F.lit(False)).withColumn("place", F.lit(None).cast("int"))
    return a.select(*out_cols).unionByName(b.select(*out_cols))


# Text survives unchanged: quotes are doubled, white space stays, and NULL differs from ''.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(report: DataFrame, repositories: DataFrame, target: str, rows_per_file: int = 100_000) -> None:
    """Write the report as CSV with a header, one folder per owner.

    An owner with many repositories gets several files of about
    ``rows_per_file`` rows, written by as many tasks.
    """
    owned = report.join(repositories.select("repo_id", "owner"), "repo_id", "left")
    files = repositories.groupBy("owner").agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    dealt = owned.join(files, "owner", "left").withColumn(
        "_file", F.pmod(F.xxhash64("repo_id"), F.coalesce("_files", F.lit(1))))
    dealt.repartition("owner", "_file").select(*report.columns, "owner") \
        .write.partitionBy("owner").option("maxRecordsPerFile", rows_per_file).options(**CSV_OPTIONS).mode("errorifexists").csv(target)


def read_exported_csv(spark, target: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).csv(target)


def history_dates(as_of=DEFAULT_AS_OF, points: int = 6, step_days: int = 30) -> list[str]:
    end = date.fromisoformat(str(as_of)[:10])
    return [(end - timedelta(days=step_days * i)).isoformat() for i in range(points - 1, -1, -1)]


def _dated(df: DataFrame, time_col: str, dates: Column, days: int | None) -> DataFrame:
    """Tag each row with every analysis date it belongs to and key it by (repo_id, as_of).

    A row belongs to date ``d`` when it existed by the end of ``d``; with
    ``days`` it must also fall inside that date's window, so a row joins at
    most ``days / step + 1`` dates.
    """
    t = F.col(time_col)

    def belongs(d):
        cond = t < F.to_timestamp(F.date_add(d, 1))
        if days is not None:
            cond = cond & (t >= F.to_timestamp(F.date_sub(d, int(days))))
        return cond
    tagged = df.withColumn("_as_of", F.explode(F.filter(dates, belongs)))
    return tagged.withColumn("repo_id", F.struct(F.col("repo_id").alias("id"), F.col("_as_of").alias("as_of"))) \
        .drop("_as_of")


def _past_pull_requests(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Pull requests in the state they had by the end of their date; reviews are those sent by then."""
    end = F.to_timestamp(F.date_add(F.col("repo_id.as_of"), 1))
    merged = F.coalesce(F.col("is_merged") & (F.col("merged_at") < end), F.lit(False))
    closed = merged | F.coalesce(F.col("closed_at") < end, F.lit(False))
    sent = reviews.groupBy("repo_id", "pr_number").agg(F.count("*").alias("_sent"))
    return prs.join(sent, ["repo_id", "pr_number"], "left").withColumns({
        "is_merged": merged, "state": F.when(closed, "closed").otherwise("open"),
        "merged_at": F.when(merged, F.col("merged_at")), "closed_at": F.when(closed, F.col("closed_at")),
        "review_count": F.coalesce("_sent", F.lit(0)).cast("long")}).drop("_sent")


def _past_issues(issues: DataFrame) -> DataFrame:
    """Issues in the state they had by the end of their date."""
    end = F.to_timestamp(F.date_add(F.col("repo_id.as_of"), 1))
    closed = F.coalesce(F.col("closed_at") < end, F.lit(False))
    return issues.withColumns({
        "state": F.when(closed, "closed").otherwise("open"), "closed_at": F.when(closed, F.col("closed_at")),
        "response_at": F.when(F.col("response_at") < end, F.col("response_at"))})


def health_history(repositories: DataFrame, commits: DataFrame, prs: DataFrame, issues: DataFrame,
                   reviews: DataFrame, dates: list[str], days: int = DEFAULT_DAYS) -> DataFrame:
    """Health summary, radar and verdict of every repository as seen on each date.

    For each date only what existed by the end of that day counts, in the
    state it had then: a pull request merged later is still open, an issue
    answered later has no response yet. Comment counts are today's, as their
    history isn't stored. All dates are computed in one pass: each fact row is
    tagged with the dates it counts for, and the repository key becomes
    (repo_id, as_of), so every aggregate of the summary runs once for all dates.
    """
    date_array = F.array(*[F.lit(date.fromisoformat(d)) for d in dates])
    spine = repositories.select("repo_id").withColumn("_as_of", F.explode(date_array)).select(
        F.struct(F.col("repo_id").alias("id"), F.col("_as_of").alias("as_of")).alias("repo_id"))
    past_reviews = _dated(reviews, "submitted_at", date_array, None)
    summary = community_health_summary(
        spine,
        _dated(commits, "committed_at", date_array, days),
        _past_pull_requests(_dated(prs, "created_at", date_array, days), past_reviews),
        _past_issues(_dated(issues, "created_at", date_array, None)),
        past_reviews, F.col("repo_id.as_of"), days)
    out = summary.select(F.col("repo_id.as_of").alias("as_of"), F.col("repo_id.id").alias("repo_id"),
                         *[c for c in summary.columns if c != "repo_id"])
    return out.select("*", *radar_columns()).select("*", *verdict_columns())
