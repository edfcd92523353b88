"""Normalisation: landed API records to the rows of the six stored tables.

Absent and JSON-null fields both take the documented default ('' for text,
0 for counts, NULL for times). Where one repository path repeats a key, the
last record in API order (highest page, then position) wins; that reduction
is a ``max_by`` aggregate, so it combines partially on every task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.sources.api_pages import (PATH, attach_reviews, entity_records, first_issue_response,
                                         true_issue_records, vinteger_only, vlabel_names, vlong,
                                         vpresent, vstring_only, vtext, vtime)

def _api_order() -> Column:
    return F.struct("page", "position")


def _text(path: str) -> Column:
    return F.coalesce(vtext(path), F.lit(""))


def _count(path: str) -> Column:
    return F.coalesce(vlong(path), F.lit(0)).cast("long")


def _last_in_api_order(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Keep, per key, the values of the record that comes last in API order."""
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "page", "position"), _api_order()).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values + ["page", "position"]])


def _as_timestamp(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def normalize_repositories(api_pages: DataFrame, synced_at=None, keep_order: bool = False) -> DataFrame:
    """One repository row per path whose meta body is an object.

    ``synced_at`` stamps every row; without it each row takes the time its
    metadata page was fetched.
    """
    meta = entity_records(api_pages, "meta")
    if synced_at is None:
        stamp = F.col("fetched_at")
    else:
        stamp = _as_timestamp(synced_at)
    cols = [
        *PATH,
        _text("$.owner.login").alias("owner"), _text("$.name").alias("name"),
        _text("$.full_name").alias("full_name"), _text("$.description").alias("description"),
        _text("$.language").alias("primary_language"), _count("$.stargazers_count").alias("stars"),
        _count("$.forks_count").alias("forks"), _count("$.open_issues_count").alias("open_issues"),
        vtime("$.created_at").alias("created_at"), stamp.alias("synced_at"),
    ]
    return meta.select(*cols)


def normalize_commits(api_pages: DataFrame, keep_order: bool = False) -> DataFrame:
    recs = entity_records(api_pages, "commits")
    login = vstring_only("$.author.login")
    author = F.coalesce(F.when(login != "", login), vtext("$.commit.author.name"), F.lit(""))
    fields = recs.select(
        *PATH, "page", "position", _text("$.sha").alias("sha"), author.alias("author_username"),
        _text("$.commit.author.email").alias("author_email"), _text("$.commit.message").alias("message"),
        vtime("$.commit.author.date").alias("committed_at"), _count("$.stats.additions").alias("additions"),
        _count("$.stats.deletions").alias("deletions"), _count("$.stats.total").alias("files_changed"))
    values = ["author_username", "author_email", "message", "committed_at", "additions", "deletions",
              "files_changed"]
    out = _last_in_api_order(fields, PATH + ["sha"], values)
    return out if keep_order else out.drop("page", "position")


def normalize_pull_requests(api_pages: DataFrame, keep_order: bool = False) -> DataFrame:
    recs = entity_records(api_pages, "pulls")
    number = vinteger_only("$.number")
    merged_raw = vstring_only("$.merged_at")
    fields = recs.where(number.isNotNull() & (number != 0)).select(
        *PATH, "page", "position", number.alias("pr_number"), _text("$.title").alias("title"),
        _text("$.user.login").alias("author_username"), _text("$.state").alias("state"),
        F.coalesce(merged_raw != "", F.lit(False)).alias("is_merged"),
        vtime("$.created_at").alias("created_at"), vtime("$.merged_at").alias("merged_at"),
        vtime("$.closed_at").alias("closed_at"), _count("$.additions").alias("additions"),
        _count("$.deletions").alias("deletions"), _count("$.comments").alias("comment_count"),
        vlabel_names().alias("labels"))
    values = ["title", "author_username", "state", "is_merged", "created_at", "merged_at", "closed_at",
              "additions", "deletions", "comment_count", "labels"]
    picked = _last_in_api_order(fields, PATH + ["pr_number"], values)
    reviews = attach_reviews(api_pages)
    out = picked.join(reviews, PATH + ["pr_number"], "left").select(
        *PATH, "pr_number", "title", "author_username", "state", "is_merged", "created_at", "merged_at",
        "closed_at", "additions", "deletions",
        F.coalesce(F.col("review_count"), F.lit(0)).cast("long").alias("review_count"),
        "comment_count", "labels", "page", "position")
    return out if keep_order else out.drop("page", "position")


def normalize_reviews(api_pages: DataFrame, pull_requests: DataFrame | None = None,
                      keep_order: bool = False) -> DataFrame:
    """Review rows of known pull requests; broken and user-less elements are skipped."""
    recs = entity_records(api_pages, "reviews").where(vpresent("$.user"))
    recs = recs.where(F.col("parent_number").isNotNull() & (F.col("parent_number") != 0))
    prs = pull_requests if pull_requests is not None else normalize_pull_requests(api_pages)
    known = prs.select(*PATH, F.col("pr_number").alias("parent_number"))
    kept = recs.join(known, PATH + ["parent_number"], "left_semi")
    out = kept.select(
        *PATH, F.col("parent_number").alias("pr_number"), _text("$.user.login").alias("reviewer_username"),
        _text("$.state").alias("state"), vtime("$.submitted_at").alias("submitted_at"), "page", "position")
    return out if keep_order else out.drop("page", "position")


def normalize_issues(api_pages: DataFrame, keep_order: bool = False) -> DataFrame:
    recs = true_issue_records(api_pages)
    number = vinteger_only("$.number")
    fields = recs.where(number.isNotNull() & (number != 0)).select(
        *PATH, "page", "position", number.alias("issue_number"), _text("$.title").alias("title"),
        _text("$.user.login").alias("author_username"), _text("$.state").alias("state"),
        vtime("$.created_at").alias("created_at"), vtime("$.closed_at").alias("closed_at"),
        vlabel_names().alias("labels"), _count("$.comments").alias("comment_count"))
    values = ["title", "author_username", "state", "created_at", "closed_at", "labels", "comment_count"]
    picked = _last_in_api_order(fields, PATH + ["issue_number"], values)
    responses = first_issue_response(api_pages)
    out = picked.join(responses, PATH + ["issue_number"], "left").select(
        *PATH, "issue_number", "title", "author_username", "state", "created_at", "closed_at",
        "response_at", "labels", "comment_count", "page", "position")
    return out if keep_order else out.drop("page", "position")


def normalize_contributors(api_pages: DataFrame, keep_order: bool = False) -> DataFrame:
    recs = entity_records(api_pages, "contributors")
    fields = recs.select(*PATH, "page", "position", _text("$.login").alias("username"),
                         _text("$.avatar_url").alias("avatar_url"),
                         _count("$.contributions").alias("total_commits"))
    out = _last_in_api_order(fields, PATH + ["username"], ["avatar_url", "total_commits"])
    return out if keep_order else out.drop("page", "position")
