"""Declared schemas of the stored tables and readers for them.

Schemas are declared rather than inferred, so an empty table keeps its
columns and every operator sees the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forgelens.plans.snapshot import _fs
from forgelens.sources.parts import PARTS, read_list, read_parts

_TS = T.TimestampType()
_STR = T.StringType()
_LONG = T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REPOSITORIES = _schema(
    ("repo_id", _LONG), ("owner", _STR), ("name", _STR), ("full_name", _STR),
    ("description", _STR), ("primary_language", _STR), ("stars", _LONG), ("forks", _LONG),
    ("open_issues", _LONG), ("created_at", _TS), ("synced_at", _TS))

CONTRIBUTORS = _schema(
    ("repo_id", _LONG), ("username", _STR), ("avatar_url", _STR), ("total_commits", _LONG),
    ("first_commit_at", _TS), ("last_commit_at", _TS))

COMMITS = _schema(
    ("repo_id", _LONG), ("sha", _STR), ("author_username", _STR), ("author_email", _STR),
    ("message", _STR), ("committed_at", _TS), ("additions", _LONG), ("deletions", _LONG),
    ("files_changed", _LONG))

PULL_REQUESTS = _schema(
    ("repo_id", _LONG), ("pr_number", _LONG), ("title", _STR), ("author_username", _STR),
    ("state", _STR), ("is_merged", T.BooleanType()), ("created_at", _TS), ("merged_at", _TS),
    ("closed_at", _TS), ("additions", _LONG), ("deletions", _LONG), ("review_count", _LONG),
    ("comment_count", _LONG), ("labels", T.ArrayType(_STR)))

ISSUES = _schema(
    ("repo_id", _LONG), ("issue_number", _LONG), ("title", _STR), ("author_username", _STR),
    ("state", _STR), ("created_at", _TS), ("closed_at", _TS), ("response_at", _TS),
    ("labels", T.ArrayType(_STR)), ("comment_count", _LONG))

REVIEWS = _schema(
    ("repo_id", _LONG), ("pr_number", _LONG), ("reviewer_username", _STR), ("state", _STR),
    ("submitted_at", _TS))

API_PAGES = _schema(
    ("repo_owner", _STR), ("repo_name", _STR), ("entity", _STR), ("parent_number", _LONG),
    ("page", T.IntegerType()), ("fetched_at", _TS), ("body", _STR))

PROFILES = _schema(
    ("profile_id", _LONG), ("tech_stack", T.ArrayType(_STR)), ("experience_level", _STR),
    ("contribution_type", T.ArrayType(_STR)), ("weekly_hours_available", T.IntegerType()),
    ("interests", T.ArrayType(_STR)), ("has_open_source_exp", T.BooleanType()),
    ("comfortable_with_reviews", T.BooleanType()), ("prefers_active_community", T.BooleanType()))

SYNC_REQUESTS = _schema(
    ("request_id", _LONG), ("requested_at", _TS), ("request_text", _STR))

SCHEMAS = {
    "repositories": REPOSITORIES,
    "contributors": CONTRIBUTORS,
    "commits": COMMITS,
    "pull_requests": PULL_REQUESTS,
    "issues": ISSUES,
    "reviews": REVIEWS,
    "api_pages": API_PAGES,
    "profiles": PROFILES,
    "sync_requests": SYNC_REQUESTS,
}

STORED_TABLES = ("repositories", "commits", "contributors", "pull_requests", "issues", "reviews")


def table_path(root: str, name: str) -> str:
    """Location of a table below a store root: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_entry(listed: dict | None, root: str, name: str, key: str = "repo_id") -> dict:
    """Where the parts of a table lie; for a plain table, all in one folder."""
    return (listed or {}).get(name) or {"plain": table_path(root, name), "key": key, "parts": PARTS, "folders": {}}


def read_table(spark: SparkSession, root: str, name: str, only: list[int] | None = None) -> DataFrame:
    """Read one table, or the parts in ``only``, with its declared schema."""
    return read_parts(spark, table_entry(read_list(spark, root), root, name), SCHEMAS[name], only)


def stream_place(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """The folder and the file names from which a plain table can be streamed.

    A table is a folder of files or a single file; a stream reads folders only, so a
    single file is picked by its name from the root.
    """
    fs, path, _ = _fs(spark, table_path(root, name))
    return (table_path(root, name), None) if fs.getFileStatus(path).isDirectory() else (root, f"{name}.parquet")


class Store:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
