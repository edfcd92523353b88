"""Physical plans: JVM-only expressions, no single-task exchanges, cutoffs at the scan."""

import re

import pytest

from forgelens import jobs
from tests.conftest import data_dir

ANALYTICS = [
    "top_contributors", "contributor_weekly_activity", "contributor_retention", "retention_matrix",
    "bus_factor", "pr_merge_rate", "pr_merge_times", "pr_merge_time_percentiles",
    "approx_pr_merge_time_percentiles", "pr_merge_time_histogram", "pr_weekly_activity", "pr_size_analysis",
    "first_time_contributor_prs", "maintainer_activity", "issue_response_times", "issue_response_median",
    "issue_response_histogram", "issue_close_rate", "pr_review_coverage", "time_to_first_review",
    "maintainer_responsiveness", "community_health_summary", "good_first_issues", "weekly_activity_trend",
    "weekly_activity_all_weeks", "health_radar", "health_verdict", "repository_features",
    "score_entry_barrier", "best_match_report", "best_repositories_per_profile", "orphan_rows_report",
    "scan_api_pages", "normalize_commits", "normalize_pull_requests", "normalize_issues", "stale_pull_requests",
    "contributor_churn", "health_history",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_and_no_single_partition(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    assert not re.search(r"Window \[[^\]]*\], \[\], \[", plan), "window without a partition key"


@pytest.mark.parametrize("name,column", [
    ("top_contributors", "committed_at"), ("pr_merge_times", "created_at"),
    ("issue_response_times", "created_at"), ("maintainer_activity", "submitted_at")])
def test_window_cutoff_reaches_the_scan(spark, name, column):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert re.search(rf"PushedFilters: \[[^\]]*GreaterThanOrEqual\({column},", plan), plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(jobs.top_contributors(spark, data_dir("sf0.01")))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    names = {c.split("#")[0] for c in columns.split(",")}
    assert names == {"repo_id", "sha", "author_username", "committed_at", "additions", "deletions"}
