"""Every job returns the documented columns, in order, with the documented types."""

import pytest

from forgelens import jobs
from tests.conftest import data_dir

SCHEMAS = {
    "append_reviews": (
        "full_name string, pr_number bigint, reviewer_username string, state string,"
        " submitted_at timestamp"
    ),
    "approx_issue_response_median": "repo_id bigint, answered_issues bigint, median_response_hours double",
    "approx_pr_merge_time_percentiles": (
        "repo_id bigint, merge_count bigint, median_merge_hours double,"
        " p90_merge_hours double"
    ),
    "attach_reviews": "repo_owner string, repo_name string, pr_number bigint, review_count bigint",
    "best_match_comparison": (
        "profile_id bigint, repo_id bigint, dimension string, profile_value string,"
        " repo_value string, match string"
    ),
    "best_match_report": (
        "profile_id bigint, repo_id bigint, rank int, full_name string, total_score int, grade string,"
        " recommendation string,"
        " tech_alignment struct<score:int,max:int,label:string,detail:string>,"
        " community_fit struct<score:int,max:int,label:string,detail:string>,"
        " entry_barrier struct<score:int,max:int,label:string,detail:string>,"
        " time_commitment struct<score:int,max:int,label:string,detail:string>,"
        " strengths array<string>, concerns array<string>, action_items array<string>"
    ),
    "best_repositories_per_profile": (
        "profile_id bigint, rank int, repo_id bigint, full_name string, total_score int,"
        " grade string"
    ),
    "bus_factor": "repo_id bigint, bus_factor bigint, top_contributor_share double, risk string",
    "community_health_summary": (
        "repo_id bigint, merge_rate double, avg_merge_time_days double,"
        " maintainer_responsiveness double, bus_factor bigint,"
        " commit_frequency_per_week double, good_first_issues_count bigint,"
        " open_issue_count bigint, pr_comment_avg double"
    ),
    "compare_repositories": (
        "name string, found boolean, repo_id bigint, activity double, community double,"
        " maintainers double, beginner_friendly double, momentum double, overall double,"
        " verdict string, place int"
    ),
    "contributor_churn": (
        "repo_id bigint, quarter string, active_authors bigint, new_authors bigint,"
        " returning_authors bigint, churned_authors bigint, churn_pct double"
    ),
    "contributor_commit_span": (
        "repo_id bigint, username string, avatar_url string, total_commits bigint,"
        " first_commit_at timestamp, last_commit_at timestamp"
    ),
    "contributor_identities": "author_username string, person string, name_count bigint, commits bigint",
    "contributor_retention": (
        "repo_id bigint, cohort_month string, active_month string, cohort_size bigint,"
        " active_count bigint, retention_pct double"
    ),
    "contributor_weekly_activity": "repo_id bigint, week string, author_username string, commit_count bigint",
    "deduplicate_reviews": (
        "repo_id bigint, pr_number bigint, reviewer_username string, state string,"
        " submitted_at timestamp, copies bigint"
    ),
    "exclude_prs_from_issues": "repo_owner string, repo_name string, page int, position int, number bigint",
    "export_health_reports": "repo_id bigint, full_name string, overall double, verdict string",
    "first_issue_response": "repo_owner string, repo_name string, issue_number bigint, response_at timestamp",
    "first_time_contributor_prs": (
        "repo_id bigint, first_time_pr_count bigint, first_time_merge_rate double,"
        " welcome string"
    ),
    "good_first_issues": (
        "repo_id bigint, rank int, issue_number bigint, title string,"
        " created_at timestamp, comment_count bigint, labels array<string>"
    ),
    "health_history": (
        "as_of date, repo_id bigint, merge_rate double, avg_merge_time_days double,"
        " maintainer_responsiveness double, bus_factor bigint,"
        " commit_frequency_per_week double, good_first_issues_count bigint,"
        " open_issue_count bigint, pr_comment_avg double, activity double,"
        " community double, maintainers double, beginner_friendly double, momentum double,"
        " overall double, verdict string"
    ),
    "health_radar": (
        "repo_id bigint, activity double, community double, maintainers double,"
        " beginner_friendly double, momentum double"
    ),
    "health_verdict": "repo_id bigint, overall double, verdict string",
    "fork_families": (
        "repo_id bigint, family_id bigint, family_size bigint, commits bigint, shared_commits bigint"
    ),
    "refresh_health_reports": (
        "full_name string, is_new boolean, overall_before double, verdict_before string,"
        " overall_after double, verdict_after string"
    ),
    "ingest_repositories": "full_name string, table_name string, rows_loaded bigint",
    "invalid_page_report": (
        "repo_owner string, repo_name string, entity string, parent_number bigint,"
        " page int, fetched_at timestamp, reason string"
    ),
    "issue_close_rate": (
        "repo_id bigint, total bigint, closed bigint, open bigint, close_rate double,"
        " avg_close_time_days double"
    ),
    "issue_response_histogram": (
        "repo_id bigint, bin int, bin_start double, bin_end double, issue_count bigint"
    ),
    "issue_response_median": "repo_id bigint, answered_issues bigint, median_response_hours double",
    "issue_response_times": (
        "repo_id bigint, issue_number bigint, title string, created_at timestamp,"
        " response_time_hours double"
    ),
    "maintainer_activity": (
        "repo_id bigint, reviewer_username string, review_count bigint, approvals bigint,"
        " changes_requested bigint, last_review_at timestamp, avg_days_to_review double"
    ),
    "maintainer_responsiveness": (
        "repo_id bigint, issue_points bigint, coverage_points double,"
        " review_points bigint, responsiveness double"
    ),
    "normalize_commits": (
        "repo_owner string, repo_name string, sha string, author_username string,"
        " author_email string, message string, committed_at timestamp, additions bigint,"
        " deletions bigint, files_changed bigint"
    ),
    "normalize_contributors": (
        "repo_owner string, repo_name string, username string, avatar_url string,"
        " total_commits bigint"
    ),
    "normalize_issues": (
        "repo_owner string, repo_name string, issue_number bigint, title string,"
        " author_username string, state string, created_at timestamp, closed_at timestamp,"
        " response_at timestamp, labels array<string>, comment_count bigint"
    ),
    "normalize_pull_requests": (
        "repo_owner string, repo_name string, pr_number bigint, title string,"
        " author_username string, state string, is_merged boolean, created_at timestamp,"
        " merged_at timestamp, closed_at timestamp, additions bigint, deletions bigint,"
        " review_count bigint, comment_count bigint, labels array<string>"
    ),
    "normalize_repositories": (
        "repo_owner string, repo_name string, owner string, name string, full_name string,"
        " description string, primary_language string, stars bigint, forks bigint,"
        " open_issues bigint, created_at timestamp, synced_at timestamp"
    ),
    "normalize_reviews": (
        "repo_owner string, repo_name string, pr_number bigint, reviewer_username string,"
        " state string, submitted_at timestamp"
    ),
    "orphan_rows_report": "table_name string, repo_id bigint, orphan_rows bigint",
    "pr_merge_likelihood": "repo_id bigint, pr_number bigint, merge_probability double",
    "pr_merge_rate": "repo_id bigint, total bigint, merged bigint, rejected bigint, merge_rate double",
    "pr_merge_time_histogram": "repo_id bigint, bin int, bin_start double, bin_end double, pr_count bigint",
    "pr_merge_time_percentiles": (
        "repo_id bigint, merge_count bigint, median_merge_hours double,"
        " p90_merge_hours double"
    ),
    "pr_merge_times": (
        "repo_id bigint, pr_number bigint, title string, author_username string,"
        " merge_time_hours double, merge_time_days double"
    ),
    "pr_review_coverage": "repo_id bigint, prs bigint, coverage_pct double",
    "pr_size_analysis": (
        "repo_id bigint, size_bucket string, total_prs bigint, merged_prs bigint,"
        " merge_rate_pct double, avg_merge_hours double"
    ),
    "pr_weekly_activity": (
        "repo_id bigint, week string, prs_opened bigint, prs_merged bigint,"
        " prs_rejected bigint"
    ),
    "repos_to_sync": "request_id bigint, owner string, name string, status string, repo_id bigint",
    "repository_features": (
        "repo_id bigint, primary_language string, commit_frequency_per_week double,"
        " pr_comment_avg double, merge_rate double, good_first_issues_count bigint,"
        " bus_factor bigint, beginner_issue_rows bigint, first_time_merge_rate double,"
        " small_pr_hours double, small_buckets int, closed_prs bigint,"
        " large_pr_pct double"
    ),
    "repository_health_report": (
        "repo_id bigint, full_name string, primary_language string, merge_rate double,"
        " avg_merge_time_days double, maintainer_responsiveness double, bus_factor bigint,"
        " commit_frequency_per_week double, good_first_issues_count bigint,"
        " open_issue_count bigint, pr_comment_avg double, top_contributor_share double,"
        " risk string, first_time_pr_count bigint, first_time_merge_rate double,"
        " welcome string, closed_prs bigint, unrounded_merge_rate double,"
        " close_rate double, activity double, community double, maintainers double,"
        " beginner_friendly double, momentum double, overall double, verdict string"
    ),
    "resolve_keys": "full_name string, repo_id bigint, is_new boolean",
    "retention_matrix": "repo_id bigint, cohort_month string, active_month string, retention_pct double",
    "scan_api_pages": (
        "repo_owner string, repo_name string, entity string, parent_number bigint,"
        " page int, position int, record string"
    ),
    "scan_filtered": (
        "repo_owner string, repo_name string, entity string, parent_number bigint,"
        " page int, position int, record string"
    ),
    "score_entry_barrier": "repo_id bigint, score int, max int, label string, detail string",
    "stale_pull_requests": (
        "repo_id bigint, stale_prs bigint, unreviewed_stale_prs bigint,"
        " oldest_created_at timestamp"
    ),
    "streaming_ingest": "full_name string, table_name string, stored_rows bigint",
    "streaming_weekly_commits": "repo_id bigint, week string, commit_count bigint",
    "sync_requested_repositories": "request_id bigint, full_name string, status string, repo_id bigint",
    "time_to_first_review": "repo_id bigint, reviewed_prs bigint, avg_hours_to_first_review double",
    "top_contributors": (
        "repo_id bigint, rank int, author_username string, commit_count bigint,"
        " additions bigint, deletions bigint, active_days bigint, last_active timestamp"
    ),
    "upsert_by_key": (
        "full_name string, pr_number bigint, title string, author_username string,"
        " state string, is_merged boolean, created_at timestamp, merged_at timestamp,"
        " closed_at timestamp, additions bigint, deletions bigint, review_count bigint,"
        " comment_count bigint, labels array<string>"
    ),
    "validate_profiles": "profile_id bigint, valid boolean, problems array<string>",
    "weekly_activity_all_weeks": (
        "repo_id bigint, week string, commit_count bigint, pr_count bigint,"
        " issue_count bigint"
    ),
    "weekly_activity_trend": (
        "repo_id bigint, week string, commit_count bigint, pr_count bigint,"
        " issue_count bigint"
    ),
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_schema(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
