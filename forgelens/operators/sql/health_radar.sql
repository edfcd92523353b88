-- Five radar axes from the rounded health summary.
-- uses: community_health_summary
SELECT repo_id,
       least(commit_frequency_per_week / 50 * 100, 100.0) AS activity,
       (merge_rate + pr_comment_avg * 10) / 2 AS community,
       maintainer_responsiveness AS maintainers,
       least(good_first_issues_count / 10 * 100, 100.0) AS beginner_friendly,
       CASE WHEN avg_merge_time_days > 0 THEN least(100 - avg_merge_time_days * 2, 100.0) ELSE 50.0 END AS momentum
FROM community_health_summary
