-- Every section of the repository report for every repository.
-- uses: community_health_summary, bus_factor, first_time_contributor_prs, pr_merge_rate, issue_close_rate, health_radar, health_verdict
SELECT p.repo_id, p.full_name, p.primary_language, s.merge_rate, s.avg_merge_time_days,
       s.maintainer_responsiveness, s.bus_factor, s.commit_frequency_per_week, s.good_first_issues_count,
       s.open_issue_count, s.pr_comment_avg, b.top_contributor_share, b.risk, f.first_time_pr_count,
       f.first_time_merge_rate, f.welcome, m.total AS closed_prs, m.merge_rate AS unrounded_merge_rate,
       c.close_rate, r.activity, r.community, r.maintainers, r.beginner_friendly, r.momentum,
       v.overall, v.verdict
FROM repositories p
JOIN community_health_summary s USING (repo_id)
JOIN bus_factor b USING (repo_id)
JOIN first_time_contributor_prs f USING (repo_id)
JOIN pr_merge_rate m USING (repo_id)
JOIN issue_close_rate c USING (repo_id)
JOIN health_radar r USING (repo_id)
JOIN health_verdict v USING (repo_id)
