-- Repository-side values of the compatibility scores.
-- uses: community_health_summary, pr_size_analysis, first_time_contributor_prs
SELECT p.repo_id, p.primary_language, s.commit_frequency_per_week, s.pr_comment_avg, s.merge_rate,
       s.good_first_issues_count, s.bus_factor,
       least(coalesce(g.n, 0), 50) AS beginner_issue_rows,
       f.first_time_merge_rate,
       z.small_pr_hours, CAST(coalesce(z.small_buckets, 0) AS INTEGER) AS small_buckets,
       CAST(coalesce(z.closed_prs, 0) AS BIGINT) AS closed_prs,
       CASE WHEN coalesce(z.closed_prs, 0) > 0 THEN 100.0 * coalesce(z.large, 0) / z.closed_prs END AS large_pr_pct
FROM repositories p
JOIN community_health_summary s USING (repo_id)
JOIN first_time_contributor_prs f USING (repo_id)
LEFT JOIN (SELECT repo_id,
                  avg(CASE WHEN size_bucket IN ('XS (< 50 lines)', 'S (50-200)') THEN avg_merge_hours END) AS small_pr_hours,
                  count(*) FILTER (WHERE size_bucket IN ('XS (< 50 lines)', 'S (50-200)')) AS small_buckets,
                  sum(total_prs) AS closed_prs,
                  sum(total_prs) FILTER (WHERE size_bucket IN ('L (500-1000)', 'XL (1000+)')) AS large
           FROM pr_size_analysis GROUP BY repo_id) z USING (repo_id)
LEFT JOIN (SELECT repo_id, count(*) AS n FROM issues WHERE state = 'open' AND len(list_filter(labels, lambda l:
      contains(lower(l), 'good first issue') OR contains(lower(l), 'good-first-issue')
      OR contains(lower(l), 'beginner') OR contains(lower(l), 'easy') OR contains(lower(l), 'help wanted'))) > 0
      GROUP BY repo_id) g USING (repo_id)
