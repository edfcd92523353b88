-- Eight health signals per repository for the window starting 2026-09-02 UTC.
-- uses: pr_merge_rate, pr_merge_times, maintainer_responsiveness, bus_factor
SELECT p.repo_id,
       ((r.merged * 2000 + r.total) // (2 * greatest(r.total, 1))) / 10.0 AS merge_rate,
       coalesce(sign(mt.sh) * ((abs(CAST(mt.sh AS BIGINT)) * 2 + mt.n * 10) // (mt.n * 20)) / 10.0, 0.0) AS avg_merge_time_days,
       mr.responsiveness AS maintainer_responsiveness,
       b.bus_factor,
       ((coalesce(c.n, 0) * 7 * 2 * 10 + 90) // 180) / 10.0 AS commit_frequency_per_week,
       coalesce(ih.gfi, 0) AS good_first_issues_count,
       coalesce(ih.open_n, 0) AS open_issue_count,
       coalesce(((pc.cs * 20 + pc.cn) // (2 * pc.cn)) / 10.0, 0.0) AS pr_comment_avg
FROM repositories p
JOIN pr_merge_rate r USING (repo_id)
LEFT JOIN (SELECT repo_id, count(*) AS n, sum(round(merge_time_days * 100)) AS sh
           FROM pr_merge_times GROUP BY repo_id) mt USING (repo_id)
JOIN maintainer_responsiveness mr USING (repo_id)
JOIN bus_factor b USING (repo_id)
LEFT JOIN (SELECT repo_id, count(*) AS n FROM (SELECT DISTINCT repo_id, sha FROM commits
           WHERE committed_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00') GROUP BY repo_id) c USING (repo_id)
LEFT JOIN (SELECT repo_id, count(*) FILTER (WHERE state = 'open') AS open_n,
                  count(*) FILTER (WHERE state = 'open' AND len(list_filter(labels, lambda l:
                      contains(lower(l), 'good first issue') OR contains(lower(l), 'beginner')
                      OR contains(lower(l), 'easy') OR contains(lower(l), 'help wanted'))) > 0) AS gfi
           FROM issues GROUP BY repo_id) ih USING (repo_id)
LEFT JOIN (SELECT repo_id, sum(comment_count) AS cs, count(comment_count) AS cn FROM pull_requests
           WHERE created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00' GROUP BY repo_id) pc USING (repo_id)
