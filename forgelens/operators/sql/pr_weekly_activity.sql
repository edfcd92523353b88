-- Window pull requests per creation week with how they ended.
SELECT repo_id, strftime(timezone('UTC', created_at), '%Y-%W') AS week, count(*) AS prs_opened,
       count(*) FILTER (WHERE is_merged) AS prs_merged,
       count(*) FILTER (WHERE state = 'closed' AND NOT is_merged) AS prs_rejected
FROM pull_requests WHERE created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00'
GROUP BY ALL
