-- Closed window pull requests per repository, merged and rejected.
WITH s AS (
  SELECT repo_id, count(*) AS total, count(*) FILTER (WHERE is_merged) AS merged
  FROM pull_requests WHERE state = 'closed' AND created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00'
  GROUP BY repo_id
)
SELECT p.repo_id, coalesce(total, 0) AS total, coalesce(merged, 0) AS merged,
       coalesce(total, 0) - coalesce(merged, 0) AS rejected,
       CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE 100.0 * merged / total END AS merge_rate
FROM repositories p LEFT JOIN s USING (repo_id)
