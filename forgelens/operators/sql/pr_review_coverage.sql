-- Percent of window pull requests with a positive stored review count.
WITH s AS (
  SELECT repo_id, count(*) AS prs, count(*) FILTER (WHERE review_count > 0) AS reviewed
  FROM pull_requests WHERE created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00' GROUP BY repo_id
)
SELECT p.repo_id, coalesce(prs, 0) AS prs,
       CASE WHEN coalesce(prs, 0) = 0 THEN 0.0 ELSE ((reviewed * 2000 + prs) // (2 * prs)) / 10.0 END AS coverage_pct
FROM repositories p LEFT JOIN s USING (repo_id)
