-- Mean hours from opening to the earliest review, over reviewed window pull requests.
WITH f AS (
  SELECT repo_id, pr_number, min(submitted_at) AS first_at FROM reviews
  WHERE submitted_at IS NOT NULL GROUP BY ALL
), j AS (
  SELECT p.repo_id, (epoch_us(f.first_at) - epoch_us(p.created_at)) // 1000000 AS s
  FROM pull_requests p JOIN f USING (repo_id, pr_number)
  WHERE p.created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00'
), g AS (SELECT repo_id, count(*) AS n, sum(s) AS ss FROM j GROUP BY repo_id)
SELECT p.repo_id, coalesce(n, 0) AS reviewed_prs, CAST(ss AS DOUBLE) / (n * 3600.0) AS avg_hours_to_first_review
FROM repositories p LEFT JOIN g USING (repo_id)
