-- Quarterly author churn per repository; quarters from the one holding 2026-12-01 on are still open.
WITH a AS (
  SELECT DISTINCT repo_id, author_username,
         year(timezone('UTC', committed_at)) * 4 + quarter(timezone('UTC', committed_at)) - 1 AS q
  FROM commits WHERE committed_at IS NOT NULL AND author_username IS NOT NULL
), f AS (
  SELECT *, lead(q) OVER (PARTITION BY repo_id, author_username ORDER BY q) AS nxt,
         min(q) OVER (PARTITION BY repo_id, author_username) AS first_q
  FROM a
), g AS (
  SELECT repo_id, q, count(*) AS active_authors, count(*) FILTER (WHERE q = first_q) AS new_authors,
         count(*) FILTER (WHERE nxt = q + 1) AS ret
  FROM f GROUP BY repo_id, q
)
SELECT repo_id, printf('%04d-Q%d', q // 4, q % 4 + 1) AS quarter, active_authors, new_authors,
       CASE WHEN q < 8107 THEN ret END AS returning_authors,
       CASE WHEN q < 8107 THEN active_authors - ret END AS churned_authors,
       CASE WHEN q < 8107 THEN ((active_authors - ret) * 2000 + active_authors) // (2 * active_authors) / 10.0 END AS churn_pct
FROM g
