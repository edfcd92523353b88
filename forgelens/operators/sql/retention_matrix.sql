-- Cohort-by-month grid, zero-filled, for repositories with more than 5 retention rows.
WITH m AS (
  SELECT DISTINCT repo_id, author_username, strftime(timezone('UTC', committed_at), '%Y-%m') AS active_month
  FROM commits WHERE committed_at IS NOT NULL AND author_username IS NOT NULL
), ch AS (
  SELECT *, min(active_month) OVER (PARTITION BY repo_id, author_username) AS cohort_month FROM m
), cells AS (
  SELECT repo_id, cohort_month, active_month, count(*) AS active_count FROM ch GROUP BY ALL
), sized AS (
  SELECT *, max(CASE WHEN active_month = cohort_month THEN active_count END)
            OVER (PARTITION BY repo_id, cohort_month) AS cohort_size,
         count(*) OVER (PARTITION BY repo_id) AS n_rows FROM cells
), ret AS (
  SELECT repo_id, cohort_month, active_month,
         ((active_count * 2000 + cohort_size) // (2 * cohort_size)) / 10.0 AS retention_pct
  FROM sized WHERE n_rows > 5
), grid AS (
  SELECT c.repo_id, c.cohort_month, g.active_month
  FROM (SELECT DISTINCT repo_id, cohort_month FROM ret) c
  JOIN (SELECT DISTINCT repo_id, active_month FROM ret) g USING (repo_id)
)
SELECT grid.repo_id, grid.cohort_month, grid.active_month, coalesce(ret.retention_pct, 0.0) AS retention_pct
FROM grid LEFT JOIN ret USING (repo_id, cohort_month, active_month)
