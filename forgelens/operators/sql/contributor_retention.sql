-- Monthly cohort retention over all history, divided by the whole cohort.
WITH m AS (
  SELECT DISTINCT repo_id, author_username, strftime(timezone('UTC', committed_at), '%Y-%m') AS active_month
  FROM commits WHERE committed_at IS NOT NULL AND author_username IS NOT NULL
), ch AS (
  SELECT *, min(active_month) OVER (PARTITION BY repo_id, author_username) AS cohort_month FROM m
), cells AS (
  SELECT repo_id, cohort_month, active_month, count(*) AS active_count FROM ch GROUP BY ALL
), sized AS (
  SELECT *, max(CASE WHEN active_month = cohort_month THEN active_count END)
            OVER (PARTITION BY repo_id, cohort_month) AS cohort_size FROM cells
)
SELECT repo_id, cohort_month, active_month, cohort_size, active_count,
       ((active_count * 2000 + cohort_size) // (2 * cohort_size)) / 10.0 AS retention_pct
FROM sized
