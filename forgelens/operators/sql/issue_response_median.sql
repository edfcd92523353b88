-- Median of rounded first-response hours per repository.
WITH i AS (
  SELECT repo_id, sign(s) * ((abs(s) * 200 + 3600) // 7200) / 100.0 AS h
  FROM (SELECT repo_id, (epoch_us(response_at) - epoch_us(created_at)) // 1000000 AS s FROM issues
        WHERE response_at IS NOT NULL AND created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00')
)
SELECT repo_id, count(*) AS answered_issues, median(h) AS median_response_hours FROM i GROUP BY repo_id
