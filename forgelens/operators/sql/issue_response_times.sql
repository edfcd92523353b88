-- Hours to first response of answered window issues.
WITH i AS (
  SELECT repo_id, issue_number, title, created_at,
         (epoch_us(response_at) - epoch_us(created_at)) // 1000000 AS s
  FROM issues WHERE response_at IS NOT NULL AND created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00'
)
SELECT repo_id, issue_number, title, created_at,
       sign(s) * ((abs(s) * 200 + 3600) // 7200) / 100.0 AS response_time_hours
FROM i
