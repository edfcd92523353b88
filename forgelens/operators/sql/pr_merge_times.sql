-- Hours and days to merge of merged window pull requests, rounded half away from zero.
WITH m AS (
  SELECT repo_id, pr_number, title, author_username,
         (epoch_us(merged_at) - epoch_us(created_at)) // 1000000 AS s
  FROM pull_requests
  WHERE is_merged AND merged_at IS NOT NULL AND created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00'
)
SELECT repo_id, pr_number, title, author_username,
       sign(s) * ((abs(s) * 200 + 3600) // 7200) / 100.0 AS merge_time_hours,
       sign(s) * ((abs(s) * 200 + 86400) // 172800) / 100.0 AS merge_time_days
FROM m
