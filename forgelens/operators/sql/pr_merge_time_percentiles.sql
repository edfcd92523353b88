-- Exact interpolated median and 90th percentile of rounded merge hours.
WITH m AS (
  SELECT repo_id, sign(s) * ((abs(s) * 200 + 3600) // 7200) / 100.0 AS h
  FROM (SELECT repo_id, (epoch_us(merged_at) - epoch_us(created_at)) // 1000000 AS s
        FROM pull_requests
        WHERE is_merged AND merged_at IS NOT NULL AND created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00')
)
SELECT repo_id, count(*) AS merge_count, quantile_cont(h, 0.5) AS median_merge_hours,
       quantile_cont(h, 0.9) AS p90_merge_hours
FROM m GROUP BY repo_id
