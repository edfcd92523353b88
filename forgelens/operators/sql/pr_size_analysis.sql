-- Closed pull requests of all history by size bucket.
WITH b AS (
  SELECT *, CASE WHEN additions + deletions < 50 THEN 'XS (< 50 lines)'
                 WHEN additions + deletions < 200 THEN 'S (50-200)'
                 WHEN additions + deletions < 500 THEN 'M (200-500)'
                 WHEN additions + deletions < 1000 THEN 'L (500-1000)'
                 ELSE 'XL (1000+)' END AS size_bucket,
         CASE WHEN is_merged AND merged_at IS NOT NULL
              THEN (epoch_us(merged_at) - epoch_us(created_at)) // 1000000 END AS s
  FROM pull_requests WHERE state = 'closed'
), g AS (
  SELECT repo_id, size_bucket, count(*) AS total_prs, count(*) FILTER (WHERE is_merged) AS merged_prs,
         CAST(sum(s) AS BIGINT) AS ss, count(s) AS ns
  FROM b GROUP BY ALL
)
SELECT repo_id, size_bucket, total_prs, merged_prs,
       ((merged_prs * 2000 + total_prs) // (2 * total_prs)) / 10.0 AS merge_rate_pct,
       CASE WHEN ns > 0 THEN sign(ss) * ((abs(ss) * 20 + ns * 3600) // (2 * ns * 3600)) / 10.0 END AS avg_merge_hours
FROM g
