-- Window issues per repository: closed share and mean days to close.
WITH i AS (
  SELECT repo_id, count(*) AS total, count(*) FILTER (WHERE state = 'closed') AS closed,
         count(*) FILTER (WHERE state = 'open') AS open,
         CAST(sum(CASE WHEN state = 'closed' AND closed_at IS NOT NULL
                  THEN (epoch_us(closed_at) - epoch_us(created_at)) // 1000000 END) AS BIGINT) AS ss,
         count(*) FILTER (WHERE state = 'closed' AND closed_at IS NOT NULL) AS ns
  FROM issues WHERE created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00' GROUP BY repo_id
)
SELECT p.repo_id, coalesce(total, 0) AS total, coalesce(closed, 0) AS closed, coalesce(open, 0) AS open,
       CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE 100.0 * closed / total END AS close_rate,
       CASE WHEN coalesce(ns, 0) = 0 THEN 0.0
            ELSE sign(ss) * ((abs(ss) * 20 + ns * 86400) // (2 * ns * 86400)) / 10.0 END AS avg_close_time_days
FROM repositories p LEFT JOIN i USING (repo_id)
