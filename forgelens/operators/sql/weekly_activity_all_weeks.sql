-- Commits, pull requests and issues per week since 2026-09-08 UTC (12 weeks before 2026-12-01).
WITH u AS (
  SELECT repo_id, strftime(timezone('UTC', committed_at), '%Y-%W') AS week, 1 AS c, 0 AS p, 0 AS i
  FROM (SELECT DISTINCT repo_id, sha, committed_at FROM commits
        WHERE committed_at >= TIMESTAMPTZ '2026-09-08 00:00:00+00')
  UNION ALL
  SELECT repo_id, strftime(timezone('UTC', created_at), '%Y-%W'), 0, 1, 0 FROM pull_requests
  WHERE created_at >= TIMESTAMPTZ '2026-09-08 00:00:00+00'
  UNION ALL
  SELECT repo_id, strftime(timezone('UTC', created_at), '%Y-%W'), 0, 0, 1 FROM issues
  WHERE created_at >= TIMESTAMPTZ '2026-09-08 00:00:00+00'
)
SELECT repo_id, week, CAST(sum(c) AS BIGINT) AS commit_count, CAST(sum(p) AS BIGINT) AS pr_count,
       CAST(sum(i) AS BIGINT) AS issue_count
FROM u GROUP BY ALL
