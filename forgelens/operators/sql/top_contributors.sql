-- Top 10 window commit authors per repository (window starts 2026-09-02 UTC).
WITH c AS (
  SELECT DISTINCT repo_id, sha, author_username, committed_at, additions, deletions
  FROM commits
  WHERE committed_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00' AND author_username IS NOT NULL
), a AS (
  SELECT repo_id, author_username, count(*) AS commit_count,
         CAST(sum(additions) AS BIGINT) AS additions, CAST(sum(deletions) AS BIGINT) AS deletions,
         count(DISTINCT CAST(timezone('UTC', committed_at) AS DATE)) AS active_days,
         max(committed_at) AS last_active
  FROM c GROUP BY repo_id, author_username
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY repo_id ORDER BY commit_count DESC, author_username ASC) AS INTEGER) AS rank
  FROM a
)
SELECT repo_id, rank, author_username, commit_count, additions, deletions, active_days, last_active
FROM r WHERE rank <= 10
