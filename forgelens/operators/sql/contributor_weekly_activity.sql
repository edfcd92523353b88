-- Window commits per repository, Monday-based week label and author.
WITH c AS (
  SELECT DISTINCT repo_id, sha, author_username, committed_at FROM commits
  WHERE committed_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00' AND author_username IS NOT NULL
)
SELECT repo_id, strftime(timezone('UTC', committed_at), '%Y-%W') AS week, author_username,
       count(*) AS commit_count
FROM c GROUP BY ALL
