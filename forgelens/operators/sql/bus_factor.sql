-- Authors covering half of the window commits, from shares rounded to basis points.
WITH c AS (
  SELECT DISTINCT repo_id, sha, author_username FROM commits
  WHERE committed_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00' AND author_username IS NOT NULL
), a AS (
  SELECT repo_id, author_username, count(*) AS n FROM c GROUP BY ALL
), s AS (
  SELECT *, sum(n) OVER (PARTITION BY repo_id) AS total FROM a
), bp AS (
  SELECT *, (n * 20000 + total) // (2 * total) AS share_bp FROM s
), run AS (
  SELECT *, sum(share_bp) OVER (PARTITION BY repo_id ORDER BY n DESC, author_username ASC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM bp
), r AS (
  SELECT repo_id, least(count(*) FILTER (WHERE running <= 5000) + 1, count(*)) AS bf,
         max(share_bp) / 100.0 AS top_share
  FROM run GROUP BY repo_id
)
SELECT p.repo_id, CAST(coalesce(r.bf, 0) AS BIGINT) AS bus_factor,
       CAST(coalesce(r.top_share, 0.0) AS DOUBLE) AS top_contributor_share,
       CASE WHEN coalesce(r.bf, 0) <= 2 THEN 'high risk' WHEN coalesce(r.bf, 0) <= 5 THEN 'moderate'
            ELSE 'healthy' END AS risk
FROM repositories p LEFT JOIN r USING (repo_id)
