-- Repositories named in the sync requests, side by side, ranked by overall score.
-- uses: health_radar, health_verdict
WITH names AS (
  SELECT DISTINCT request_text AS name FROM sync_requests WHERE request_text IS NOT NULL
), m AS (
  SELECT n.name, p.repo_id, p.full_name
  FROM names n LEFT JOIN repositories p
    ON p.full_name = regexp_replace(n.name, '^\s+|\s+$', '', 'g')
), j AS (
  SELECT m.name, m.repo_id IS NOT NULL AS found, m.repo_id, r.activity, r.community, r.maintainers,
         r.beginner_friendly, r.momentum, v.overall, v.verdict, m.full_name
  FROM m LEFT JOIN health_radar r USING (repo_id) LEFT JOIN health_verdict v USING (repo_id)
)
SELECT name, found, repo_id, activity, community, maintainers, beginner_friendly, momentum, overall, verdict,
       CASE WHEN found THEN CAST(row_number() OVER (PARTITION BY found ORDER BY overall DESC, full_name, name) AS INTEGER) END AS place
FROM j
