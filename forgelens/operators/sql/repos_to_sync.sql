-- Sync requests classified as invalid, cached or new.
WITH p AS (
  SELECT request_id, request_text IS NOT NULL AND contains(request_text, '/') AS ok,
         regexp_replace(split_part(request_text, '/', 1), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS o,
         regexp_replace(substr(request_text, strpos(request_text, '/') + 1), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS n
  FROM sync_requests
), r AS (SELECT full_name, min(repo_id) AS repo_id FROM repositories GROUP BY full_name)
SELECT p.request_id, CASE WHEN ok THEN o END AS owner, CASE WHEN ok THEN n END AS name,
       CASE WHEN NOT ok THEN 'invalid' WHEN r.repo_id IS NOT NULL THEN 'cached' ELSE 'new' END AS status,
       CASE WHEN ok THEN r.repo_id END AS repo_id
FROM p LEFT JOIN r ON ok AND r.full_name = o || '/' || n
