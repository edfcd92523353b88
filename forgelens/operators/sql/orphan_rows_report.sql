-- Stored rows whose parent row is missing, per table and repository.
SELECT 'commits' AS table_name, repo_id, count(*) AS orphan_rows FROM commits
WHERE repo_id NOT IN (SELECT repo_id FROM repositories) GROUP BY repo_id
UNION ALL
SELECT 'contributors', repo_id, count(*) FROM contributors
WHERE repo_id NOT IN (SELECT repo_id FROM repositories) GROUP BY repo_id
UNION ALL
SELECT 'pull_requests', repo_id, count(*) FROM pull_requests
WHERE repo_id NOT IN (SELECT repo_id FROM repositories) GROUP BY repo_id
UNION ALL
SELECT 'issues', repo_id, count(*) FROM issues
WHERE repo_id NOT IN (SELECT repo_id FROM repositories) GROUP BY repo_id
UNION ALL
SELECT 'reviews', r.repo_id, count(*) FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM pull_requests p WHERE p.repo_id = r.repo_id AND p.pr_number = r.pr_number)
GROUP BY r.repo_id
