-- First and last commit time of each contributor, recomputed from commits.
SELECT c.repo_id, c.username, c.avatar_url, c.total_commits, s.first_commit_at, s.last_commit_at
FROM contributors c
LEFT JOIN (SELECT repo_id, author_username, min(committed_at) AS first_commit_at,
                  max(committed_at) AS last_commit_at
           FROM commits WHERE committed_at IS NOT NULL GROUP BY ALL) s
  ON s.repo_id = c.repo_id AND s.author_username = c.username
