-- Newcomers by repository, year and outcome of their first pull request, and the steps they took since.
WITH firsts AS (
    SELECT repo_id, author_username AS person, min(pr_number) AS pr_number, count(DISTINCT pr_number) AS made
    FROM pull_requests
    WHERE author_username IS NOT NULL
    GROUP BY repo_id, author_username
), reviewed AS (
    SELECT DISTINCT f.repo_id, f.person
    FROM firsts f JOIN reviews r ON r.repo_id = f.repo_id AND r.pr_number = f.pr_number
    WHERE r.reviewer_username <> f.person
), reviewers AS (
    SELECT DISTINCT f.repo_id, f.person
    FROM firsts f
    JOIN pull_requests own ON own.repo_id = f.repo_id AND own.pr_number = f.pr_number
    JOIN reviews r ON r.repo_id = f.repo_id AND r.reviewer_username = f.person AND r.submitted_at > own.created_at
    JOIN pull_requests p ON p.repo_id = r.repo_id AND p.pr_number = r.pr_number
    WHERE p.author_username IS DISTINCT FROM f.person
)
SELECT f.repo_id,
       CAST(year(p.created_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CASE WHEN p.is_merged THEN 'merged' WHEN p.state = 'closed' THEN 'rejected' ELSE 'open' END AS outcome,
       count(*) AS newcomers,
       count(v.person) AS reviewed,
       count(*) FILTER (WHERE f.made > 1) AS returned,
       count(w.person) AS became_reviewers
FROM firsts f
JOIN pull_requests p ON p.repo_id = f.repo_id AND p.pr_number = f.pr_number
LEFT JOIN reviewed v ON v.repo_id = f.repo_id AND v.person = f.person
LEFT JOIN reviewers w ON w.repo_id = f.repo_id AND w.person = f.person
GROUP BY ALL
