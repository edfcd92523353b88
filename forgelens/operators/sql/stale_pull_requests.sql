-- Open pull requests opened before 2026-11-01 (30 days before 2026-12-01), per repository.
SELECT p.repo_id, count(*) AS stale_prs,
       count(*) FILTER (WHERE r.pr_number IS NULL) AS unreviewed_stale_prs,
       min(p.created_at) AS oldest_created_at
FROM pull_requests p
LEFT JOIN (SELECT DISTINCT repo_id, pr_number FROM reviews WHERE submitted_at IS NOT NULL) r
  USING (repo_id, pr_number)
WHERE p.state = 'open' AND p.created_at < TIMESTAMPTZ '2026-11-01 00:00:00+00'
GROUP BY p.repo_id
