-- Per reviewer: distinct window reviews joined to their pull request.
WITH r AS (
  SELECT DISTINCT * FROM reviews
  WHERE reviewer_username IS NOT NULL AND submitted_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00'
), j AS (
  SELECT r.*, (epoch_us(r.submitted_at) - epoch_us(p.created_at)) // 1000000 AS s
  FROM r JOIN pull_requests p USING (repo_id, pr_number)
), g AS (
  SELECT repo_id, reviewer_username, count(*) AS review_count,
         count(*) FILTER (WHERE state = 'APPROVED') AS approvals,
         count(*) FILTER (WHERE state = 'CHANGES_REQUESTED') AS changes_requested,
         max(submitted_at) AS last_review_at, CAST(sum(s) AS BIGINT) AS ss
  FROM j GROUP BY ALL
)
SELECT repo_id, reviewer_username, review_count, approvals, changes_requested, last_review_at,
       sign(ss) * ((abs(ss) * 20 + review_count * 86400) // (2 * review_count * 86400)) / 10.0 AS avg_days_to_review
FROM g
