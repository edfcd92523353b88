-- Responsiveness points from issue response, review coverage and first review.
-- uses: pr_review_coverage, time_to_first_review
SELECT p.repo_id,
       CAST(CASE WHEN i.n IS NULL OR i.n = 0 OR i.ss = 0 THEN 10
            WHEN i.ss < i.n * 24 * 3600 THEN 40 WHEN i.ss < i.n * 72 * 3600 THEN 30
            WHEN i.ss < i.n * 168 * 3600 THEN 20 ELSE 10 END AS BIGINT) AS issue_points,
       CAST(round(c.coverage_pct * 10) AS BIGINT) * 3 / 100.0 AS coverage_points,
       CAST(CASE WHEN t.reviewed_prs = 0 OR t.ss = 0 THEN 5
            WHEN t.ss < t.reviewed_prs * 24 * 3600 THEN 30 WHEN t.ss < t.reviewed_prs * 72 * 3600 THEN 20
            WHEN t.ss < t.reviewed_prs * 168 * 3600 THEN 10 ELSE 5 END AS BIGINT) AS review_points,
       (((CASE WHEN i.n IS NULL OR i.n = 0 OR i.ss = 0 THEN 10
            WHEN i.ss < i.n * 24 * 3600 THEN 40 WHEN i.ss < i.n * 72 * 3600 THEN 30
            WHEN i.ss < i.n * 168 * 3600 THEN 20 ELSE 10 END
        + CASE WHEN t.reviewed_prs = 0 OR t.ss = 0 THEN 5
            WHEN t.ss < t.reviewed_prs * 24 * 3600 THEN 30 WHEN t.ss < t.reviewed_prs * 72 * 3600 THEN 20
            WHEN t.ss < t.reviewed_prs * 168 * 3600 THEN 10 ELSE 5 END) * 100
        + CAST(round(c.coverage_pct * 10) AS BIGINT) * 3) * 2 + 10) // 20 / 10.0 AS responsiveness
FROM repositories p
LEFT JOIN (SELECT repo_id, count(*) AS n,
                  sum((epoch_us(response_at) - epoch_us(created_at)) // 1000000) AS ss
           FROM issues WHERE response_at IS NOT NULL AND created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00'
           GROUP BY repo_id) i USING (repo_id)
LEFT JOIN pr_review_coverage c USING (repo_id)
LEFT JOIN (SELECT p2.repo_id, count(*) AS reviewed_prs,
                  sum((epoch_us(f.first_at) - epoch_us(p2.created_at)) // 1000000) AS ss
           FROM pull_requests p2
           JOIN (SELECT repo_id, pr_number, min(submitted_at) AS first_at FROM reviews
                 WHERE submitted_at IS NOT NULL GROUP BY ALL) f USING (repo_id, pr_number)
           WHERE p2.created_at >= TIMESTAMPTZ '2026-09-02 00:00:00+00' GROUP BY p2.repo_id) t USING (repo_id)
