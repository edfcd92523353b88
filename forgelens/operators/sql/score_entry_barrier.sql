-- Newcomer entry barrier per repository, 0-25.
-- uses: repository_features
WITH s AS (
  SELECT repo_id, least(
    CASE WHEN beginner_issue_rows >= 10 THEN 10 WHEN beginner_issue_rows >= 5 THEN 7
         WHEN beginner_issue_rows >= 1 THEN 4 ELSE 0 END
  + CASE WHEN first_time_merge_rate >= 70 THEN 10 WHEN first_time_merge_rate >= 50 THEN 7
         WHEN first_time_merge_rate >= 30 THEN 4 ELSE 2 END
  + CASE WHEN small_buckets = 0 THEN 0 WHEN small_pr_hours IS NULL THEN 1 WHEN small_pr_hours <= 48 THEN 5
         WHEN small_pr_hours <= 168 THEN 3 ELSE 1 END, 25) AS score
  FROM repository_features
)
SELECT repo_id, CAST(score AS INTEGER) AS score, 25 AS max,
       CASE WHEN score >= 20 THEN 'Low Barrier' WHEN score >= 12 THEN 'Moderate Barrier' ELSE 'High Barrier' END AS label,
       CASE WHEN score >= 20 THEN 'Very welcoming to new contributors.'
            WHEN score >= 12 THEN 'Some friction for newcomers, but manageable.'
            ELSE 'May be challenging for first-time contributors.' END AS detail
FROM s
