-- Share of authors whose lowest-numbered pull request was merged.
WITH f AS (
  SELECT repo_id, author_username, arg_min(is_merged, pr_number) AS m
  FROM pull_requests WHERE author_username IS NOT NULL GROUP BY ALL
), s AS (
  SELECT repo_id, count(*) AS n, count(*) FILTER (WHERE m) AS merged FROM f GROUP BY repo_id
), r AS (
  SELECT p.repo_id, coalesce(n, 0) AS first_time_pr_count,
         CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE ((merged * 2000 + n) // (2 * n)) / 10.0 END AS rate
  FROM repositories p LEFT JOIN s USING (repo_id)
)
SELECT repo_id, first_time_pr_count, rate AS first_time_merge_rate,
       CASE WHEN rate >= 70 THEN 'very welcoming' WHEN rate >= 50 THEN 'moderately welcoming'
            ELSE 'challenging' END AS welcome
FROM r
