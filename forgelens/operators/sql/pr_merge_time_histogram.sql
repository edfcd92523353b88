-- Rounded merge hours in 30 equal-width bins per repository.
-- uses: pr_merge_times
WITH b AS (
  SELECT repo_id, min(merge_time_hours) AS lo, max(merge_time_hours) AS hi FROM pr_merge_times GROUP BY repo_id
), x AS (
  SELECT t.repo_id, b.lo, (b.hi - b.lo) / 30 AS w,
         CASE WHEN b.hi = b.lo THEN 1
              ELSE least(CAST(floor((t.merge_time_hours - b.lo) / ((b.hi - b.lo) / 30)) AS INTEGER) + 1, 30) END AS bin
  FROM pr_merge_times t JOIN b USING (repo_id)
)
SELECT repo_id, bin, any_value(lo) + (bin - 1) * any_value(w) AS bin_start,
       any_value(lo) + bin * any_value(w) AS bin_end, count(*) AS pr_count
FROM x GROUP BY repo_id, bin
