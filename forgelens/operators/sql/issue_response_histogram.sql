-- Rounded first-response hours in 25 equal-width bins per repository.
-- uses: issue_response_times
WITH b AS (
  SELECT repo_id, min(response_time_hours) AS lo, max(response_time_hours) AS hi
  FROM issue_response_times GROUP BY repo_id
), x AS (
  SELECT t.repo_id, b.lo, (b.hi - b.lo) / 25 AS w,
         CASE WHEN b.hi = b.lo THEN 1
              ELSE least(CAST(floor((t.response_time_hours - b.lo) / ((b.hi - b.lo) / 25)) AS INTEGER) + 1, 25) END AS bin
  FROM issue_response_times t JOIN b USING (repo_id)
)
SELECT repo_id, bin, any_value(lo) + (bin - 1) * any_value(w) AS bin_start,
       any_value(lo) + bin * any_value(w) AS bin_end, count(*) AS issue_count
FROM x GROUP BY repo_id, bin
