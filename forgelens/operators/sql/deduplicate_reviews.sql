-- One row per distinct review event with its number of stored copies.
SELECT repo_id, pr_number, reviewer_username, state, submitted_at, count(*) AS copies
FROM reviews GROUP BY ALL
