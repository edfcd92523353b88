-- Weekly activity restricted to weeks that had a commit.
-- uses: weekly_activity_all_weeks
SELECT * FROM weekly_activity_all_weeks WHERE commit_count > 0
