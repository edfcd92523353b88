-- Mean of the five radar axes with a three-way verdict.
-- uses: health_radar
SELECT repo_id, (activity + community + maintainers + beginner_friendly + momentum) / 5 AS overall,
       CASE WHEN (activity + community + maintainers + beginner_friendly + momentum) / 5 >= 70 THEN 'Excellent'
            WHEN (activity + community + maintainers + beginner_friendly + momentum) / 5 >= 50 THEN 'Good'
            ELSE 'Challenging' END AS verdict
FROM health_radar
