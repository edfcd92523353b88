-- Problems of each submitted profile against the entry form's rules.
WITH c AS (
  SELECT profile_id,
    [CASE WHEN tech_stack IS NULL OR len(tech_stack) = 0 THEN 'empty_stack' END,
     CASE WHEN tech_stack IS NOT NULL AND len(list_filter(tech_stack, lambda t: t IS NULL OR NOT list_contains(
       ['Python', 'JavaScript', 'TypeScript', 'Java', 'C++', 'C#', 'Go', 'Rust', 'PHP', 'Ruby', 'Swift',
        'Kotlin', 'HTML/CSS', 'SQL', 'React', 'Vue', 'Angular', 'Node.js', 'Django', 'Flask', 'Spring'], t))) > 0
          THEN 'unknown_technology' END,
     CASE WHEN experience_level IS NULL OR experience_level NOT IN ('beginner', 'intermediate', 'advanced')
          THEN 'unknown_experience' END,
     CASE WHEN weekly_hours_available IS NULL OR weekly_hours_available NOT BETWEEN 1 AND 40
          THEN 'hours_out_of_range' END,
     CASE WHEN contribution_type IS NULL OR len(list_filter(contribution_type, lambda t: t IS NULL OR NOT list_contains(
       ['code', 'docs', 'testing', 'design', 'issues'], t))) > 0 THEN 'unknown_contribution_type' END,
     CASE WHEN interests IS NULL OR len(list_filter(interests, lambda t: t IS NULL OR NOT list_contains(
       ['backend', 'frontend', 'fullstack', 'ml', 'ai', 'devtools', 'data', 'mobile', 'web', 'cli', 'api',
        'database', 'security'], t))) > 0 THEN 'unknown_interest' END] AS raw
  FROM profiles
)
SELECT profile_id, len(list_filter(raw, lambda x: x IS NOT NULL)) = 0 AS valid,
       list_filter(raw, lambda x: x IS NOT NULL) AS problems
FROM c
