-- Rows returned by the report export: one per repository with its overall score.
-- uses: health_verdict
SELECT p.repo_id, p.full_name, v.overall, v.verdict
FROM repositories p JOIN health_verdict v USING (repo_id)
