-- Newest 20 open beginner-labelled issues per repository.
WITH c AS (
  SELECT * FROM issues WHERE state = 'open' AND len(list_filter(labels, lambda l:
      contains(lower(l), 'good first issue') OR contains(lower(l), 'good-first-issue')
      OR contains(lower(l), 'beginner') OR contains(lower(l), 'easy') OR contains(lower(l), 'help wanted'))) > 0
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC NULLS LAST,
                                    issue_number DESC) AS INTEGER) AS rank FROM c
)
SELECT repo_id, rank, issue_number, title, created_at, comment_count, labels FROM r WHERE rank <= 20
