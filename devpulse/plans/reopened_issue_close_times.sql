-- Issues whose state and close time disagree.
SELECT * FROM (
  SELECT issue_id, repo_id, state, created_at, closed_at,
         CASE WHEN closed_at < created_at THEN 'closed_before_created'
              WHEN state = 'open' AND closed_at IS NOT NULL THEN 'open_with_close_time'
              WHEN state = 'closed' AND closed_at IS NULL THEN 'closed_without_time' END AS problem
  FROM issues
) WHERE problem IS NOT NULL
