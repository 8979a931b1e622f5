-- First review of each pull request by someone who never appears as its author.
WITH pulls AS (
  SELECT pr_id, min(created_at) AS created_at, list(author_login) FILTER (author_login IS NOT NULL) AS authors
  FROM pull_requests GROUP BY pr_id)
SELECT p.pr_id, any_value(p.created_at) AS created_at, min(e.acted_at) AS first_reviewed_at,
       date_diff('hour', any_value(p.created_at), min(e.acted_at)) AS hours_to_review
FROM pulls p JOIN review_events e ON e.pr_id = p.pr_id
WHERE e.action IN ('approved', 'changes_requested', 'commented') AND e.actor_login IS NOT NULL
  AND NOT coalesce(list_contains(p.authors, e.actor_login), false)
GROUP BY p.pr_id
