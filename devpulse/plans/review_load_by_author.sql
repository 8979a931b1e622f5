WITH pulls AS (
  SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
    pr_number DESC NULLS LAST, repo_id DESC NULLS LAST, state DESC NULLS LAST, created_at DESC NULLS LAST,
    closed_at DESC NULLS LAST, merged_at DESC NULLS LAST, comments DESC NULLS LAST, review_comments DESC NULLS LAST,
    commits DESC NULLS LAST, additions DESC NULLS LAST, deletions DESC NULLS LAST, changed_files DESC NULLS LAST,
    author_login DESC NULLS LAST) = 1
), work AS (
  SELECT author_login AS login, created_at AS done_at, 'opened' AS kind, pr_id FROM pulls
  UNION ALL SELECT author_login, merged_at, 'merged', pr_id FROM pulls
  UNION ALL SELECT actor_login, acted_at, 'merges_done', pr_id FROM review_events WHERE action = 'merged'
  UNION ALL SELECT e.actor_login, e.acted_at, 'reviewed', e.pr_id FROM review_events e LEFT JOIN pulls p USING (pr_id)
    WHERE e.action IN ('approved', 'changes_requested', 'commented') AND p.author_login IS DISTINCT FROM e.actor_login
)
SELECT login, CAST(date_trunc('month', done_at) AS TIMESTAMP) AS month,
       count(DISTINCT pr_id) FILTER (kind = 'opened') AS opened, count(DISTINCT pr_id) FILTER (kind = 'merged') AS merged,
       count(DISTINCT pr_id) FILTER (kind = 'reviewed') AS reviewed,
       count(DISTINCT pr_id) FILTER (kind = 'merges_done') AS merges_done
FROM work WHERE login IS NOT NULL AND done_at IS NOT NULL
GROUP BY ALL
