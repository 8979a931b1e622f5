-- Open latest snapshots not updated in the 30 days before 2026-01-01.
WITH latest AS (
  SELECT * FROM pull_requests
  QUALIFY row_number() OVER (
    PARTITION BY pr_id
    ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
             pr_number DESC NULLS LAST, repo_id DESC NULLS LAST, state DESC NULLS LAST,
             created_at DESC NULLS LAST, closed_at DESC NULLS LAST, merged_at DESC NULLS LAST,
             comments DESC NULLS LAST, review_comments DESC NULLS LAST, commits DESC NULLS LAST,
             additions DESC NULLS LAST, deletions DESC NULLS LAST, changed_files DESC NULLS LAST,
             author_login DESC NULLS LAST, repo_full_name DESC NULLS LAST, title DESC NULLS LAST) = 1
)
SELECT p.pr_id, p.repo_id, r.full_name, p.author_login, p.updated_at,
       date_diff('day', CAST(p.updated_at AS DATE), DATE '2026-01-01') AS idle_days
FROM latest p LEFT JOIN repos r ON p.repo_id = r.repo_id
WHERE p.state = 'open' AND p.closed_at IS NULL
  AND p.updated_at <= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY
