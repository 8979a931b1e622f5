-- Latest pull-request snapshots merged strictly before they were created.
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
SELECT pr_id, repo_id, created_at, merged_at, date_diff('hour', merged_at, created_at) AS hours_early
FROM latest WHERE merged_at IS NOT NULL AND merged_at < created_at
