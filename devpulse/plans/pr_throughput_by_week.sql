-- Pull requests opened, merged and closed unmerged per repo and week (latest snapshots).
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
), ev AS (
  SELECT repo_id, CAST(date_trunc('week', created_at) AS TIMESTAMP) AS week, 'o' AS m FROM latest WHERE created_at IS NOT NULL
  UNION ALL SELECT repo_id, CAST(date_trunc('week', merged_at) AS TIMESTAMP), 'm' FROM latest WHERE merged_at IS NOT NULL
  UNION ALL SELECT repo_id, CAST(date_trunc('week', closed_at) AS TIMESTAMP), 'c' FROM latest WHERE closed_at IS NOT NULL AND merged_at IS NULL
)
SELECT repo_id, week, count(*) FILTER (WHERE m = 'o') AS opened, count(*) FILTER (WHERE m = 'm') AS merged,
       count(*) FILTER (WHERE m = 'c') AS closed_unmerged
FROM ev GROUP BY repo_id, week
