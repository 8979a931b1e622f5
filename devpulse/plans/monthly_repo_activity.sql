-- Monthly commits, pull requests opened and merged, issues opened and closed per repo.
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
  SELECT repo_id, CAST(date_trunc('month', committed_at) AS TIMESTAMP) AS month, 'c' AS m FROM commits WHERE committed_at IS NOT NULL
  UNION ALL SELECT repo_id, CAST(date_trunc('month', created_at) AS TIMESTAMP), 'po' FROM latest WHERE created_at IS NOT NULL
  UNION ALL SELECT repo_id, CAST(date_trunc('month', merged_at) AS TIMESTAMP), 'pm' FROM latest WHERE merged_at IS NOT NULL
  UNION ALL SELECT repo_id, CAST(date_trunc('month', created_at) AS TIMESTAMP), 'io' FROM issues WHERE created_at IS NOT NULL
  UNION ALL SELECT repo_id, CAST(date_trunc('month', closed_at) AS TIMESTAMP), 'ic' FROM issues WHERE closed_at IS NOT NULL
)
SELECT repo_id, month, count(*) FILTER (WHERE m = 'c') AS commits, count(*) FILTER (WHERE m = 'po') AS prs_opened,
       count(*) FILTER (WHERE m = 'pm') AS prs_merged, count(*) FILTER (WHERE m = 'io') AS issues_opened,
       count(*) FILTER (WHERE m = 'ic') AS issues_closed
FROM ev GROUP BY repo_id, month
