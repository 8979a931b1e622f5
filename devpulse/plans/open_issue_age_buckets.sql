-- Open latest issue rows per repo by age at 2026-01-01: under 7, 30, 90 days, or older.
WITH latest_issues AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (
    PARTITION BY issue_id
    ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
             issue_number DESC NULLS LAST, repo_id DESC NULLS LAST, state DESC NULLS LAST,
             created_at DESC NULLS LAST, closed_at DESC NULLS LAST, comments DESC NULLS LAST,
             labels DESC NULLS LAST, author_login DESC NULLS LAST, repo_full_name DESC NULLS LAST,
             title DESC NULLS LAST) = 1
), o AS (
  SELECT repo_id, created_at, date_diff('day', CAST(created_at AS DATE), DATE '2026-01-01') AS age
  FROM latest_issues WHERE closed_at IS NULL AND created_at <= TIMESTAMP '2026-01-01 00:00:00'
)
SELECT repo_id,
       CASE WHEN age < 7 THEN '<7d' WHEN age < 30 THEN '7-30d' WHEN age < 90 THEN '30-90d' ELSE '90d+' END AS age_bucket,
       count(*) AS open_issues, min(created_at) AS oldest_created_at
FROM o GROUP BY 1, 2
