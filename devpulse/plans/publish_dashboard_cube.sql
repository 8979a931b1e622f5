-- Activity by month, language and owner with all subtotals; each fact counts in the month of each of its events.
WITH latest AS (
  SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
    pr_number DESC NULLS LAST, repo_id DESC NULLS LAST, state DESC NULLS LAST, created_at DESC NULLS LAST,
    closed_at DESC NULLS LAST, merged_at DESC NULLS LAST) = 1),
events AS (
  SELECT repo_id, 'commits' AS measure, committed_at AS at, author_login AS author FROM commits
  UNION ALL SELECT repo_id, 'prs_opened', created_at, NULL FROM latest
  UNION ALL SELECT repo_id, 'prs_merged', merged_at, NULL FROM latest WHERE merged_at IS NOT NULL
  UNION ALL SELECT repo_id, 'issues_opened', created_at, NULL FROM issues
  UNION ALL SELECT repo_id, 'issues_closed', closed_at, NULL FROM issues WHERE closed_at IS NOT NULL),
facts AS (
  SELECT CAST(date_trunc('month', e.at) AS TIMESTAMP) AS month, r.language, r.owner_login AS owner, e.measure, e.author
  FROM events e LEFT JOIN repos r ON e.repo_id = r.repo_id)
SELECT grouping(month) = 1 AS all_months, month, grouping(language) = 1 AS all_languages, language,
       grouping(owner) = 1 AS all_owners, owner,
       count(*) FILTER (measure = 'commits') AS commits, count(DISTINCT author) AS authors,
       count(*) FILTER (measure = 'prs_opened') AS prs_opened, count(*) FILTER (measure = 'prs_merged') AS prs_merged,
       count(*) FILTER (measure = 'issues_opened') AS issues_opened, count(*) FILTER (measure = 'issues_closed') AS issues_closed
FROM facts GROUP BY CUBE (month, language, owner)
