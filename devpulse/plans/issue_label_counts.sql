-- Issues and open issues per repo and label (latest issue rows, labels split on commas).
WITH latest_issues AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (
    PARTITION BY issue_id
    ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
             issue_number DESC NULLS LAST, repo_id DESC NULLS LAST, state DESC NULLS LAST,
             created_at DESC NULLS LAST, closed_at DESC NULLS LAST, comments DESC NULLS LAST,
             labels DESC NULLS LAST, author_login DESC NULLS LAST, repo_full_name DESC NULLS LAST,
             title DESC NULLS LAST) = 1
), l AS (
  SELECT DISTINCT issue_id, repo_id, closed_at, unnest(string_split(labels, ',')) AS label FROM latest_issues
)
SELECT repo_id, label, count(*) AS issues, count(*) FILTER (WHERE closed_at IS NULL) AS open_issues
FROM l WHERE label <> '' GROUP BY repo_id, label
