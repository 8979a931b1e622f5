-- Closed issues, mean and longest hours to close per label (latest issue rows).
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
  SELECT DISTINCT issue_id, created_at, closed_at, unnest(string_split(labels, ',')) AS label
  FROM latest_issues WHERE closed_at IS NOT NULL
)
SELECT label, count(*) AS closed_issues, avg(date_diff('hour', created_at, closed_at)) AS avg_hours_to_close,
       max(date_diff('hour', created_at, closed_at)) AS max_hours_to_close
FROM l WHERE label <> '' GROUP BY label
