-- The keyed table after all merges: the newest row of each issue.
SELECT * FROM issues
QUALIFY row_number() OVER (
  PARTITION BY issue_id
  ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
           issue_number DESC NULLS LAST, repo_id DESC NULLS LAST, state DESC NULLS LAST,
           created_at DESC NULLS LAST, closed_at DESC NULLS LAST, comments DESC NULLS LAST,
           labels DESC NULLS LAST, author_login DESC NULLS LAST, repo_full_name DESC NULLS LAST,
           title DESC NULLS LAST) = 1
