-- One row per update of a pull request, valid until its next one.
WITH versions AS (
  SELECT * FROM pull_requests WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY pr_id, updated_at
    ORDER BY ingested_at DESC NULLS LAST, closed_at DESC NULLS LAST, merged_at DESC NULLS LAST,
             state DESC NULLS LAST, repo_id DESC NULLS LAST) = 1),
periods AS (SELECT *, lead(updated_at) OVER (PARTITION BY pr_id ORDER BY updated_at) AS valid_to FROM versions)
SELECT pr_id, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current, repo_id, state, closed_at, merged_at
FROM periods
