WITH mentions AS (
  SELECT DISTINCT sha, repo_id,
    TRY_CAST(unnest(regexp_extract_all(message, '(?:^|[^A-Za-z0-9_.\-])#([0-9]+)', 1)) AS BIGINT) AS n
  FROM commits
), targets AS (
  SELECT repo_id, 'pull_request' AS kind, pr_id AS id, pr_number AS n FROM pull_requests
  UNION SELECT repo_id, 'issue', issue_id, issue_number FROM issues
)
SELECT sha AS commit_id, m.repo_id, kind AS target_type, id AS target_id, m.n AS target_number
FROM mentions m JOIN targets t ON t.repo_id = m.repo_id AND t.n = m.n
